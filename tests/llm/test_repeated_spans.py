"""Repeated strings of the documents against a count of all strings."""

import hashlib
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from recall_lake.llm import repeated_spans

SCHEMA = "doc_id long, text string, content string, text_key int"


def made_up_texts():
    """Invented texts: shared passages in changing places, copies, overlapping repeats, odd lengths."""
    dice = random.Random(2)
    words = ["ab", "né", "漢", "x", "lorem", "\n", "the"]
    passages = [" ".join(dice.choice(words) for _ in range(n)) for n in (20, 40, 90, 300)]
    texts = []
    for _ in range(60):
        parts = [dice.choice(passages) if dice.random() < 0.4 else str(dice.random()) * dice.randrange(9) for _ in range(6)]
        texts.append("".join(parts))
    return [None, "", "short", "=" * 700, "abc" * 300, texts[0], texts[1] + "!", *texts, texts[3], "y" * 40, "y" * 40]


def spans_by_hand(texts, length):
    contents = [(text or "").encode() for text in texts]
    strings = Counter(content[at : at + length] for content in contents for at in range(len(content) - length + 1))
    for content in contents:
        gone = [False] * len(content)
        for at in range(len(content) - length + 1):
            if strings[content[at : at + length]] > 1:
                gone[at : at + length] = [True] * length
        kept = bytes(byte for byte, is_gone in zip(content, gone) if not is_gone)
        spans = sum(now and not before for before, now in zip([False, *gone], gone))
        yield len(content), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length, group_pieces", [(40, 20_000), (40, 3), (200, 20_000), (41, 1)])
def test_spans_equal_a_count_of_all_strings(spark, length, group_pieces):
    texts = made_up_texts()
    rows = [(k, text, "clash", 1) for k, text in enumerate(texts)]
    found = repeated_spans.find_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4), length, group_pieces).collect()
    got = {row.doc_id: (row.n_bytes, row.n_removed, len(row.spans), row.kept_sha256) for row in found}
    assert len(found) == len(texts) and got == dict(enumerate(spans_by_hand(texts, length)))
    for row in found:
        kept = repeated_spans.without_spans((texts[row.doc_id] or "").encode(), row.spans)
        assert hashlib.sha256(kept).hexdigest() == row.kept_sha256


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a" * 10 + str(list(range(100))), "x", 1)] * 2 + [(None, "b" * 199, "x", 1)]
    found = repeated_spans.find_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in found) == [(0, 0), (1, 400), (1, 400)]
    assert repeated_spans.find_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_longer_than_one_stretch_of_hashes(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "HASHED_BYTES", 64)
    texts = made_up_texts()[3:20]
    rows = [(k, text, "clash", 1) for k, text in enumerate(texts)]
    found = repeated_spans.find_repeats(spark.createDataFrame(rows, SCHEMA), 50).collect()
    got = {row.doc_id: (row.n_bytes, row.n_removed, len(row.spans), row.kept_sha256) for row in found}
    assert got == dict(enumerate(spans_by_hand(texts, 50)))


def test_a_task_runs_one_python_function_at_a_time(spark, capsys):
    """Python workers stay alive, so a task that needs two of them doubles their memory for good."""
    texts = spark.createDataFrame([(b"k", b"x" * 300, [(7, 0, 101, 2)])], "text_key binary, content binary, pieces array<struct<anchor:long,start:long,strings:long,pieces:long>>")
    strings = repeated_spans._count_strings(texts, 200)
    strings.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and all(stage.count("MapInArrow") <= 1 for stage in plan.split("Exchange"))
    assert sorted(row.start for row in strings.collect()) == list(range(101))


def test_copies_of_a_piece_wait_in_bounded_numbers(monkeypatch):
    monkeypatch.setattr(repeated_spans, "SORTED_BYTES", 1000)
    pieces = [(anchor, b"k", start, b"%03d" % anchor * 20) for anchor in range(10) for start in range(50)]
    batch = pa.RecordBatch.from_pylist([dict(zip(("anchor", "text_key", "start", "content"), piece)) for piece in pieces])
    found = list(repeated_spans._sort_groups(60)(iter([batch])))
    assert len(found) == 10 and all(part.num_rows == 50 for part in found)


def test_single_repeated_strings_are_joined_in_little_memory():
    runs = [{"start": start, "strings": 1} for start in range(200_000)]
    schema = pa.schema([("text_key", pa.binary()), ("content", pa.binary()), ("runs", pa.list_(pa.struct([("start", pa.int64()), ("strings", pa.int64())])))])
    batch = pa.RecordBatch.from_pylist([{"text_key": b"k", "content": b"x" * 200_209, "runs": runs}], schema)
    tracemalloc.start()
    [found] = repeated_spans._without_runs(200)(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    [row] = found.to_pylist()
    assert row["spans"] == [{"start": 0, "length": 200_199}] and row["n_removed"] == 200_199
    assert row["found_sha256"] == hashlib.sha256(b"x" * 10).hexdigest()
    assert peak < 100 * len(runs)
