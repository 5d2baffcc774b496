"""Operators over documents, against brute force and library results on small tables that hold odd rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from recall_lake.llm import byte_bpe, exact_dedup, language, packing, sharding, shingle_join, token_counts, token_files
from recall_lake.llm.word_tokens import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, digest string, size int"
# Invented texts: copies, near copies, nulls, empty, no letters, special names, long words.
STORY = " ".join(f"word{k} and some more of it" for k in range(60))
TEXTS = [
    None, "", "  \n\t ", "a b", "A  b", "ab", STORY, STORY + " end", STORY.upper(), "12 34 !", "it's <|endoftext|> naïve 漢字 🙂",
    "x" * 5000, "İstanbul ΣΑΣ ́b \x1c c", " lead and  double  spaces ", "▁ marks\nand lines", STORY * 12,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", "clash", 1) for k, text in enumerate(TEXTS)] + [(3, "a b", "en", "clash", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def word_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_id_once(docs, empty):
    rows = packing.pack_documents(docs, group_documents=6).collect()
    encode, ids = word_ids(), {}
    for k, text in enumerate(TEXTS):
        ids[k] = encode(text) + [packing.END_ID]
    by_doc, by_sequence = {}, {}
    for row in set(rows):
        assert row.ids_crc32 == checksum(ids[row.doc_id][row.start : row.start + row.length])
        assert row.doc_tokens == len(ids[row.doc_id])
        by_doc.setdefault(row.doc_id, set()).add((row.start, row.length))
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for k, pieces in by_doc.items():
        assert [start for start, _ in sorted(pieces)] == list(range(0, len(ids[k]), packing.SEQUENCE_TOKENS))
    for pieces in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(empty).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    lengths = np.random.default_rng(1).integers(1, 100, 300)
    room, want = [], []
    for length in lengths:
        found = next((k for k, left in enumerate(room) if left >= length), len(room))
        if found == len(room):
            room.append(100)
        want.append((found, 100 - room[found]))
        room[found] -= length
    assert list(zip(*packing.first_fit(lengths, 100))) == want


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda content: content.substr(1, 1).cast("binary")])
def test_exact_copies_keep_the_longest_then_the_first(docs, empty, digest):
    """With the second digest nearly all texts collide, and still only equal ones are copies."""
    groups = {}
    for row in docs.collect():
        groups.setdefault(re.sub("[\t-\r ]", "", row.text or ""), []).append((-len(row.text or ""), row.doc_id))
    got = exact_dedup.find_copies(docs, digest=digest).collect()
    assert len(got) == docs.count()
    for row in got:
        content = re.sub("[\t-\r ]", "", TEXTS[row.doc_id] or "")
        keep = min(groups[content])[1]
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(groups[content]), row.doc_id == keep)
        assert digest is not exact_dedup.sha256 or row.text_sha256 == hashlib.sha256(content.encode()).hexdigest()
    assert exact_dedup.find_copies(empty).count() == 0


def test_token_files_round_trip_in_id_order(spark, docs, empty, scratch):
    path = f"{scratch}/tokens"
    token_files.write_token_files(docs, path)
    encode, at = word_ids(), 0
    rows = sorted(token_files.token_index(spark, path).collect(), key=lambda row: (row.doc_id, row.start))
    assert [row.doc_id for row in rows] == sorted([*range(len(TEXTS)), 3])
    for row in rows:
        ids = encode(TEXTS[row.doc_id]) + [token_files.END_ID]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), checksum(ids))
        at += len(ids)
    assert token_files.read_token_files(spark, path).where("doc_id = 5").first().ids == encode("ab") + [2]


def test_byte_bpe_matches_the_rank_library(docs, empty):
    import tiktoken

    library = tiktoken.Encoding(
        "ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(byte_bpe.default_ranks()), special_tokens={}
    )
    coder = byte_bpe.byte_bpe(byte_bpe.default_ranks())
    for row in byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids) and row.text == text
        if text:
            assert coder.offsets(text).tolist() == library.decode_with_offsets(ids)[1]
    assert byte_bpe.round_trip(empty).count() == 0


def test_token_counts_match_the_unigram_library(docs, empty):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.read_vocabulary(token_counts.default_vocabulary())
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    for row in token_counts.count_tokens(docs).collect():
        assert row.n_tokens == len(library.encode(TEXTS[row.doc_id] or "").ids), TEXTS[row.doc_id][:40]
    assert token_counts.count_tokens(empty).count() == 0


def test_shards_are_balanced_gapless_and_stable(spark, docs, empty, scratch):
    rows = sharding.shard_documents(docs, f"{scratch}/map", shards=4).collect()
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    for row in rows:
        data = (TEXTS[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
    measured = spark.range(3000).selectExpr("cast(id AS int) AS virtual_slot", "id % 97 + 1 AS bytes")
    first = sharding.edit_slot_map(measured, None, 7)
    grown = sharding.edit_slot_map(measured, first, 8)
    loads = grown.join(measured, "virtual_slot").groupBy("shard").sum("bytes").toPandas()["sum(bytes)"]
    moved = first.join(grown.withColumnRenamed("shard", "new"), "virtual_slot").where("shard != new")
    moved_bytes = moved.join(measured, "virtual_slot").groupBy().sum("bytes").first()[0]
    # Only what the new shard takes over moves.
    assert len(loads) == 8 and loads.max() - loads.min() <= 97 and moved_bytes <= loads.max() + 7 * 97
    assert sharding.shard_documents(empty, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("words, percent, many_clusters", [(4, 85, 32), (2, 50, 32), (2, 50, 2), (2, 80, 2)])
def test_shingle_classes_match_brute_force(spark, empty, monkeypatch, words, percent, many_clusters):
    monkeypatch.setattr(shingle_join, "MANY_CLUSTERS", many_clusters)
    rng = np.random.default_rng(5)
    texts = list(TEXTS)
    for _ in range(12):
        base = [f"w{k}" for k in rng.integers(0, 400, 80)]
        for edits in range(8):
            copy = list(base)
            for at in rng.integers(0, 80, edits):
                copy[at] = f"e{rng.integers(0, 9999)}"
            texts.append(" ".join(copy))
    found = [re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for text in texts]
    sets = [{tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set() for w in found]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if each == high else each for each in label]
    docs = spark.createDataFrame([(k, text, "en", "", 1) for k, text in enumerate(texts)], SCHEMA)
    got = shingle_join.near_duplicate_classes(docs, words, percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in got} == {
        k: (len(sets[k]), label[k]) for k in range(len(texts))
    }
    assert shingle_join.near_duplicate_classes(empty).count() == 0


def test_languages_of_held_out_documents(spark, docs, empty):
    lake = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.train(lake.where("doc_id % 5 != 0"))
    found = language.identify(lake.where("doc_id % 5 = 0"), model).join(lake.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    odd = {row.doc_id: row for row in language.identify(docs, model).collect()}
    assert all(odd[k].lang_pred == language.UNDETERMINED and odd[k].score == 0 for k in (0, 1, 2, 9))
    assert language.identify(docs, language.train(empty)).where("lang_pred != 'und'").count() == 0


def test_every_document_of_a_language_is_learnt(spark):
    """Made-up words of three letters, one a document; none shares an n-gram with another."""
    words = ["".join(chr(0x4E00 + 3 * k + n) for n in range(3)) for k in range(4000)]
    model = language.train(spark.createDataFrame([(k, word, "xx", "", 1) for k, word in enumerate(words)], SCHEMA))
    assert all(model.predict(word)[1] > 0.9 for word in words)


def test_a_small_language_is_learnt_beside_many_large_ones(spark):
    """Made-up languages, each with syllables of its own; the last one has only three documents."""
    dice = random.Random(7)
    letters = [chr(0x4E00 + k) for k in range(3000)]
    own = [dice.sample(letters, 12) for _ in range(100)]
    write = lambda k: " ".join("".join(dice.choice(own[k]) for _ in range(4)) for _ in range(30))
    rows = [(100 * k + n, write(k), f"l{k:02d}", "", 1) for k in range(100) for n in range(3 if k == 99 else 8)]
    model = language.train(spark.createDataFrame(rows, SCHEMA))
    assert len(model.languages) == 100 and len(model.masks) == 2
    assert all(model.predict(write(k))[0] == f"l{k:02d}" for k in range(100))
