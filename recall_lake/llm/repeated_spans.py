"""Find every byte of the documents that lies in a long string which also starts elsewhere.

Suffix sorting compares all strings of a text, but only within one task.  So the
texts are cut into pieces such that equal strings meet.  Among the short strings
inside a long one, the one with the smallest hash is its anchor.  Equal long
strings have equal anchors, and neighbours mostly share one.  A piece holds
neighbouring long strings of one anchor.  Pieces whose anchor occurs nowhere else
are done.  The others are grouped by anchor, and a task sorts the suffixes of whole
groups and compares neighbours.

Copies of a whole text are combined first, so that they are cut once.  A task
sorts equal pieces once.  An anchor with more pieces than a task should hold
is split further: there the long strings themselves are the anchors, and Spark
counts them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recall_lake.llm.suffix_sort import repeated_windows
from recall_lake.session import stored, work_dir

LENGTH = 200
# Pieces of one anchor that a single task may sort, bytes it sorts at a time, and pieces it cuts at a time.
GROUP_PIECES = 20_000
SORTED_BYTES = 1 << 20
CUT_PIECES = 20_000
HASHED_BYTES = 1 << 19
ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Neighbouring strings of a text: where the first starts, and how many there are.
RUNS = "text_key binary, start long, strings long"
SPANS = "array<struct<start:bigint,length:bigint>>"
PIECES = "anchor long, text_key binary, start long, content binary"
FOUND = f"text_key binary, n_removed long, spans {SPANS}, found_sha256 string"
Batches = Iterator[pa.RecordBatch]


def find_repeats(
    docs: DataFrame,
    length: int = LENGTH,
    group_pieces: int = GROUP_PIECES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document with the spans of bytes that are repeated somewhere.

    Returns ``doc_id, n_bytes, n_removed, spans, kept_sha256``.  Texts are taken
    as UTF-8, null as empty.  A byte is repeated if any string of ``length``
    bytes around it starts at another place too, in this or another document.
    All occurrences count, overlapping ones too, and none is kept.  ``spans`` are
    the longest repeated runs, as byte positions; ``kept_sha256`` is the digest
    of all other bytes.  Repeated rows are documents of their own, so they
    repeat each other.  Other columns are ignored.
    """
    content = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    digest = F.sha2(content, 256)
    texts = _distinct_texts(docs.select(content.alias("content")).where(F.octet_length("content") >= length))
    strings = texts.select("text_key", "content")
    anchors = strings.mapInArrow(_anchors(length), f"anchor long, places long, {RUNS}")
    shared = anchors.groupBy("anchor").agg(F.sum("places").alias("pieces")).where("pieces > 1")
    pieces = stored(
        anchors.join(shared, "anchor")
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("anchor", "start", "strings", "pieces")).alias("pieces")),
        "shared_pieces",
    )
    few = _chosen(strings, pieces, lambda piece: piece["pieces"] <= group_pieces)
    many = _chosen(strings, pieces, lambda piece: piece["pieces"] > group_pieces)
    groups = few.mapInArrow(_cut(length), PIECES).repartition("anchor").sortWithinPartitions("anchor")
    runs = groups.mapInArrow(_sort_groups(length), RUNS).unionByName(_count_strings(many, length))
    runs = runs.groupBy("text_key").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), (F.octet_length("content") - length + 1).cast("long").alias("strings")))
    repeated = texts.join(runs, "text_key", "left").withColumn("runs", F.when(F.col("copies") > 1, everything).otherwise(F.col("runs")))
    repeated = repeated.where(F.col("runs").isNotNull()).select("text_key", "content", "runs")
    found = stored(repeated.mapInArrow(_without_runs(length), FOUND), "repeated_spans")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(content).cast("long").alias("n_bytes"), digest.alias("sha256"))
    return rows.withColumn("text_key", _key("sha256")).join(found, "text_key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("spans", F.array().cast(SPANS)).alias("spans"),
        F.coalesce("found_sha256", "sha256").alias("kept_sha256"),
    )


def _key(sha256: str) -> Column:
    return F.unhex(F.substring(sha256, 1, 32))


def _distinct_texts(contents: DataFrame) -> DataFrame:
    """``text_key, content, copies`` of each text, stored in buckets so that later joins leave the texts in place."""
    spark = contents.sparkSession
    texts = contents.withColumn("text_key", _key(F.sha2("content", 256))).groupBy("text_key")
    texts = texts.agg(F.first("content").alias("content"), F.count(F.lit(1)).alias("copies"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"distinct_texts_{uuid.uuid4().hex}"
    writer = texts.write.bucketBy(buckets, "text_key").option("path", work_dir(spark, "distinct_texts"))
    writer.saveAsTable(table)
    return spark.table(table)


def _chosen(strings: DataFrame, pieces: DataFrame, chosen: Callable[[Column], Column]) -> DataFrame:
    """Texts with their chosen pieces."""
    pieces = pieces.select("text_key", F.filter("pieces", chosen).alias("pieces")).where(F.size("pieces") > 0)
    return strings.join(pieces, "text_key").select("text_key", "content", "pieces")


def _cut(length: int) -> Callable[[Batches], Batches]:
    """Give each piece of the texts its bytes."""

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            keys, contents, lists = batch.columns
            contents = [content.as_buffer() for content in contents]
            text = np.repeat(np.arange(len(keys)), lists.value_lengths())
            anchor, start, count = (lists.flatten().field(place) for place in range(3))
            for at in range(0, len(text), CUT_PIECES):
                part = slice(at, at + CUT_PIECES)
                places = zip(text[part].tolist(), start[part].to_pylist(), count[part].to_pylist())
                content = [contents[row].slice(first, n + length - 1).to_pybytes() for row, first, n in places]
                columns = [anchor[part], keys.take(pa.array(text[part])), start[part], pa.array(content, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "text_key", "start", "content"])

    return cut


@lru_cache(4)
def _powers(factor: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    factors = np.full((2, size), 1, np.uint64)
    factors[0, 1:], factors[1, 1:] = factor, pow(factor, -1, 1 << 64)
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def string_hashes(data: np.ndarray, width: int, factor: int = ODD[0]) -> np.ndarray:
    """A hash of the ``width`` bytes from each position on."""
    power, inverse = _powers(factor, HASHED_BYTES * 2 if len(data) <= HASHED_BYTES * 2 else len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[: len(data)], out=sums[1:])
    hashes = (sums[width:] - sums[:-width]) * inverse[: len(data) - width + 1]
    for shift in (32, 29):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(ODD[1])
    return hashes ^ (hashes >> np.uint64(32))


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def _places(hashes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """How often each anchor occurs; a piece that holds its anchor twice can repeat itself."""
    low = np.uint64(0xFFFF)
    maybe = np.zeros(1 << 16, bool)
    maybe[anchors & low] = True
    values, counts = np.unique(hashes[maybe[hashes & low]], return_counts=True)
    return counts[np.searchsorted(values, anchors)]


def _anchors(length: int) -> Callable[[Batches], Batches]:
    """Cut texts into runs of neighbouring strings with one anchor, a string of half their length."""
    width = length // 2

    def find(batches: Batches) -> Batches:
        for batch in batches:
            if not len(batch):
                continue
            keys, contents = batch.columns
            _, offsets, data = contents.buffers()
            offsets = np.frombuffer(offsets, np.int32)[contents.offset : contents.offset + len(keys) + 1].astype(np.int64)
            data = np.frombuffer(data, np.uint8)
            for at in range(offsets[0], offsets[-1] - length + 1, HASHED_BYTES):
                hashes = string_hashes(data[at : min(at + HASHED_BYTES + length - 1, offsets[-1])], width)
                anchors = smallest_within(hashes, length - width + 1)
                texts = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, at + len(anchors))] - at
                starts = np.unique(np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, texts]))
                text = np.searchsorted(offsets, starts + at, side="right") - 1
                ends = np.minimum(np.append(starts[1:], len(anchors)), offsets[text + 1] - length + 1 - at)
                inside = ends > starts
                starts, ends, text = starts[inside], ends[inside], text[inside]
                anchors = anchors[starts]
                columns = [anchors.view(np.int64), _places(hashes, anchors), keys.take(pa.array(text)), starts + at - offsets[text], ends - starts]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["anchor", "places", "text_key", "start", "strings"])

    return find


def _sort_groups(length: int) -> Callable[[Batches], Batches]:
    """Find repeated strings in groups of pieces that arrive in order of their anchor."""

    def sort(batches: Batches) -> Batches:
        waiting, size, last = {}, 0, None
        for batch in batches:
            for anchor, key, start, content in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SORTED_BYTES and anchor != last:
                    yield _repeated_runs(waiting, length)
                    waiting, size = {}, 0
                size += len(content)  # of copies too, as their places also wait
                waiting.setdefault(content, []).append((key, start))
                last = anchor
        if waiting:
            yield _repeated_runs(waiting, length)

    return sort


def _repeated_runs(places: dict[bytes, list[tuple[bytes, int]]], length: int) -> pa.RecordBatch:
    """Runs of repeated strings in pieces, given the places of each piece."""
    pieces = list(places)
    runs = [(*place, len(piece) - length + 1) for piece in pieces if len(places[piece]) > 1 for place in places[piece]]
    for piece, first, count in repeated_windows(pieces, length):
        if len(found := places[pieces[piece]]) == 1:
            runs.append((found[0][0], found[0][1] + first, count))
    columns = zip(*runs) if runs else [[]] * 3
    kinds = (pa.binary(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], ["text_key", "start", "strings"])


def _count_strings(texts: DataFrame, length: int) -> DataFrame:
    """Find repeated strings in pieces of texts by counting two hashes of each string."""

    def hashes(batches: Batches) -> Batches:
        for batch in _cut(length)(batches):  # in the same Python worker, since each holds memory of its own
            for _, key, start, content in zip(*batch.columns):
                key, start, content = key.as_py(), start.as_py(), np.frombuffer(content.as_buffer(), np.uint8)
                for at in range(0, len(content) - length + 1, HASHED_BYTES):
                    data = content[at : at + HASHED_BYTES + length - 1]
                    a, b = (string_hashes(data, length, factor).view(np.int64) for factor in ODD)
                    columns = [pa.array(a), pa.array(b), pa.repeat(pa.scalar(key, pa.binary()), len(a)), pa.array(np.arange(len(a)) + start + at)]
                    yield pa.RecordBatch.from_arrays(columns, ["a", "b", "text_key", "start"])

    strings = texts.mapInArrow(hashes, "a long, b long, text_key binary, start long")
    repeated = strings.groupBy("a", "b").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    return strings.join(repeated, ["a", "b"]).select("text_key", "start", F.lit(1).cast("long").alias("strings"))


def _joined(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts and ends of the longest spans that the given ones make where they touch or overlap."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = starts[1:] > ends[:-1]
    return starts[np.append(True, apart)].tolist(), ends[np.append(apart, True)].tolist()


def _without_runs(length: int) -> Callable[[Batches], Batches]:
    """Join runs of repeated strings to spans, and digest what lies between them."""

    def remove(batches: Batches) -> Batches:
        for batch in batches:
            keys, contents, lists = batch.columns
            starts, strings = (lists.flatten().field(place).to_numpy() for place in range(2))
            edges, rows = np.append(0, np.cumsum(lists.value_lengths())).tolist(), []
            for key, content, first, last in zip(keys, contents, edges, edges[1:]):
                content, kept, end = memoryview(content.as_buffer()), hashlib.sha256(), 0
                spans, removed = [], 0
                for start, stop in zip(*_joined(starts[first:last], starts[first:last] + strings[first:last] + length - 1)):
                    kept.update(content[end:start])
                    spans.append({"start": start, "length": stop - start})
                    removed, end = removed + stop - start, stop
                kept.update(content[end:])
                rows.append((key.as_py(), removed, spans, kept.hexdigest()))
            if rows:
                kinds = (pa.binary(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])), pa.string())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["text_key", "n_removed", "spans", "found_sha256"])

    return remove


def without_spans(content: bytes, spans: list) -> bytes:
    """The bytes outside the given spans."""
    ends = [0, *(span["start"] + span["length"] for span in spans)]
    starts = [*(span["start"] for span in spans), len(content)]
    return b"".join(content[end:start] for end, start in zip(ends, starts))
