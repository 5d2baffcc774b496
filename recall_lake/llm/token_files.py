"""Token ids of documents in ORC files that are read by stripe and pruned by id.

The ids are stored as integer lists, which ORC run-length encodes and packs to
the bits they need.  Documents lie in ascending id order, so file, stripe and
row-group statistics narrow a lookup to few places, and Bloom filters on the
document id rule out most of the rest.  A reader takes any stripe on its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recall_lake.llm.word_tokens import WORD_RUN_BYTES, default_tokenizer, text_runs, word_encoder
from recall_lake.session import stored

END_ID = 2
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode whole texts and write ``doc_id, file_start, ids`` in ascending id order.

    ``file_start`` counts the ids before the document in its file.  Every
    document ends with ``end_id``; a null text has no other id.  Null ids come
    first, repeated ids stay next to each other.  Other columns are ignored.
    """
    tokenizer = tokenizer or default_tokenizer()
    end = np.array([end_id], "<u4").tobytes()
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, file_start long, ids array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = word_encoder(tokenizer), 0
        for batch in batches:
            row = 0
            for run in text_runs((value.as_py() for value in batch.column(1)), WORD_RUN_BYTES):
                encoded = [ids + end for ids in encoder.encode(run)]
                ends = np.cumsum([0] + [len(ids) // 4 for ids in encoded])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(run)),
                        pa.array(written + ends[:-1], pa.int64()),
                        pa.ListArray.from_arrays(
                            pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4"))
                        ),
                    ],
                    names=["doc_id", "file_start", "ids"],
                )
                row += len(run)
                written += int(ends[-1])

    (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, schema)
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, file_start, ids`` as written; filters on ``doc_id`` prune files, stripes and row groups."""
    return spark.read.orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read every stripe and locate each document in the whole run of ids.

    Returns ``doc_id, start, n_tokens, ids_crc32``: the ids before the document,
    its own ids and the checksum of them as little-endian 32-bit integers.
    """
    files = read_token_files(spark, path).withColumn("file", F.col("_metadata.file_name"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = lists.offsets.to_numpy()
            values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(values[start:end]) for start, end in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("file"),
                    batch.column("doc_id"),
                    batch.column("file_start"),
                    pa.array(np.diff(ends), pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                names=["file", "doc_id", "file_start", "n_tokens", "ids_crc32"],
            )

    kind = files.schema["doc_id"].dataType.simpleString()
    schema = f"file string, doc_id {kind}, file_start long, n_tokens long, ids_crc32 long"
    # The ids are read once; what follows needs only the measures.
    found = stored(files.mapInArrow(measure, schema), "token_measures")
    # File names ascend with the ids they hold; this table has one row per file.
    last = found.groupBy("file").agg(F.sum("n_tokens").alias("ids_in_file"))
    before = Window.partitionBy(F.lit(0)).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = last.select("file", F.coalesce(F.sum("ids_in_file").over(before), F.lit(0)).alias("file_offset"))
    return found.join(offsets, "file").select(
        "doc_id", (F.col("file_offset") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32"
    )
