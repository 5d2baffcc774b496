"""Bronze objects: listing, envelope reading and envelope writing.

A bronze batch is one JSON envelope ``{meta, results: [record, ...]}``.  Two
layouts are read alike:

* object-store layout, one file per batch:
  ``<landing>/bronze/food/YYYY/MM/DD/recalls_<label>.json``;
* the layout this module writes, one folder per batch:
  ``<root>/bronze/food/[landing=<zone>/]ingest_date=YYYY-MM-DD/batch_label=<label>/part-*.json``.

Both map to the same logical key ``<landing>/bronze/food/YYYY/MM/DD/recalls_<label>.json``,
so version order (greatest key, then array position) does not depend on how a
batch was written.  Envelopes are JSON lines: each line of a file is one whole
envelope, so files split across tasks and one file may hold several shards of
a large batch; ``meta.results.skip`` holds a shard's first array position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from recall_lake.functions import keys
from recall_lake.schemas import ENVELOPE_SCHEMA, RECORD_FIELDS

SHARD_RECORDS = 25_000

_SPARK_LAYOUT = (
    r"^(.*)/bronze/food/(?:landing=([^/]*)/)?ingest_date=([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"/batch_label=([^/]*)/[^/]*\.json$"
)
_STORE_LAYOUT = r"^(.*)/bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/recalls_([^/]*)\.json$"


def _root(path: str) -> str:
    return path.rstrip("/")


def _missing_root(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def _normal_path(uri: F.Column) -> F.Column:
    """A file URI in the plain form that file-metadata rows use."""
    return F.regexp_replace(F.url_decode(uri), "^file:///", "file:/")


def _empty_files(spark: SparkSession, reader: DataFrame) -> DataFrame | None:
    """Zero-byte files of a metadata reader, or None when there are none.

    The metadata reader skips empty files, while Spark's own file index counts
    them.  Only if the two numbers differ are the paths compared.
    """
    if reader.select("path").count() == len(reader._jdf.inputFiles()):
        return None
    every = spark.createDataFrame([(p,) for p in reader.inputFiles()], "uri string").select(_normal_path(F.col("uri")).alias("path"))
    return every.join(reader.select("path"), "path", "left_anti")


def _metadata_reader(spark: SparkSession, root: str, glob: str) -> DataFrame | None:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    try:
        return reader.load(f"{_root(root)}/bronze/food")
    except AnalysisException as exc:
        if _missing_root(exc):
            return None
        raise


def list_objects(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every object under ``<root>/bronze/food`` with its size and write time.

    Only file metadata is read, never contents; zero-byte objects are listed
    with length 0.  A root that does not exist yet lists as empty.
    """
    reader = _metadata_reader(spark, root, glob)
    if reader is None:
        schema = "path string, byte_length bigint, written_at timestamp"
        return spark.createDataFrame([], schema).withColumn("source_key", F.col("path"))
    files = reader.select(
        F.col("path").alias("path"),
        F.col("length").alias("byte_length"),
        F.col("modificationTime").alias("written_at"),
    )
    empty = _empty_files(spark, reader)
    if empty is not None:
        files = files.unionByName(
            empty.select(
                "path", F.lit(0).cast("bigint").alias("byte_length"), F.lit(None).cast("timestamp").alias("written_at")
            )
        )
    return files.withColumn("source_key", logical_key("path"))


def file_path() -> F.Column:
    """Path of the file a row was read from, in the same form as listed paths.

    ``_metadata.file_path`` is URL-encoded; decoding it once gives the plain
    path, in which partition values keep the writer's own escaping.
    """
    return F.url_decode(F.col("_metadata.file_path"))


def logical_key(path) -> F.Column:
    """Logical object key of a file path in either layout; the path itself otherwise."""
    p = F.col(path) if isinstance(path, str) else path
    spark_landing = F.regexp_extract(p, _SPARK_LAYOUT, 2)
    spark_root = F.regexp_extract(p, _SPARK_LAYOUT, 1)
    # Partition values are escaped by the writer on top of the path's own URI encoding.
    landing_uri = F.when(spark_landing != "", F.url_decode(spark_landing)).otherwise(spark_root)
    spark_key = F.concat(
        landing_uri,
        F.lit("/bronze/food/"),
        F.regexp_extract(p, _SPARK_LAYOUT, 3),
        F.lit("/"),
        F.regexp_extract(p, _SPARK_LAYOUT, 4),
        F.lit("/"),
        F.regexp_extract(p, _SPARK_LAYOUT, 5),
        F.lit("/recalls_"),
        F.regexp_extract(p, _SPARK_LAYOUT, 6),
        F.lit(".json"),
    )
    return F.when(p.rlike(_SPARK_LAYOUT), spark_key).otherwise(p)


def write_id(path: F.Column, written_at: F.Column) -> F.Column:
    """Which write made a file: the Spark job that its name carries, or else its write time.

    Together with the logical key this tells a batch from a later one that
    replaced it, in whichever layout each was written.
    """
    job = F.regexp_extract(path, r"/part-[0-9]+-([0-9a-f-]{36})[^/]*$", 1)
    return F.when(job != "", job).otherwise(written_at.cast("string"))


def batch_writes(spark: SparkSession, root: str) -> DataFrame:
    """Every write of every batch: ``source_key, write, written_at, is_newest``.

    A batch that was written again in the other layout is found twice; only its
    newest write counts.  A zero-byte batch is an error, because the JSON reader
    would silently yield nothing for it.
    """
    files = list_objects(spark, root, "*.json")
    empty = F.raise_error(F.concat(F.lit("zero-byte bronze batch: "), F.col("path")))
    checked = F.when(F.col("byte_length") == 0, empty).otherwise(F.col("source_key"))
    writes = files.groupBy(
        checked.alias("source_key"), write_id(F.col("path"), F.col("written_at")).alias("write")
    ).agg(F.max("written_at").alias("written_at"))
    newest = Window.partitionBy("source_key").orderBy(F.col("written_at").desc(), F.col("write").desc())
    return writes.withColumn("is_newest", F.row_number().over(newest) == 1)


# Keys of this many writes (some 20 MB) fit into every task.
BROADCAST_WRITES = 100_000


def _of_writes(envelopes: DataFrame, writes: DataFrame, count: int, how: str) -> DataFrame:
    writes = writes.select("source_key", "write")
    return envelopes.join(F.broadcast(writes) if count <= BROADCAST_WRITES else writes, ["source_key", "write"], how)


def read_envelopes(spark: SparkSession, root: str, multi_line: bool = False) -> DataFrame:
    """One row per envelope (shard) of every batch under the root, in its newest write.

    Read with a fixed schema and FAILFAST, so malformed JSON fails the job, and
    so does a zero-byte batch.  A root that does not exist yet reads as empty.
    """
    replaced = batch_writes(spark, root).where(~F.col("is_newest"))
    envelopes, count = _read_json(spark, root, multi_line), replaced.count()
    if count:
        envelopes = _of_writes(envelopes, replaced, count, "left_anti")
    return envelopes.drop("write")


def read_writes(spark: SparkSession, root: str, writes: DataFrame, multi_line: bool = False) -> DataFrame:
    """Envelopes of some of the root's ``batch_writes``; older files are not opened."""
    facts = writes.agg(F.count(F.lit(1)).alias("count"), F.date_format(F.min("written_at") - F.expr("INTERVAL 2 SECONDS"), "yyyy-MM-dd'T'HH:mm:ss").alias("since")).first()
    envelopes = _read_json(spark, root, multi_line, facts.since)
    return _of_writes(envelopes, writes, facts["count"], "left_semi").drop("write")


def _read_json(spark: SparkSession, root: str, multi_line: bool, since: str | None = None) -> DataFrame:
    reader = (
        spark.read.schema(ENVELOPE_SCHEMA)
        .option("mode", "FAILFAST")
        .option("multiLine", "true" if multi_line else "false")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
    )
    if since:
        reader = reader.option("modifiedAfter", since).option("timeZone", spark.conf.get("spark.sql.session.timeZone"))
    try:
        raw = reader.json(f"{_root(root)}/bronze/food")
    except AnalysisException as exc:
        if not _missing_root(exc):
            raise
        schema = f"source_key string, written_at timestamp, write string, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ENVELOPE_SCHEMA)}"
        return spark.createDataFrame([], schema)
    return raw.select(*source_columns(), "meta", "results")


def source_columns() -> list[F.Column]:
    """Logical key, write time and write of the file that a row was read from."""
    written_at = F.col("_metadata.file_modification_time")
    return [
        logical_key(file_path()).alias("source_key"),
        written_at.alias("written_at"),
        write_id(file_path(), written_at).alias("write"),
    ]


def batch_folder(root: str, ingest_day: dt.date, label: str | None = None) -> str:
    """Folder that ``write_envelopes`` gives the batches of a day, or one of them."""
    day = f"{_root(root)}/bronze/food/ingest_date={ingest_day}"
    return day if label is None else f"{day}/batch_label={label}"


def read_envelope_files(spark: SparkSession, paths: list[str], multi_line: bool = False) -> DataFrame:
    """Envelopes of the given batch files only (as listed by ``list_objects``)."""
    raw = (
        spark.read.schema(ENVELOPE_SCHEMA)
        .option("mode", "FAILFAST")
        .option("multiLine", "true" if multi_line else "false")
        .json(paths)
    )
    return raw.select(
        logical_key(file_path()).alias("source_key"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        "meta",
        "results",
    )


def explode_envelopes(envelopes: DataFrame, keep=()) -> DataFrame:
    """One row per record element: source_key, source_pos and the eleven fields.

    Columns named in ``keep`` are carried along.  A missing ``results`` array
    fails the job; an empty one yields no rows.
    """
    results = F.coalesce(
        F.col("results"),
        F.raise_error(F.concat(F.lit("bronze batch without results: "), F.col("source_key"))),
    )
    offset = F.coalesce(F.col("meta.results.skip"), F.lit(0))
    exploded = envelopes.select(
        "source_key", *keep, offset.alias("_offset"), F.posexplode(results).alias("_pos", "r")
    )
    return exploded.select(
        "source_key",
        *keep,
        (F.col("_offset") + F.col("_pos")).cast("bigint").alias("source_pos"),
        *[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS],
    )


def scan(spark: SparkSession, root: str, multi_line: bool = False) -> DataFrame:
    """Record copies of every batch under the root, with object key and position."""
    return explode_envelopes(read_envelopes(spark, root, multi_line=multi_line))


def build_envelopes(
    records: DataFrame,
    shard_records: int = SHARD_RECORDS,
    landing_col: str | None = None,
    declared_total_col: str | None = None,
) -> DataFrame:
    """Group record rows into envelopes, one per batch and shard.

    ``records`` holds ``ingest_date``, ``batch_label``, ``source_pos`` (any
    sortable position), optional ``meta_last_updated``, the landing column
    when given, and the record fields.  Positions become dense 0-based ranks
    per batch, and batches larger than ``shard_records`` are cut into ordered
    shards.  Ranks are computed in blocks of ``shard_records`` positions, so
    no window or group ever holds more than one shard of a batch.  The
    declared total is the batch's record count unless ``declared_total_col``
    names a column that carries it (null leaves it out of the envelope).
    """
    batch = ([landing_col] if landing_col else []) + ["ingest_date", "batch_label"]
    cols = set(records.columns)
    meta_updated = F.col("meta_last_updated") if "meta_last_updated" in cols else F.lit(None).cast("string")
    declared = F.col(declared_total_col) if declared_total_col else F.lit(None).cast("bigint")
    rows = records.select(
        *batch,
        F.col("source_pos").cast("bigint").alias("source_pos"),
        meta_updated.alias("meta_last_updated"),
        declared.alias("_declared"),
        F.struct(*[F.col(f).cast("string").alias(f) for f in RECORD_FIELDS]).alias("record"),
    ).withColumn("_block", F.floor(F.col("source_pos") / shard_records))
    # Rank inside each block of positions; blocks hold at most shard_records rows.
    # The record itself breaks ties, so a recomputed task ranks exactly as before.
    in_block = Window.partitionBy(*batch, "_block").orderBy("source_pos", "record")
    rows = rows.withColumn("_rank_in_block", F.row_number().over(in_block) - 1)
    block_sizes = rows.groupBy(*batch, "_block").agg(F.count(F.lit(1)).alias("_block_rows"))
    # Offsets of blocks within a batch: one row per block, not per record.
    before = Window.partitionBy(*batch).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    batch_total = Window.partitionBy(*batch)
    block_sizes = block_sizes.select(
        *batch,
        "_block",
        F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_block_offset"),
        F.sum("_block_rows").over(batch_total).alias("_batch_rows"),
    )
    ranked = rows.join(block_sizes, batch + ["_block"]).withColumn(
        "_rank", F.col("_block_offset") + F.col("_rank_in_block")
    ).withColumn("_shard", F.floor(F.col("_rank") / shard_records))
    envelopes = ranked.groupBy(*batch, "_shard").agg(
        F.first("meta_last_updated", ignorenulls=True).alias("last_updated"),
        F.first("_declared", ignorenulls=True).alias("_declared"),
        F.first("_batch_rows").alias("_batch_rows"),
        F.array_sort(F.collect_list(F.struct(F.col("_rank"), F.col("record")))).alias("_items"),
    )
    total = F.col("_declared") if declared_total_col else F.col("_batch_rows")
    return envelopes.select(
        *batch,
        F.struct(
            F.col("last_updated"),
            F.struct(
                (F.col("_shard") * shard_records).cast("bigint").alias("skip"),
                F.lit(shard_records).cast("bigint").alias("limit"),
                total.cast("bigint").alias("total"),
            ).alias("results"),
        ).alias("meta"),
        F.transform("_items", lambda x: x["record"]).alias("results"),
    )


def write_envelopes(envelopes: DataFrame, root: str, landing_col: str | None = None) -> None:
    """Write envelopes under ``<root>/bronze/food``, one folder per batch.

    Only the batches present in ``envelopes`` are replaced (dynamic partition
    overwrite); every other batch under the root stays untouched, so writing
    the same input twice gives the same objects.  Shards of one batch are
    spread over tasks by their offset, so a very large batch is written by
    many tasks (as several files in its folder) rather than by one.
    """
    batch = ([landing_col] if landing_col else []) + ["ingest_date", "batch_label"]
    (
        envelopes.repartition(*batch, F.col("meta.results.skip"))
        .select(*batch, F.col("ingest_date").cast("string").alias("_d"), "meta", "results")
        .drop("ingest_date")
        .withColumnRenamed("_d", "ingest_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "none")
        .partitionBy(*batch)
        .json(f"{_root(root)}/bronze/food")
    )



def with_key_parts(copies: DataFrame) -> DataFrame:
    """Record copies with the ingestion day and batch label taken from the key."""
    return copies.select(
        "source_key",
        "source_pos",
        keys.ingest_date("source_key").alias("ingest_date"),
        keys.batch_label("source_key").alias("batch_label"),
        *RECORD_FIELDS,
    )
