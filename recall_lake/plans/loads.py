"""Jobs that land batches and maintain the stored tables.

Everything here writes: raw batches into a bronze root, and the current state,
its summaries and the load report into the named tables of a lake.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recall_lake.functions import keys
from recall_lake.operators import backfill, extract, outdated
from recall_lake.operators.conform import conform_records
from recall_lake.operators.latest import latest_per_key
from recall_lake.operators.upsert import upsert
from recall_lake.plans import gold, quality, silver
from recall_lake.schemas import KEY, RECORD_FIELDS, SILVER_SCHEMA
from recall_lake.session import stored, work_dir
from recall_lake.sources import bronze
from recall_lake.sources.lake import CURRENT_STATE, LOAD_REPORT, Lake


# Batches that are written side by side.
BATCHES_AT_ONCE = 4
NEWEST_COPIES = "newest_copies"
LOADED_WRITES = "loaded_writes"


def relative_key(source_key) -> F.Column:
    """The part of an object key from ``bronze/food/`` on."""
    return F.regexp_extract(F.col(source_key), r"(bronze/food/.*)$", 1)


def _numbered(records: DataFrame, ingest_day: dt.date, label: F.Column) -> DataFrame:
    """Feed rows with their place in a batch, stored, because a shuffled feed read again could number them differently.

    Rows carry no array position, so the landing order is the order in which
    tasks read them; positions become dense ranks of it, block by block.
    """
    path = work_dir(records.sparkSession, "landing")
    records.select(
        F.lit(ingest_day).alias("ingest_date"),
        label.alias("batch_label"),
        F.monotonically_increasing_id().alias("source_pos"),
        F.lit(None).cast("string").alias("meta_last_updated"),
        *RECORD_FIELDS,
    ).write.partitionBy("batch_label").parquet(path)
    fields = ", ".join(f"{name} string" for name in ("batch_label", "meta_last_updated", *RECORD_FIELDS))
    return records.sparkSession.read.schema(f"ingest_date date, source_pos bigint, {fields}").parquet(path)


def land_records(records: DataFrame, root: str, ingest_day: dt.date, label: F.Column | str) -> list[str]:
    """Land feed rows as batches under ``root``, one per label on ``ingest_day``; the labels that have rows.

    Each batch is a write of its own, a few at a time.  A batch folder appears
    whole when its write ends, so a stopped run leaves finished batches behind.
    """
    rows = _numbered(records, ingest_day, F.lit(label) if isinstance(label, str) else label)
    labels = sorted(row.batch_label for row in rows.select("batch_label").distinct().collect())

    def write(name: str) -> None:
        bronze.write_envelopes(bronze.build_envelopes(rows.where(F.col("batch_label") == name)), root)

    with ThreadPoolExecutor(max_workers=BATCHES_AT_ONCE) as pool:
        list(pool.map(write, labels))
    return labels


def read_landed(spark: SparkSession, root: str, ingest_day: dt.date, label: str | None = None) -> DataFrame:
    """Record copies landed on one day, by one label if given, with relative object key and declared total."""
    envelopes = bronze.read_envelope_files(spark, [bronze.batch_folder(root, ingest_day, label)])
    envelopes = envelopes.withColumn("meta_total", F.col("meta.results.total"))
    copies = bronze.explode_envelopes(envelopes, keep=("meta_total",))
    return copies.withColumn("object_key", relative_key("source_key"))


def _nothing_landed(spark: SparkSession) -> DataFrame:
    fields = ", ".join(f"{name} string" for name in RECORD_FIELDS)
    return spark.createDataFrame([], f"source_key string, meta_total bigint, source_pos bigint, {fields}, object_key string")


def daily_ingest(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    as_of: dt.date,
    day: str | None = None,
    lookback_days: int = extract.LOOKBACK_DAYS,
) -> DataFrame:
    """Land the trailing window of the feed as one labelled batch and read it back.

    A day argument is validated before the feed is read.  An empty window
    writes nothing and returns no rows, whatever landed before.
    """
    start, end = extract.lookback_window(as_of, lookback_days, day)
    label = extract.daily_label(start, end)
    if not land_records(extract.window_extract(feed, start, end), root, as_of, label):
        landed = _nothing_landed(spark)
    else:
        landed = read_landed(spark, root, as_of, label)
    return landed.select("object_key", "source_pos", "recall_number", "report_date", "status", "meta_total")


def listed_objects(spark: SparkSession, root: str, listing: DataFrame | None = None) -> DataFrame:
    """Object keys of the given listing plus everything already under ``root``."""
    own = bronze.list_objects(spark, root).select("source_key")
    return own if listing is None else listing.select("source_key").unionByName(own)


def backfill_years(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    run_day: dt.date,
    first_year: int = backfill.FIRST_YEAR,
    last_year: int | None = None,
    listing: DataFrame | None = None,
    force: bool = False,
) -> DataFrame:
    """Land one ``<year>_full`` batch per pending year with records; return the landed copies.

    Pending years come from the listing and from the batches already under
    ``root``.  Each year is written by itself, so a run that was stopped and
    started again writes only the years still missing.
    """
    last = last_year if last_year is not None else run_day.year
    known = None if force else listed_objects(spark, root, listing)
    # At most one row per year of the requested range.  It is fixed before
    # writing, because writing under the root changes what the listing shows.
    years = [r.year for r in backfill.pending_years(spark, known, first_year, last, force=force).collect()]
    pending = spark.createDataFrame([(y,) for y in years], "year int")
    rows = backfill.backfill_records(feed, pending, run_day)
    label = F.concat(F.col("year").cast("string"), F.lit("_full"))
    landed_any = land_records(rows, root, run_day, label)
    landed = read_landed(spark, root, run_day) if landed_any else _nothing_landed(spark)
    written = landed.withColumn("year", keys.full_year(F.concat(F.lit("/"), F.col("object_key"))))
    return written.where(F.col("year").isin(years))


def silver_create(lake: Lake, batch: DataFrame) -> DataFrame:
    """Create the current-state table from ``batch`` or merge ``batch`` into it; read it back."""
    merged = upsert(lake.read(CURRENT_STATE), batch) if lake.exists(CURRENT_STATE) else batch
    return lake.replace(CURRENT_STATE, merged, key=KEY)


def gold_refresh(lake: Lake, current: DataFrame, as_of: dt.date) -> DataFrame:
    """Replace the six summary tables; one row per table with its stored row count.

    ``current`` should be a stored or checkpointed table: all six summaries
    read it.  The six writes are independent jobs and are submitted together,
    so small summaries do not leave the cluster idle while they run one by one.
    """

    def write(item):
        name, table = item
        # Row counts of a Parquet table come from its file footers.
        return name, lake.replace(name, table).count()

    tables = list(gold.gold_tables(current, as_of).items())
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        counts = list(pool.map(write, tables))
    return lake.spark.createDataFrame(counts, "table_name string, row_count bigint")


class FailedChecks(RuntimeError):
    """A load left the current state in a condition that it must not have."""


def load_copies(lake: Lake, copies: DataFrame, as_of: dt.date, must_pass: bool = False) -> tuple[DataFrame, dict]:
    """The whole load of the given record copies: build, merge, summarise, check.

    Returns the current-state table and the load's report, which is also stored
    as the table ``load_report``: copies read, distinct recalls, table rows and
    the results of the quality checks.  ``passed`` is false when a recall number
    occurs twice; with ``must_pass`` that raises ``FailedChecks``, after the
    report is stored.  Counting happens inside the merge's own pass.
    """
    copies_seen, recalls_seen = Observation("copies"), Observation("recalls")
    count = F.count(F.lit(1)).alias("n")
    built = silver.silver_build(copies.observe(copies_seen, count)).observe(recalls_seen, count)
    table = silver_create(lake, built)
    gold_refresh(lake, table, as_of)
    checks = quality.quality_report(table, as_of).select(
        F.lit(copies_seen.get["n"]).alias("copies_read"),
        F.lit(recalls_seen.get["n"]).alias("distinct_recalls"),
        F.col("total_rows").alias("table_rows"),
        "*",
    )
    report = lake.replace(LOAD_REPORT, checks.drop("total_rows")).first().asDict()
    if must_pass and not report["passed"]:
        raise FailedChecks(f"{report['duplicate_keys']} recall numbers occur more than once in {CURRENT_STATE}")
    return table, report


def silver_refresh(lake: Lake, bronze_root: str, as_of: dt.date, must_pass: bool = False) -> tuple[DataFrame, dict]:
    """Load every batch under a bronze root; see ``load_copies``."""
    return load_copies(lake, bronze.scan(lake.spark, bronze_root), as_of, must_pass)


def daily_run(
    lake: Lake,
    feed: DataFrame,
    bronze_root: str,
    as_of: dt.date,
    landing: str | None = None,
    earlier: DataFrame | None = None,
    lookback_days: int = extract.LOOKBACK_DAYS,
    must_pass: bool = False,
) -> tuple[DataFrame, dict]:
    """One daily cycle: land the trailing window of the feed, then load all of bronze.

    ``landing`` is the name under which object keys file this bronze root, if
    not its own path.  ``earlier`` adds record copies that are kept elsewhere.
    Records land in the order of their fields, so of several records of one
    recall the greatest counts.  An empty window lands nothing, and the load
    still runs.  A second run on the same day replaces the batch by itself.
    """
    start, end = extract.lookback_window(as_of, lookback_days)
    window = extract.window_extract(feed, start, end).orderBy(*RECORD_FIELDS)
    land_records(window, bronze_root, as_of, extract.daily_label(start, end))
    return load_copies(lake, bronze_copies(lake.spark, bronze_root, landing, earlier), as_of, must_pass)


def bronze_copies(
    spark: SparkSession, bronze_root: str, landing: str | None = None, earlier: DataFrame | None = None
) -> DataFrame:
    """All record copies under a bronze root, filed under the name ``landing``, and those kept elsewhere."""
    copies = bronze.scan(spark, bronze_root)
    if landing is not None:
        copies = copies.withColumn("source_key", _filed_under(landing))
    return copies if earlier is None else copies.unionByName(earlier.select(copies.columns))


def _filed_under(landing: str) -> F.Column:
    return F.concat(F.lit(f"{landing.rstrip('/')}/"), relative_key("source_key"))


def feed_catch_up(
    feed: DataFrame,
    bronze_root: str,
    now: dt.datetime,
    label: str | None = None,
    landing: str | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Land every feed record that the lake lacks or holds in another revision; the landed batch.

    This finds changes to recalls that are too old for the daily window.
    ``landing`` and ``earlier`` are as for ``daily_run``; without a label the
    batch is named by the clock.  Nothing is written when nothing differs.
    """
    spark = feed.sparkSession
    copies = bronze_copies(spark, bronze_root, landing, earlier)
    records = outdated.records_to_land(feed, silver.batch_copies(copies))
    label = label or extract.clock_label(now)
    landed = _nothing_landed(spark)
    if land_records(records, bronze_root, now.date(), label):
        landed = read_landed(spark, bronze_root, now.date(), label)
    key = F.col("source_key") if landing is None else _filed_under(landing)
    return landed.select(key.alias("object_key"), *RECORD_FIELDS)


def incremental_refresh(lake: Lake, bronze_root: str) -> DataFrame:
    """Fold only the batches written since the last run into the current state.

    The table ``newest_copies`` keeps the newest copy of every recall with its
    object key and position, and ``loaded_writes`` the writes already folded in.
    Each run opens only new files and keeps, per recall, the greater of the
    stored and the new copy.  When a batch was written again, the copies of its
    old content are dropped, and the recalls they stood for are looked up in all of
    bronze.  Both steps give the same result when repeated, so a run that
    stops between the two tables only reads its batches again.  The summaries
    that count recalls are updated from the changed recalls alone.  Returns the
    typed, labelled current state.
    """
    spark = lake.spark
    writes = stored(bronze.batch_writes(spark, bronze_root).where("is_newest").drop("is_newest"), "bronze_writes")
    loaded = lake.read(LOADED_WRITES) if lake.exists(LOADED_WRITES) else writes.limit(0)
    new = writes.join(loaded, ["source_key", "write"], "left_anti")
    before = lake.state(NEWEST_COPIES)
    if not new.isEmpty():
        fresh = _newest(bronze.read_writes(spark, bronze_root, new))
        if before is None:
            lake.replace(NEWEST_COPIES, fresh, key=KEY)
            _refresh_counts(lake, None, None, None)
        else:
            known = lake.read(NEWEST_COPIES)
            rewritten = new.join(loaded, "source_key", "left_semi").select("source_key")
            lost = known.join(rewritten, "source_key", "left_semi").select(KEY)
            kept = known
            if not lost.isEmpty():
                elsewhere = bronze.scan(spark, bronze_root).join(lost, KEY, "left_semi")
                fresh = fresh.unionByName(latest_per_key(conform_records(elsewhere)))
                kept = known.join(rewritten, "source_key", "left_anti")
            fresh = stored(fresh, "fresh_copies")
            touched = fresh.select(KEY).unionByName(lost).distinct()
            after = lake.replace(NEWEST_COPIES, latest_per_key(kept.unionByName(fresh)), key=KEY)
            _refresh_counts(lake, before, known.join(touched, KEY, "left_semi"), after.join(touched, KEY, "left_semi"))
        lake.replace(LOADED_WRITES, writes)
    if not lake.exists(NEWEST_COPIES):
        return spark.createDataFrame([], SILVER_SCHEMA)
    return silver.type_and_label(lake.read(NEWEST_COPIES))


def _refresh_counts(lake: Lake, state: str | None, before: DataFrame | None, after: DataFrame | None) -> None:
    """Bring the counting summaries up to date from the recalls that changed.

    A summary that does not stand for the ``state`` before the change, because it
    is new or a run stopped before it was written, is counted afresh.
    """
    now = lake.state(NEWEST_COPIES)
    for name, summarise in gold.COUNTS.items():
        if state is not None and lake.built_from(name) == state:
            counts = gold.changed_counts(name, lake.read(name), silver.type_and_label(before), silver.type_and_label(after))
        else:
            counts = summarise(silver.type_and_label(lake.read(NEWEST_COPIES)))
        lake.replace(name, counts, built_from=now)


def _newest(envelopes: DataFrame) -> DataFrame:
    return latest_per_key(conform_records(bronze.explode_envelopes(envelopes)))
