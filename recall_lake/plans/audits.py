"""Audits of the raw copies, the bronze listing and the current state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.functions import dates, keys
from recall_lake.functions.compare import any_differs, differing_fields
from recall_lake.operators import history
from recall_lake.operators.conform import conform_records
from recall_lake.operators.latest import latest_per_key
from recall_lake.plans.quality import PLACEHOLDER_KEY
from recall_lake.schemas import KEY, RECORD_FIELDS, SILVER_COLUMNS, VALUE_FIELDS

EARLIEST_PLAUSIBLE = dt.date(2004, 1, 1)


def bronze_manifest(listing: DataFrame) -> DataFrame:
    """Batch objects of a listing with ingestion day, label and size."""
    return listing.where(keys.is_batch_key("source_key")).select(
        "source_key",
        keys.ingest_date("source_key").alias("ingest_date"),
        keys.batch_label("source_key").alias("batch_label"),
        F.col("byte_length").cast("bigint").alias("byte_length"),
    )


def bronze_exact_duplicates(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("source_key", "source_pos")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def in_file_repeats(copies: DataFrame) -> DataFrame:
    """Recalls held at more than one position of one batch (paging drift)."""
    record = F.struct(*[F.col(f) for f in RECORD_FIELDS])
    grouped = (
        copies.where(F.col(KEY) != PLACEHOLDER_KEY)
        .groupBy("source_key", KEY)
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.min("source_pos").alias("first_pos"),
            F.max("source_pos").alias("last_pos"),
            F.min_by(record, F.col("source_pos")).alias("first"),
            F.max_by(record, F.col("source_pos")).alias("last"),
        )
        .where(F.col("positions") > 1)
    )
    return grouped.select(
        "source_key",
        KEY,
        "positions",
        "first_pos",
        "last_pos",
        any_differs("first", "last", RECORD_FIELDS).alias("differs"),
    )


def key_format_audit(copies: DataFrame) -> DataFrame:
    k = F.col(KEY)
    problem = (
        F.when(k == PLACEHOLDER_KEY, "placeholder")
        .when(k.rlike(r"^\s|\s$"), "whitespace")
        .when(k.rlike(r"\p{Ll}"), "lower_case")
    )
    counted = copies.groupBy(KEY).agg(F.count(F.lit(1)).alias("copies"))
    return (
        counted.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            KEY,
            "problem",
            "copies",
            F.when(F.col("problem") != "placeholder", F.upper(F.regexp_replace(k, r"^\s+|\s+$", ""))).alias(
                "normalized"
            ),
        )
    )


def date_quality_audit(latest: DataFrame, as_of: dt.date, earliest: dt.date = EARLIEST_PLAUSIBLE) -> DataFrame:
    """Per date field: missing, unparseable, too early, too late and valid counts, in one pass."""
    aggs = []
    for f in dates.DATE_FIELDS:
        t = F.col(f)
        d = dates.parse_yyyymmdd(f)
        aggs += [
            F.count_if(t.isNull()).alias(f"{f}__null"),
            F.count_if(t.isNotNull() & d.isNull()).alias(f"{f}__bad"),
            F.count_if(d < F.lit(earliest)).alias(f"{f}__early"),
            F.count_if(d > F.lit(as_of)).alias(f"{f}__late"),
            F.count_if(d.between(F.lit(earliest), F.lit(as_of))).alias(f"{f}__ok"),
        ]
    counts = latest.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"{f}__null").cast("bigint").alias("null_text"),
                F.col(f"{f}__bad").cast("bigint").alias("unparseable"),
                F.col(f"{f}__early").cast("bigint").alias("before_2004"),
                F.col(f"{f}__late").cast("bigint").alias("after_as_of"),
                F.col(f"{f}__ok").cast("bigint").alias("valid"),
            )
            for f in dates.DATE_FIELDS
        ]
    )
    return counts.select(F.inline(rows))


def version_history(copies: DataFrame) -> DataFrame:
    """Copies, objects, daily objects, ingestion span and status count per recall.

    Two aggregation levels: per (recall, object), then per recall.  The second
    level sees one row per object holding the recall, and status sets are
    merged as sets of small sets, so no group grows with the number of copies.
    """
    per_object = copies.groupBy(KEY, "source_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_set("status")).alias("st"),
    )
    label = keys.batch_label("source_key")
    day = keys.ingest_date("source_key")
    return per_object.groupBy(KEY).agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.coalesce(label.startswith("daily_"), F.lit(False))).cast("bigint").alias("daily_objects"),
        F.min(day).alias("first_ingest"),
        F.max(day).alias("last_ingest"),
        F.size(F.array_distinct(F.flatten(F.collect_set("st")))).cast("bigint").alias("statuses"),
    )


def record_revisions(copies: DataFrame) -> DataFrame:
    real = copies.where(F.col(KEY) != PLACEHOLDER_KEY)
    return history.field_changes(real)


def recall_scd2_history(copies: DataFrame) -> DataFrame:
    real = copies.where(F.col(KEY) != PLACEHOLDER_KEY)
    return history.successive_states(real).select(
        KEY,
        "version",
        "valid_from",
        "valid_to",
        "is_current",
        "status",
        "classification",
        "termination_date",
        "reason_for_recall",
    )


def late_arrivals(copies: DataFrame, silver: DataFrame) -> DataFrame:
    label = keys.batch_label("source_key")
    first = (
        copies.where(F.coalesce(label.startswith("daily_"), F.lit(False)) & (F.col(KEY) != PLACEHOLDER_KEY))
        .groupBy(KEY)
        .agg(F.min(keys.ingest_date("source_key")).alias("first_daily"))
    )
    current = silver.where(F.col("report_date").isNotNull()).select(KEY, "report_date")
    return current.join(first, KEY).select(
        KEY, "report_date", "first_daily", F.datediff("first_daily", "report_date").alias("days_to_land")
    )


def missed_by_lookback(feed: DataFrame, copies: DataFrame) -> DataFrame:
    published = feed.where(F.col(KEY) != PLACEHOLDER_KEY).select(KEY, "report_date", "status").dropDuplicates([KEY])
    landed = copies.select(KEY).distinct()
    return published.join(landed, KEY, "left_anti")


def feed_silver_reconcile(feed: DataFrame, latest: DataFrame) -> DataFrame:
    f = feed.where(F.col(KEY) != PLACEHOLDER_KEY).select(*RECORD_FIELDS).distinct().alias("f")
    lake = latest.where(F.col(KEY) != PLACEHOLDER_KEY).select(*RECORD_FIELDS).alias("l")
    joined = f.join(lake, F.col(f"f.{KEY}") == F.col(f"l.{KEY}"), "full_outer")
    side = (
        F.when(F.col(f"l.{KEY}").isNull(), "feed_only")
        .when(F.col(f"f.{KEY}").isNull(), "lake_only")
        .otherwise("differs")
    )
    empty = F.array().cast("array<string>")
    return (
        joined.select(
            F.coalesce(F.col(f"f.{KEY}"), F.col(f"l.{KEY}")).alias(KEY),
            side.alias("side"),
            differing_fields("f", "l", VALUE_FIELDS).alias("_diff"),
        )
        .where((F.col("side") != "differs") | (F.size("_diff") > 0))
        .select(KEY, "side", F.when(F.col("side") == "differs", F.col("_diff")).otherwise(empty).alias("differing_fields"))
    )


def stale_recalls(latest: DataFrame, as_of: dt.date, max_age_days: int = 180) -> DataFrame:
    last_seen = keys.ingest_date("source_key")
    return (
        latest.where(F.col("status") == "Ongoing")
        .select(KEY, "status", "report_date", last_seen.alias("last_seen"))
        .withColumn("days_since_seen", F.datediff(F.lit(as_of), F.col("last_seen")))
        .where(F.col("days_since_seen") > max_age_days)
    )


def missing_daily_runs(listing: DataFrame) -> DataFrame:
    """Days without a daily batch between a landing zone's first and last daily batch."""
    daily = listing.where(
        keys.is_batch_key("source_key")
        & (F.col("byte_length") > 0)
        & F.coalesce(keys.batch_label("source_key").startswith("daily_"), F.lit(False))
    ).select(keys.landing("source_key").alias("landing"), keys.ingest_date("source_key").alias("day"))
    daily = daily.where(F.col("day").isNotNull() & F.col("landing").isNotNull())
    covered = daily.distinct()
    spans = daily.groupBy("landing").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = spans.select("landing", F.explode(F.sequence("lo", "hi")).alias("day"))
    return calendar.join(covered, ["landing", "day"], "left_anti")


def parse_dates_of_copies(versions: DataFrame, strict: bool = False) -> DataFrame:
    copies = versions.dropDuplicates(["source_key", "source_pos"])
    return dates.parse_dates(copies, strict=strict).select("source_key", "source_pos", *dates.DATE_FIELDS)


def silver_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    fields = [c for c in SILVER_COLUMNS if c != KEY]
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col(f"o.{KEY}") == F.col(f"n.{KEY}"), "full_outer")
    change = (
        F.when(F.col(f"o.{KEY}").isNull(), "inserted")
        .when(F.col(f"n.{KEY}").isNull(), "removed")
        .otherwise("updated")
    )
    empty = F.array().cast("array<string>")
    return (
        joined.select(
            F.coalesce(F.col(f"n.{KEY}"), F.col(f"o.{KEY}")).alias(KEY),
            change.alias("change"),
            differing_fields("o", "n", fields).alias("_diff"),
        )
        .where((F.col("change") != "updated") | (F.size("_diff") > 0))
        .select(KEY, "change", F.when(F.col("change") == "updated", F.col("_diff")).otherwise(empty).alias("changed_fields"))
    )


def classification_changes(copies: DataFrame) -> DataFrame:
    """Classification changes between successive copies of a recall.

    Built on the field change log; ``changed_on`` is the ingestion day of the
    copy that carries the new class, and ``to_class_one`` flags upgrades to the
    most serious class.
    """
    changes = record_revisions(copies).where(F.col("field") == "classification")
    return changes.select(
        KEY,
        F.col("old_value").alias("old_class"),
        F.col("new_value").alias("new_class"),
        keys.ingest_date("source_key").alias("changed_on"),
        "source_key",
        "source_pos",
        F.coalesce(F.col("new_value") == "Class I", F.lit(False)).alias("to_class_one"),
    )


def daily_batch_latency(listing: DataFrame) -> DataFrame:
    """Hours from the end of each daily batch's report window to its write time.

    The window ends at the close of the label's end day (midnight UTC after
    it); a negative value would mean the batch was written before its window
    closed.
    """
    label = keys.batch_label("source_key")
    end_day = F.try_to_date(F.regexp_extract(label, r"^daily_[0-9]{8}_([0-9]{8})$", 1), "yyyyMMdd")
    daily = listing.where(
        keys.is_batch_key("source_key") & F.coalesce(label.rlike(r"^daily_[0-9]{8}_[0-9]{8}$"), F.lit(False))
    )
    closes = F.to_timestamp(F.date_add(end_day, 1))
    return daily.select(
        "source_key",
        end_day.alias("window_end"),
        "written_at",
        ((F.unix_micros(F.col("written_at").cast("timestamp")) - F.unix_micros(closes)) / 3.6e9).alias(
            "latency_hours"
        ),
    )


def recall_event_rollup(versions: DataFrame, as_of: dt.date, earliest: dt.date = EARLIEST_PLAUSIBLE) -> DataFrame:
    """Per source event: its current recalls, firms, classifications and lag range.

    The event of a recall is the one its newest copy names.  Lags follow the
    disclosure-lag rule (start date within [2004-01-01, as_of], both dates set).
    """
    batch = versions.where(keys.is_batch_key("source_key"))
    winners = latest_per_key(conform_records(batch, keep=("source_key", "source_pos", "event_id")))
    typed = dates.parse_dates(winners)
    start, report = F.col("recall_initiation_date"), F.col("report_date")
    lag = F.when(report.isNotNull() & start.between(F.lit(earliest), F.lit(as_of)), F.datediff(report, start))
    return (
        typed.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("recalls"),
            F.array_sort(F.collect_set("recalling_firm")).alias("firms"),
            F.array_sort(F.collect_set("classification")).alias("classifications"),
            F.min(lag).alias("min_lag"),
            F.max(lag).alias("max_lag"),
        )
    )
