"""Data-quality checks of the current state and of the raw copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.functions import keys
from recall_lake.plans import gold
from recall_lake.schemas import KEY

PLACEHOLDER_KEY = "N/A"
PAGING_LIMIT = 25_000


def dq_freshness(silver: DataFrame) -> DataFrame:
    return silver.agg(
        F.count(F.lit(1)).alias("total_rows"), F.max("report_date").alias("latest_report")
    )


def dq_duplicate_keys(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Keys held by more than one row (pass distinct copies for the raw side)."""
    return (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dq_placeholder_keys(copies: DataFrame) -> DataFrame:
    """Placeholder keys before and after keeping one row per key.

    ``copies`` are the distinct batch copies.  The current state holds one row
    per distinct key of those copies, so it holds the placeholder exactly when
    some copy does; both counts come from one pass over the copies.
    """
    is_na = F.col(KEY) == PLACEHOLDER_KEY
    return copies.agg(
        F.count_distinct(F.when(is_na, F.col(KEY))).cast("bigint").alias("na_recall_numbers"),
        F.count_if(is_na).cast("bigint").alias("na_copies"),
    )


def dq_hazard_split(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy("hazard_category")
        .agg(F.count(F.lit(1)).alias("recalls"))
        .orderBy(F.col("recalls").desc(), F.col("hazard_category").asc())
    )


def dq_null_dates(silver: DataFrame) -> DataFrame:
    """Null date counts as sums, so an empty table gives nulls, not zeros."""
    return silver.agg(
        F.sum(F.when(F.col("report_date").isNull(), 1).otherwise(0)).cast("bigint").alias("null_report_date"),
        F.sum(F.when(F.col("recall_initiation_date").isNull(), 1).otherwise(0))
        .cast("bigint")
        .alias("null_initiation_date"),
    )


def dq_lag_summary(lags: DataFrame) -> DataFrame:
    return lags.agg(
        F.min("lag_days").alias("min_lag"),
        F.avg("lag_days").alias("avg_lag"),
        F.max("lag_days").alias("max_lag"),
        F.count(F.lit(1)).alias("rows_in_table"),
    )


def dq_longest_lags(lags: DataFrame, top: int = 5) -> DataFrame:
    return (
        lags.orderBy(F.col("lag_days").desc(), F.col("recall_number").asc())
        .limit(top)
        .select("recall_number", "recalling_firm", "recall_initiation_date", "report_date", "lag_days")
    )


def dq_batch_audit(listing: DataFrame, versions: DataFrame, limit: int = PAGING_LIMIT) -> DataFrame:
    """Records present in each batch object against its declared total."""
    batches = listing.where(keys.is_batch_key("source_key")).select(
        "source_key", F.col("meta_total").alias("declared_total")
    )
    present = (
        versions.where(keys.is_batch_key("source_key"))
        .groupBy("source_key")
        .agg(F.count_distinct("source_pos").alias("records"))
    )
    return batch_audit_rows(batches.join(present, "source_key", "left"), limit)


def batch_audit_rows(df: DataFrame, limit: int = PAGING_LIMIT) -> DataFrame:
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    total = F.col("declared_total")
    extra = [c for c in df.columns if c not in ("source_key", "records", "declared_total")]
    return df.select(
        "source_key",
        *extra,
        records.alias("records"),
        total.cast("bigint").alias("declared_total"),
        F.when(total.isNotNull(), records == total).alias("is_complete"),
        F.when(total.isNotNull(), total > limit).alias("over_limit"),
    )


def quality_report(silver: DataFrame, as_of, earliest=gold.EARLIEST_INITIATION) -> DataFrame:
    """The seven checks as one summary row, in two aggregation passes.

    The first pass groups by key (the current state is already partitioned by
    key after de-duplication, so it adds no shuffle) and the second folds the
    per-key figures into one row; no join of single-row results is needed.
    """
    start, report = F.col("recall_initiation_date"), F.col("report_date")
    eligible = report.isNotNull() & start.between(F.lit(earliest), F.lit(as_of))
    lag = F.when(eligible, F.datediff(report, start))
    per_key = silver.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(report).alias("latest"),
        F.sum(F.when(report.isNull(), 1).otherwise(0)).alias("null_report"),
        F.sum(F.when(start.isNull(), 1).otherwise(0)).alias("null_start"),
        F.min(lag).alias("lag_min"),
        F.max(lag).alias("lag_max"),
        F.sum(lag).alias("lag_sum"),
        F.count(lag).alias("lag_n"),
    )
    summary = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.max("latest").alias("latest_report"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_keys"),
        F.sum(F.when(F.col(KEY) == PLACEHOLDER_KEY, F.col("n")).otherwise(0)).alias("na_sum"),
        F.sum("null_report").cast("bigint").alias("null_report_date"),
        F.sum("null_start").cast("bigint").alias("null_initiation_date"),
        F.min("lag_min").alias("min_lag"),
        (F.sum("lag_sum") / F.sum("lag_n")).cast("double").alias("avg_lag"),
        F.max("lag_max").alias("max_lag"),
        F.coalesce(F.sum("lag_n"), F.lit(0)).cast("bigint").alias("lag_rows"),
    )
    return summary.select(
        "total_rows",
        "latest_report",
        "duplicate_keys",
        (F.col("duplicate_keys") == 0).alias("passed"),
        F.coalesce(F.col("na_sum"), F.lit(0)).cast("bigint").alias("na_recall_numbers"),
        "null_report_date",
        "null_initiation_date",
        F.col("min_lag").cast("int").alias("min_lag"),
        "avg_lag",
        F.col("max_lag").cast("int").alias("max_lag"),
        "lag_rows",
    )
