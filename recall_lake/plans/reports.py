"""Analytical reports over the current state and the disclosure lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recall_lake.functions import text
from recall_lake.plans.gold import SERIOUS_CLASS


def lag_by_firm(lags: DataFrame) -> DataFrame:
    return (
        lags.where(F.col("recalling_firm").isNotNull())
        .groupBy("recalling_firm")
        .agg(
            F.count(F.lit(1)).alias("lag_rows"),
            F.avg("lag_days").alias("avg_lag"),
            F.max("lag_days").alias("max_lag"),
        )
    )


def lag_by_year_class(lags: DataFrame) -> DataFrame:
    return lags.groupBy(F.year("report_date").alias("year"), "classification").agg(
        F.count(F.lit(1)).alias("lag_rows"),
        F.min("lag_days").alias("min_lag"),
        F.avg("lag_days").alias("avg_lag"),
        F.max("lag_days").alias("max_lag"),
    )


def top_firms_by_year(silver: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` firms per report year; the rank filter plans as a WindowGroupLimit."""
    counts = (
        silver.where(F.col("report_date").isNotNull() & F.col("recalling_firm").isNotNull())
        .groupBy(F.year("report_date").alias("year"), "recalling_firm")
        .agg(F.count(F.lit(1)).alias("recall_count"))
    )
    w = Window.partitionBy("year").orderBy(F.col("recall_count").desc(), F.col("recalling_firm").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("year", "rank", "recalling_firm", "recall_count")
    )


def state_hazard_matrix(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("state").isNotNull())
        .groupBy("state", "hazard_category")
        .agg(F.count(F.lit(1)).alias("recall_count"))
    )


def weekly_volume(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(
            F.count(F.lit(1)).alias("recalls"),
            F.count_if(F.col("classification") == SERIOUS_CLASS).cast("bigint").alias("class_one"),
            F.count_if(F.col("hazard_category") == "pathogen").cast("bigint").alias("pathogen"),
        )
    )


def hazard_share_by_year(silver: DataFrame) -> DataFrame:
    cells = (
        silver.where(F.col("report_date").isNotNull())
        .groupBy(F.year("report_date").alias("year"), "hazard_category")
        .agg(F.count(F.lit(1)).alias("recalls"))
    )
    # The window runs over the aggregated cells (years x four categories).
    per_year = Window.partitionBy("year")
    return cells.withColumn("year_total", F.sum("recalls").over(per_year)).withColumn(
        "share", F.col("recalls") / F.col("year_total")
    )


def reason_keyword_search(silver: DataFrame, term: str) -> DataFrame:
    needle = term.lower()
    in_reason = F.coalesce(F.lower("reason_for_recall").contains(needle), F.lit(False))
    in_product = F.coalesce(F.lower("product_description").contains(needle), F.lit(False))
    return silver.where(in_reason | in_product).select(
        "recall_number",
        "report_date",
        "recalling_firm",
        "hazard_category",
        F.when(in_reason & in_product, "both").when(in_reason, "reason").otherwise("product").alias("matched_in"),
    )


def term_occurrences(silver: DataFrame, column: str = "reason_for_recall") -> DataFrame:
    """(recall_number, term, occurrences) for every term of every text.

    Grouping by recall and term reuses the key partitioning of the current
    state, so only the final per-term aggregation shuffles.
    """
    return (
        silver.where(F.col(column).isNotNull())
        .select("recall_number", F.explode(text.terms(column)).alias("term"))
        .groupBy("recall_number", "term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def reason_term_frequencies(silver: DataFrame) -> DataFrame:
    unlabelled = silver.where(F.col("hazard_category") == "other")
    return term_occurrences(unlabelled).groupBy("term").agg(
        F.count(F.lit(1)).alias("recalls"), F.sum("occurrences").cast("bigint").alias("occurrences")
    )

