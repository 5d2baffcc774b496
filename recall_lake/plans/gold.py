"""Dashboard summary tables built from the current state.

Each function maps the current-state table to one summary.  Counting runs as
a partial (map-side) and a final aggregation; the top-k tables plan as
TakeOrderedAndProject, so no global sort of the whole table happens.  Ties in
every ranking are broken by the group value or recall number, ascending.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EARLIEST_INITIATION = dt.date(2004, 1, 1)
TOP_FIRMS = 20
LATEST_CLASS_ONE = 25
SERIOUS_CLASS = "Class I"


def in_order(summary: DataFrame, name: str) -> DataFrame:
    """A summary table in the order in which it is shown; a stored table keeps none."""
    largest = F.col("recall_count").desc()
    order = {
        "recalls_by_year_class": [F.col("year").asc(), F.col("classification").asc_nulls_first()],
        "recalls_by_hazard": [F.col("year").asc(), F.col("hazard_category").asc_nulls_first()],
        "recalls_by_state": [largest, F.col("state").asc()],
        "recalls_by_firm": [largest, F.col("recalling_firm").asc()],
        "latest_class_one": [F.col("report_date").desc_nulls_last(), F.col("recall_number").asc()],
    }
    return summary.orderBy(*order[name]) if name in order else summary


def recalls_by_year_class(silver: DataFrame) -> DataFrame:
    counts = (
        silver.where(F.col("report_date").isNotNull())
        .groupBy(F.year("report_date").alias("year"), "classification")
        .agg(F.count(F.lit(1)).alias("recall_count"))
    )
    return in_order(counts, "recalls_by_year_class")


def recalls_by_hazard(silver: DataFrame) -> DataFrame:
    counts = (
        silver.where(F.col("report_date").isNotNull())
        .groupBy(F.year("report_date").alias("year"), "hazard_category")
        .agg(F.count(F.lit(1)).alias("recall_count"))
    )
    return in_order(counts, "recalls_by_hazard")


def recalls_by_state(silver: DataFrame) -> DataFrame:
    counts = silver.where(F.col("state").isNotNull()).groupBy("state").agg(F.count(F.lit(1)).alias("recall_count"))
    return in_order(counts, "recalls_by_state")


def recalls_by_firm(silver: DataFrame, top: int = TOP_FIRMS) -> DataFrame:
    firms = silver.where(F.col("recalling_firm").isNotNull()).groupBy("recalling_firm")
    return in_order(firms.agg(F.count(F.lit(1)).alias("recall_count")), "recalls_by_firm").limit(top)


def disclosure_lag(silver: DataFrame, as_of: dt.date, earliest: dt.date = EARLIEST_INITIATION) -> DataFrame:
    """Days from a recall's start to its report, for plausible start dates."""
    start, report = F.col("recall_initiation_date"), F.col("report_date")
    return silver.where(
        report.isNotNull() & start.between(F.lit(earliest), F.lit(as_of))
    ).select(
        "recall_number",
        "recalling_firm",
        "classification",
        "recall_initiation_date",
        "report_date",
        F.datediff(report, start).alias("lag_days"),
    )


def latest_class_one(silver: DataFrame, top: int = LATEST_CLASS_ONE) -> DataFrame:
    return (
        in_order(silver.where(F.col("classification") == SERIOUS_CLASS), "latest_class_one")
        .limit(top)
        .select(
            "recall_number",
            "recalling_firm",
            "state",
            "product_description",
            "reason_for_recall",
            "hazard_category",
            "report_date",
            "status",
        )
    )


def gold_tables(silver: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """The six dashboard tables by name."""
    return {
        "recalls_by_year_class": recalls_by_year_class(silver),
        "recalls_by_state": recalls_by_state(silver),
        "recalls_by_firm": recalls_by_firm(silver),
        "recalls_by_hazard": recalls_by_hazard(silver),
        "disclosure_lag": disclosure_lag(silver, as_of),
        "latest_class_one": latest_class_one(silver),
    }


# The summaries that are plain counts, so that changes can be added to them.
COUNTS = {
    "recalls_by_year_class": recalls_by_year_class,
    "recalls_by_state": recalls_by_state,
    "recalls_by_hazard": recalls_by_hazard,
}


def changed_counts(name: str, counts: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """A summary of ``COUNTS`` after some recalls changed, given only those recalls' old and new rows.

    A recall takes one from its old group and gives one to its new group.
    """
    gone = COUNTS[name](before).withColumn("recall_count", -F.col("recall_count"))
    parts = counts.unionByName(gone).unionByName(COUNTS[name](after))
    groups = [column for column in counts.columns if column != "recall_count"]
    return parts.groupBy(*groups).agg(F.sum("recall_count").alias("recall_count")).where("recall_count > 0")


PREVIEW_ROWS = 10


def _preview(table: str, df: DataFrame, order, year, group_value, recall_count) -> DataFrame:
    top = df.orderBy(*order).limit(PREVIEW_ROWS)
    # The window runs over at most ten rows that the limit already produced.
    w = Window.orderBy(*order)
    return top.select(
        F.lit(table).alias("table_name"),
        F.row_number().over(w).cast("int").alias("position"),
        year.cast("int").alias("year"),
        group_value.cast("string").alias("group_value"),
        recall_count.cast("bigint").alias("recall_count"),
    )


def gold_preview(silver: DataFrame) -> DataFrame:
    """Ten-row previews of five summary tables, in one frame."""
    no_year = F.lit(None).cast("int")
    yc = recalls_by_year_class(silver)
    hz = recalls_by_hazard(silver)
    st = recalls_by_state(silver)
    fm = recalls_by_firm(silver)
    c1 = latest_class_one(silver)
    parts = [
        _preview(
            "recalls_by_year_class", yc,
            [F.col("year").desc(), F.col("classification").asc_nulls_first()],
            F.col("year"), F.col("classification"), F.col("recall_count"),
        ),
        _preview(
            "recalls_by_hazard", hz,
            [F.col("year").desc(), F.col("hazard_category").asc_nulls_first()],
            F.col("year"), F.col("hazard_category"), F.col("recall_count"),
        ),
        _preview(
            "recalls_by_state", st,
            [F.col("recall_count").desc(), F.col("state").asc()],
            no_year, F.col("state"), F.col("recall_count"),
        ),
        _preview(
            "recalls_by_firm", fm,
            [F.col("recall_count").desc(), F.col("recalling_firm").asc()],
            no_year, F.col("recalling_firm"), F.col("recall_count"),
        ),
        _preview(
            "latest_class_one", c1,
            [F.col("report_date").desc_nulls_last(), F.col("recall_number").asc()],
            no_year, F.col("recall_number"), F.lit(None).cast("bigint"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
