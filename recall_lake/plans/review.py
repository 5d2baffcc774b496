"""Compare keyword labels with stored labels and with human reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recall_lake.functions import hazard
from recall_lake.schemas import KEY


def hazard_rule_drift(stored: DataFrame) -> DataFrame:
    """Stored rows whose label differs from what the current rules give."""
    current = hazard.classify("reason_for_recall")
    return stored.select(
        KEY,
        F.col("hazard_category").alias("stored_category"),
        current.alias("current_category"),
        "reason_for_recall",
    ).where(F.col("stored_category") != F.col("current_category"))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """The latest review per recall (ties by the greater review id), label normalised."""
    w = Window.partitionBy(KEY).orderBy(F.col("reviewed_at").desc(), F.col("review_id").desc())
    return (
        reviews.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .select(KEY, hazard.normalize_label("reviewed_category").alias("reviewed_category"))
    )


def rule_review_agreement(silver: DataFrame, reviews: DataFrame) -> DataFrame:
    matched = silver.select(KEY, F.col("hazard_category").alias("rule_category")).join(latest_reviews(reviews), KEY)
    return matched.groupBy("rule_category", "reviewed_category").agg(F.count(F.lit(1)).alias("recalls"))


def reviewer_disagreement(reviews: DataFrame) -> DataFrame:
    """Recalls whose reviews disagree after label normalisation, for a further review.

    One row per recall with more than one distinct normalised label: the
    number of reviews, the distinct labels and reviewers (sorted), and the
    label of the latest review.
    """
    labelled = reviews.withColumn("label", hazard.normalize_label("reviewed_category"))
    latest = F.max_by(F.col("label"), F.struct(F.col("reviewed_at"), F.col("review_id")))
    grouped = labelled.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.array_sort(F.collect_set("reviewer")).alias("reviewers"),
        latest.alias("latest_label"),
    )
    return grouped.where(F.size("labels") > 1)
