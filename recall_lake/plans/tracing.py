"""Follow recalls through time and to the products they name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recall_lake.functions import dates, hazard, keys
from recall_lake.operators import history
from recall_lake.operators.conform import conform_records
from recall_lake.operators.latest import latest_per_key
from recall_lake.plans import silver
from recall_lake.schemas import KEY, SILVER_COLUMNS, SOURCE_COLUMNS, VALUE_FIELDS

NO_NUMBER = "N/A"
# A barcode: exactly twelve digits right after the letters UPC, or after spaces only.
BARCODE = r"(?i)UPC *([0-9]{12})(?![0-9])"


def unnumbered_recalls(versions: DataFrame) -> DataFrame:
    """One typed, labelled row for each recall published without a number.

    Such a recall is told by its event and product together; null is a value
    of its own in both.  The newest copy gives the other columns.
    """
    copies = silver.batch_copies(versions).where(F.col(KEY) == NO_NUMBER)
    newest = latest_per_key(conform_records(copies, keep=(*SOURCE_COLUMNS, "event_id")), ["event_id", "product_description"])
    typed = dates.parse_dates(newest).withColumn("hazard_category", hazard.classify("reason_for_recall"))
    others = [name for name in SILVER_COLUMNS if name not in (KEY, "product_description")]
    return typed.select("event_id", "product_description", *others)


def upc_recall_index(versions: DataFrame) -> DataFrame:
    """Per product barcode, the recalls whose description names it."""
    fields = (KEY, "status", "report_date", "product_description")
    numbered = silver.silver_build(versions).where(F.col(KEY) != NO_NUMBER).select(*fields)
    others = unnumbered_recalls(versions).withColumn(KEY, F.lit(NO_NUMBER)).select(*fields)
    codes = F.array_distinct(F.regexp_extract_all("product_description", F.lit(BARCODE), F.lit(1)))
    named = numbered.unionByName(others).select(KEY, "status", "report_date", F.explode(codes).alias("upc"))
    return named.groupBy("upc").agg(
        F.count(F.lit(1)).alias("recalls"),
        F.array_sort(F.collect_set(KEY)).alias("recall_numbers"),
        F.count_if(F.col("status") == "Ongoing").alias("ongoing"),
        F.max("report_date").alias("latest_report"),
    )


def recall_event_timeline(versions: DataFrame) -> DataFrame:
    """Per source event, its recalls and the first and last day on which one of them changed.

    A recall belongs to the event of its newest copy.  It changes at each copy
    that differs from the one before.  One shuffle by recall serves both.
    """
    copies = silver.batch_copies(versions).where(F.col(KEY) != NO_NUMBER)
    order = F.struct("source_key", "source_pos")
    value = F.struct(*VALUE_FIELDS)
    before = F.lag(value).over(Window.partitionBy(KEY).orderBy("source_key", "source_pos"))
    changed = copies.withColumn("before", before).withColumn(
        "changed_on", F.when(F.col("before").isNotNull() & ~F.col("before").eqNullSafe(value), keys.ingest_date("source_key"))
    )
    recalls = changed.groupBy(KEY).agg(
        F.max_by("event_id", order).alias("event_id"), F.min("changed_on").alias("first"), F.max("changed_on").alias("last")
    )
    return recalls.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("recalls"),
        F.count("first").alias("changed_recalls"),
        F.min("first").alias("first_changed"),
        F.max("last").alias("last_changed"),
    )


def time_to_termination(versions: DataFrame) -> DataFrame:
    """Share of recalls still open so many days after their report, per classification.

    A product-limit (Kaplan-Meier) estimate: recalls without a termination date
    count as open up to the ingestion day of their newest copy.  The windows run
    over one row per classification and day count, not over recalls.
    """
    newest = dates.parse_dates(silver.latest_copies(versions)).where(F.col("report_date").isNotNull())
    ended = F.col("termination_date").isNotNull()
    seen = newest.where(ended | ~F.col("status").eqNullSafe("Terminated")).select(
        "classification",
        ended.alias("ended"),
        F.date_diff(F.coalesce("termination_date", keys.ingest_date("source_key")), "report_date").alias("days"),
    )
    counts = seen.where("days >= 0").groupBy("classification", "days").agg(
        F.count(F.lit(1)).alias("recalls"), F.count_if("ended").alias("ended")
    )
    per_class = Window.partitionBy("classification")
    at_risk = F.sum("recalls").over(per_class.orderBy(F.desc("days")))
    counts = counts.withColumn("at_risk", at_risk).where("ended > 0")
    stay_open = F.product(1 - F.col("ended") / F.col("at_risk")).over(per_class.orderBy("days"))
    return counts.select("classification", "days", "at_risk", "ended", stay_open.alias("open_share"))


def informative_copies(versions: DataFrame) -> DataFrame:
    """The copies that bring something new: first ones, and those that differ from the copy before in any field."""
    copies = silver.distinct_batch_copies(versions)
    fields = [name for name in copies.columns if name not in (KEY, *SOURCE_COLUMNS)]
    paired = history.with_previous(copies, fields=fields)
    same = F.struct(*fields).eqNullSafe(F.struct(*[F.col(f"prev.{name}").alias(name) for name in fields]))
    return paired.where(F.col("prev").isNull() | ~same).select(copies.columns)
