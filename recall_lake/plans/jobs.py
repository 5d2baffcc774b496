"""Ready-to-run jobs over a folder of lake tables.

Each job takes a Spark session and the folder that holds the lake's Parquet
tables (``recall_versions``, ``bronze_batches``, ``feed_records``,
``stored_recalls``, ``reviewed_hazards``) and returns a DataFrame.  Jobs that
write put their output in a fresh folder under ``spark.checkpoint.dir``.
Run-day parameters default to the values below and can be overridden.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recall_lake.functions import dates, hazard, keys
from recall_lake.operators import backfill, classifier, extract, frequent, sketches, topics
from recall_lake.operators import upsert as upsert_ops
from recall_lake.operators.conform import conform_records
from recall_lake.plans import audits, firms, gold, loads, quality, reports, review, silver, tracing
from recall_lake.schemas import RECORD_FIELDS
from recall_lake.session import stored, work_dir
from recall_lake.sources import bronze, tables
from recall_lake.sources.lake import CURRENT_STATE, scratch_lake

RUN_DAY = dt.date(2026, 10, 8)
CATCH_UP_TIME = dt.datetime(2026, 10, 9, 14, 5)
# The landing zone that the daily runs write to.
LANDING = "s3://recall-landing"


def _silver(spark: SparkSession, base: str) -> DataFrame:
    return silver.silver_build(tables.record_versions(spark, base))


def _lags(spark: SparkSession, base: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    return gold.disclosure_lag(_silver(spark, base), as_of)


# -- current state -----------------------------------------------------------

def silver_build(spark: SparkSession, base: str) -> DataFrame:
    """Current state: one typed, hazard-labelled row per recall from the newest batch copy."""
    return _silver(spark, base)


def latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Newest copy of each recall (greatest object key, then position), fields still text."""
    return silver.latest_copies(tables.record_versions(spark, base))


def conform_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Every copy forced onto the eleven declared fields; a null recall number fails the job."""
    return conform_records(tables.record_versions(spark, base))


# -- hazard labels -----------------------------------------------------------

def _labelled(spark: SparkSession, base: str, name: str, expr) -> DataFrame:
    latest = silver.latest_copies(tables.record_versions(spark, base))
    return latest.select("recall_number", "reason_for_recall", expr.alias(name))


def flag_allergen(spark: SparkSession, base: str) -> DataFrame:
    """Per recall, whether the reason points to an undeclared allergen."""
    return _labelled(spark, base, "is_allergen", hazard.is_allergen("reason_for_recall"))


def flag_pathogen(spark: SparkSession, base: str) -> DataFrame:
    """Per recall, whether the reason names a pathogen or toxin."""
    return _labelled(spark, base, "is_pathogen", hazard.is_pathogen("reason_for_recall"))


def flag_foreign_material(spark: SparkSession, base: str) -> DataFrame:
    """Per recall, whether the reason points to foreign material."""
    return _labelled(spark, base, "is_foreign_material", hazard.is_foreign_material("reason_for_recall"))


def classify_hazard(spark: SparkSession, base: str) -> DataFrame:
    """Per recall, the first matching hazard category of the ordered keyword rules."""
    return _labelled(spark, base, "hazard_category", hazard.classify("reason_for_recall"))


# -- dashboard tables --------------------------------------------------------

def _stored_summary(spark: SparkSession, name: str, summary: DataFrame) -> DataFrame:
    """Replace one named summary table and show it."""
    return gold.in_order(scratch_lake(spark).replace(name, summary), name)


def recalls_by_year_class(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard: recalls per report year and classification."""
    return _stored_summary(spark, "recalls_by_year_class", gold.recalls_by_year_class(_silver(spark, base)))


def recalls_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard: recalls per firm state, largest first."""
    return _stored_summary(spark, "recalls_by_state", gold.recalls_by_state(_silver(spark, base)))


def recalls_by_firm(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard: the 20 firms with the most recalls."""
    return _stored_summary(spark, "recalls_by_firm", gold.recalls_by_firm(_silver(spark, base)))


def recalls_by_hazard(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard: recalls per report year and hazard category."""
    return _stored_summary(spark, "recalls_by_hazard", gold.recalls_by_hazard(_silver(spark, base)))


def disclosure_lag(spark: SparkSession, base: str) -> DataFrame:
    """Days from recall start to report for plausible start dates (2004 to the run day)."""
    return _stored_summary(spark, "disclosure_lag", _lags(spark, base))


def latest_class_one(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard: the 25 most recently reported Class I recalls."""
    return _stored_summary(spark, "latest_class_one", gold.latest_class_one(_silver(spark, base)))


def gold_preview(spark: SparkSession, base: str) -> DataFrame:
    """Ten-row previews of five dashboard tables."""
    return gold.gold_preview(_silver(spark, base))


# -- quality checks ----------------------------------------------------------

def dq_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Row count and latest report date of the current state."""
    return quality.dq_freshness(_silver(spark, base))


def dq_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Recall numbers held by more than one raw copy."""
    copies = silver.distinct_batch_copies(tables.record_versions(spark, base))
    return quality.dq_duplicate_keys(copies)


def dq_placeholder_keys(spark: SparkSession, base: str) -> DataFrame:
    """'N/A' keys before (copies) and after (current state) de-duplication."""
    copies = silver.distinct_batch_copies(tables.record_versions(spark, base))
    return quality.dq_placeholder_keys(copies)


def dq_hazard_split(spark: SparkSession, base: str) -> DataFrame:
    """Current recalls per hazard category, largest first."""
    return quality.dq_hazard_split(_silver(spark, base))


def dq_null_dates(spark: SparkSession, base: str) -> DataFrame:
    """Current recalls without a report or initiation date (sums, null when empty)."""
    return quality.dq_null_dates(_silver(spark, base))


def dq_lag_summary(spark: SparkSession, base: str) -> DataFrame:
    """Minimum, mean, maximum and count of disclosure lags."""
    return quality.dq_lag_summary(_lags(spark, base))


def dq_longest_lags(spark: SparkSession, base: str) -> DataFrame:
    """The five longest disclosure lags, for manual review."""
    return quality.dq_longest_lags(_lags(spark, base))


def dq_batch_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per listed batch: records present against the declared total and the paging limit."""
    return quality.dq_batch_audit(tables.bronze_listing(spark, base), tables.record_versions(spark, base))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """The seven quality checks as one row, with a pass flag for duplicate keys."""
    return quality.quality_report(_silver(spark, base), RUN_DAY)


# -- estimates ---------------------------------------------------------------

def approx_distinct_firms_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct firm names per report year (HLL sketch)."""
    rows = _silver(spark, base).where(F.col("report_date").isNotNull() & F.col("recalling_firm").isNotNull())
    return sketches.distinct_estimate(
        rows.withColumn("year", F.year("report_date")), ["year"], "recalling_firm", "est_firms"
    )


def approx_distinct_keys_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct recall numbers landed per ingestion month (HLL sketch)."""
    copies = silver.batch_copies(tables.record_versions(spark, base))
    month = F.date_format(keys.ingest_date("source_key"), "yyyy-MM")
    return sketches.distinct_estimate(copies.withColumn("ingest_month", month), ["ingest_month"], "recall_number", "est_keys")


def approx_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile lag per classification."""
    q = sketches.quantiles(_lags(spark, base), ["classification"], "lag_days", (0.5, 0.9, 0.99), ("p50", "p90", "p99"))
    return q.select("classification", F.col("_rows").alias("lag_rows"), "p50", "p90", "p99")


# -- reports -----------------------------------------------------------------

def lag_by_firm(spark: SparkSession, base: str) -> DataFrame:
    """Disclosure lag count, mean and maximum per firm name."""
    return reports.lag_by_firm(_lags(spark, base))


def lag_by_year_class(spark: SparkSession, base: str) -> DataFrame:
    """Disclosure lag statistics per report year and classification."""
    return reports.lag_by_year_class(_lags(spark, base))


def top_firms_by_year(spark: SparkSession, base: str) -> DataFrame:
    """The five firms with the most recalls in each report year."""
    return reports.top_firms_by_year(_silver(spark, base))


def state_hazard_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Current recalls per firm state and hazard category."""
    return reports.state_hazard_matrix(_silver(spark, base))


def weekly_volume(spark: SparkSession, base: str) -> DataFrame:
    """Recalls, Class I recalls and pathogen recalls per report date."""
    return reports.weekly_volume(_silver(spark, base))


def hazard_share_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Share of each hazard category among a year's recalls."""
    return reports.hazard_share_by_year(_silver(spark, base))


def reason_keyword_search(spark: SparkSession, base: str, term: str = "listeria") -> DataFrame:
    """Recalls whose reason or product text mentions the term (default 'listeria')."""
    return reports.reason_keyword_search(_silver(spark, base), term)


def reason_term_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Term counts in the reasons the rules label 'other', to design new rules."""
    return reports.reason_term_frequencies(_silver(spark, base))


def approx_top_reason_terms(spark: SparkSession, base: str) -> DataFrame:
    """Approximately the 50 most frequent reason terms (frequent-items sketch)."""
    return frequent.top_terms(_silver(spark, base), "reason_for_recall", 50)


# -- raw copies and listing --------------------------------------------------

def _copies(spark: SparkSession, base: str) -> DataFrame:
    return silver.distinct_batch_copies(tables.record_versions(spark, base))


def bronze_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Listed batch objects with ingestion day, batch label and size."""
    return audits.bronze_manifest(tables.bronze_listing(spark, base))


def bronze_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Copies that occur more than once as identical rows."""
    return audits.bronze_exact_duplicates(tables.record_versions(spark, base))


def in_file_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Recalls held at several positions of one batch, and whether those copies differ."""
    return audits.in_file_repeats(_copies(spark, base))


def key_format_audit(spark: SparkSession, base: str) -> DataFrame:
    """Recall numbers that are placeholders or carry stray white space or lower case."""
    return audits.key_format_audit(_copies(spark, base))


def date_quality_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per date field of the newest copies: missing, unparseable, too early, too late, valid."""
    return audits.date_quality_audit(silver.latest_copies(tables.record_versions(spark, base)), RUN_DAY)


def version_history(spark: SparkSession, base: str) -> DataFrame:
    """Per recall: copies, objects, daily objects, ingestion span and status count."""
    return audits.version_history(_copies(spark, base))


def record_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Field-level change log between consecutive copies of each recall."""
    return audits.record_revisions(_copies(spark, base))


def recall_scd2_history(spark: SparkSession, base: str) -> DataFrame:
    """Slowly-changing history: one row per successive state with its validity days."""
    return audits.recall_scd2_history(_copies(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Days from report date to a recall's first daily batch."""
    versions = tables.record_versions(spark, base)
    return audits.late_arrivals(silver.distinct_batch_copies(versions), silver.silver_build(versions))


def missed_by_lookback(spark: SparkSession, base: str) -> DataFrame:
    """Published recalls that never reached any batch."""
    return audits.missed_by_lookback(tables.feed(spark, base), silver.batch_copies(tables.record_versions(spark, base)))


def feed_silver_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Recalls missing on either side of feed and lake, or differing between them."""
    return audits.feed_silver_reconcile(
        tables.feed(spark, base), silver.latest_copies(tables.record_versions(spark, base))
    )


def stale_recalls(spark: SparkSession, base: str) -> DataFrame:
    """Open recalls whose newest copy was last landed more than 180 days before the run day."""
    return audits.stale_recalls(silver.latest_copies(tables.record_versions(spark, base)), RUN_DAY)


def missing_daily_runs(spark: SparkSession, base: str) -> DataFrame:
    """Days without a daily batch between a landing zone's first and last daily batch."""
    return audits.missing_daily_runs(tables.bronze_listing(spark, base))


def parse_dates(spark: SparkSession, base: str) -> DataFrame:
    """The four date fields of every distinct copy, parsed strictly."""
    return audits.parse_dates_of_copies(tables.record_versions(spark, base))


SNAPSHOT_DAY = dt.date(2025, 12, 31)


def silver_as_of(spark: SparkSession, base: str) -> DataFrame:
    """The current state as it stood after the snapshot day."""
    return silver.silver_as_of(tables.record_versions(spark, base), SNAPSHOT_DAY)


def silver_diff(spark: SparkSession, base: str) -> DataFrame:
    """Recalls inserted, removed or updated between the snapshot day and now."""
    versions = tables.record_versions(spark, base)
    return audits.silver_diff(silver.silver_as_of(versions, SNAPSHOT_DAY), silver.silver_build(versions))


# -- labels and reviews ------------------------------------------------------

def hazard_rule_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows whose hazard label differs from the current rules."""
    return review.hazard_rule_drift(tables.stored_current_state(spark, base))


def rule_review_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Confusion table of rule labels against the latest human review."""
    return review.rule_review_agreement(_silver(spark, base), tables.reviews(spark, base))


def firm_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Spellings of one firm that differ only in case, spacing or punctuation."""
    return firms.firm_name_variants(_silver(spark, base))


def firm_variant_components(spark: SparkSession, base: str) -> DataFrame:
    """Firm spellings linked transitively through shared source events."""
    return firms.firm_variant_components(tables.record_versions(spark, base))


# -- merge -------------------------------------------------------------------

def upsert_change_summary(spark: SparkSession, base: str) -> DataFrame:
    """What a merge into the stored table does: matched, inserted, untouched, changed."""
    return upsert_ops.change_summary(tables.stored_current_state(spark, base), _silver(spark, base))


# -- feed extracts -----------------------------------------------------------

WINDOW_START, WINDOW_END = dt.date(2016, 1, 1), dt.date(2016, 12, 31)
REPLAY_DAY = "20260923"


def window_extract(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows reported in the 2016 window, all columns."""
    return extract.window_extract(tables.feed(spark, base), WINDOW_START, WINDOW_END)


def lookback_extract(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows of the 14 days before the run day, labelled for landing."""
    return extract.lookback_extract(tables.feed(spark, base), RUN_DAY)


def single_day_extract(spark: SparkSession, base: str, day: str = REPLAY_DAY) -> DataFrame:
    """Feed rows of one replayed report day; a malformed day fails before reading."""
    extract.check_day_argument(day)
    return extract.single_day_extract(tables.feed(spark, base), day)


def reason_sample(spark: SparkSession, base: str, limit: int = 40) -> DataFrame:
    """The first 40 reasons of 2016 in landing order."""
    copies = _copies(spark, base)
    report = dates.parse_yyyymmdd("report_date")
    return (
        copies.where(report.between(F.lit(WINDOW_START), F.lit(WINDOW_END)))
        .orderBy("source_key", "source_pos")
        .limit(limit)
        .select("source_key", "source_pos", "classification", "reason_for_recall")
    )


def backfill_pending(spark: SparkSession, base: str, force: bool = False) -> DataFrame:
    """Years from 2004 to the run year without a full-year batch."""
    return backfill.pending_years(
        spark, tables.bronze_listing(spark, base), backfill.FIRST_YEAR, RUN_DAY.year, force=force
    )


# -- jobs that write ---------------------------------------------------------

def bronze_write(spark: SparkSession, base: str) -> DataFrame:
    """Re-land the batch copies of the lake as envelopes and read them back."""
    root = work_dir(spark, "bronze")
    versions = tables.record_versions(spark, base)
    listing = tables.bronze_listing(spark, base).select("source_key", "meta_last_updated")
    copies = silver.distinct_batch_copies(versions).join(listing, "source_key", "left")
    rows = copies.select(
        keys.landing("source_key").alias("landing"),
        keys.ingest_date("source_key").alias("ingest_date"),
        keys.batch_label("source_key").alias("batch_label"),
        "source_pos",
        "meta_last_updated",
        *RECORD_FIELDS,
    )
    bronze.write_envelopes(bronze.build_envelopes(rows, landing_col="landing"), root, landing_col="landing")
    return bronze.scan(spark, root).select("source_key", "source_pos", "recall_number", "report_date")


def daily_ingest(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """The daily landing: the 14-day window as one labelled batch, read back."""
    if day:
        dates.check_day_argument(day)
    return loads.daily_ingest(spark, tables.feed(spark, base), work_dir(spark, "daily"), RUN_DAY, day=day)


def backfill_load(spark: SparkSession, base: str) -> DataFrame:
    """Land one full-year batch per pending year with records; the landed copies."""
    landed = loads.backfill_years(
        spark, tables.feed(spark, base), work_dir(spark, "backfill"), RUN_DAY,
        listing=tables.bronze_listing(spark, base),
    )
    return landed.select("object_key", "source_pos", "recall_number", "report_date")


def backfill_history(spark: SparkSession, base: str, root: str | None = None, force: bool = False) -> DataFrame:
    """Resumable backfill; one row per written batch with its record count."""
    landed = loads.backfill_years(
        spark, tables.feed(spark, base), root or work_dir(spark, "backfill"), RUN_DAY,
        listing=tables.bronze_listing(spark, base), force=force,
    )
    return landed.groupBy("year", "object_key").agg(F.count(F.lit(1)).alias("records"))


def upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the current state into the stored table and read the new table back."""
    merged = upsert_ops.upsert(tables.stored_current_state(spark, base), _silver(spark, base))
    return scratch_lake(spark).replace(CURRENT_STATE, merged, key="recall_number")


def gold_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Replace the six dashboard tables; one row per table with its stored row count."""
    # The six summaries share one current state, stored once.
    return loads.gold_refresh(scratch_lake(spark), stored(_silver(spark, base), "current_state"), RUN_DAY)


def daily_run(spark: SparkSession, base: str) -> DataFrame:
    """The whole daily cycle over the feed, the raw copies and the stored table; the new current state."""
    lake = scratch_lake(spark)
    lake.replace(CURRENT_STATE, tables.stored_current_state(spark, base), key="recall_number")
    state, _ = loads.daily_run(
        lake, tables.feed(spark, base), work_dir(spark, "bronze"), RUN_DAY, LANDING, tables.record_versions(spark, base)
    )
    return state


def feed_catch_up(spark: SparkSession, base: str) -> DataFrame:
    """Land the source's records that the lake lacks or holds in an outdated revision; the landed batch."""
    return loads.feed_catch_up(
        tables.feed(spark, base), work_dir(spark, "catch_up"), CATCH_UP_TIME, landing=LANDING, earlier=tables.record_versions(spark, base)
    )


# -- learned labels and topics -----------------------------------------------

def _classifier(spark: SparkSession, base: str):
    labels = review.latest_reviews(tables.reviews(spark, base)).select(
        "recall_number", F.col("reviewed_category").alias("label")
    )
    return classifier.train_and_predict(_silver(spark, base), labels)


def hazard_text_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Hazard category per recall predicted from its text by a model trained on reviews."""
    return _classifier(spark, base)[0]


def hazard_classifier_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out agreement of the text classifier with the latest reviews."""
    return _classifier(spark, base)[1]


def other_reason_topics(spark: SparkSession, base: str) -> DataFrame:
    """LDA topics of the reasons the rules label 'other', with their sizes."""
    unlabelled = _silver(spark, base).where(F.col("hazard_category") == "other")
    return topics.text_topics(unlabelled, "reason_for_recall").withColumnRenamed("texts", "recalls")


def reviewer_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Recalls whose human reviews disagree after label normalisation."""
    return review.reviewer_disagreement(tables.reviews(spark, base))


def classification_changes(spark: SparkSession, base: str) -> DataFrame:
    """Classification changes between successive copies, flagging upgrades to Class I."""
    return audits.classification_changes(_copies(spark, base))


def firm_state_spread(spark: SparkSession, base: str) -> DataFrame:
    """Per resolved firm: spellings, recalls, states and first and last report year."""
    versions = tables.record_versions(spark, base)
    components = firms.firm_variant_components(versions)
    return firms.firm_state_spread(silver.silver_build(versions), components)


def daily_batch_latency(spark: SparkSession, base: str) -> DataFrame:
    """Hours from the end of each daily batch's report window to its write time."""
    return audits.daily_batch_latency(tables.bronze_listing(spark, base))


def recall_event_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per source event: current recalls, firms, classifications and lag range."""
    return audits.recall_event_rollup(tables.record_versions(spark, base), RUN_DAY)


def unnumbered_recalls(spark: SparkSession, base: str) -> DataFrame:
    """Recalls published without a number, one typed and labelled row each."""
    return tracing.unnumbered_recalls(tables.record_versions(spark, base))


def upc_recall_index(spark: SparkSession, base: str) -> DataFrame:
    """Index from product barcode to the recalls that name it."""
    return tracing.upc_recall_index(tables.record_versions(spark, base))


def recall_event_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Per source event, when its recalls first and last changed."""
    return tracing.recall_event_timeline(tables.record_versions(spark, base))


def time_to_termination(spark: SparkSession, base: str) -> DataFrame:
    """How long recalls stay open after their report, per classification."""
    return tracing.time_to_termination(tables.record_versions(spark, base))


def bronze_compact(spark: SparkSession, base: str) -> DataFrame:
    """Store only the copies that bring something new and read them back."""
    return stored(tracing.informative_copies(tables.record_versions(spark, base)), "compacted")
