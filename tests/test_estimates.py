"""Sketch-based estimates stay inside their stated error bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recall_lake.operators import frequent, sketches
from recall_lake.plans import gold, silver
from recall_lake.functions import text
from recall_lake.sources import tables

from .conftest import data_dir


def current(spark, scale="sf0.1"):
    return silver.silver_build(tables.record_versions(spark, data_dir(scale)))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_estimates_within_five_percent(spark, scale):
    s = current(spark, scale).where(F.col("report_date").isNotNull() & F.col("recalling_firm").isNotNull())
    s = s.withColumn("year", F.year("report_date"))
    est = {r.year: r.n for r in sketches.distinct_estimate(s, ["year"], "recalling_firm", "n").collect()}
    exact = {r.year: r.n for r in s.groupBy("year").agg(F.count_distinct("recalling_firm").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for year, n in exact.items():
        assert est[year] == n if n < 100 else abs(est[year] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    lags = gold.disclosure_lag(current(spark, scale), dt.date(2026, 10, 8))
    q = sketches.quantiles(lags, ["classification"], "lag_days", (0.5, 0.9, 0.99), ("p50", "p90", "p99")).collect()
    values = {}
    for r in lags.select("classification", "lag_days").collect():
        values.setdefault(r.classification, []).append(r.lag_days)
    for row in q:
        vals = values[row.classification]
        n = len(vals)
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n


def test_top_terms_within_bounds(spark):
    s = current(spark).where(F.col("reason_for_recall").isNotNull())
    n = s.count()
    exact = {
        r.term: r.c
        for r in s.select(F.explode(F.array_distinct(text.terms("reason_for_recall"))).alias("term"))
        .groupBy("term").agg(F.count(F.lit(1)).alias("c")).collect()
    }
    est = {r.term: r.est_recalls for r in frequent.top_terms(s, "reason_for_recall", 50).collect()}
    eps = 0.001 * n
    assert len(est) == min(50, len(exact))
    for term, e in est.items():
        assert abs(e - exact[term]) <= eps
    fiftieth = sorted(exact.values(), reverse=True)[49]
    for term, c in exact.items():
        if c > fiftieth + 2 * eps:
            assert term in est


def test_keys_by_month_within_bounds(spark):
    from recall_lake.functions import keys
    from recall_lake.plans import jobs

    for scale in ("sf0.01", "odd"):
        base = data_dir(scale)
        est = {r.ingest_month: r.est_keys for r in jobs.approx_distinct_keys_by_month(spark, base).collect()}
        copies = silver.batch_copies(tables.record_versions(spark, base)).withColumn(
            "m", F.date_format(keys.ingest_date("source_key"), "yyyy-MM")
        )
        exact = {r.m: r.n for r in copies.groupBy("m").agg(F.count_distinct("recall_number").alias("n")).collect()}
        assert est.keys() == exact.keys()
        for month, n in exact.items():
            assert est[month] == n if n < 100 else abs(est[month] - n) <= 0.05 * n
