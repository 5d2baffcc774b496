"""Physical plans: native expressions, one key shuffle for de-duplication, no global sorts for top-k."""

from recall_lake.plans import gold, jobs, quality, reports

from .conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_state_plan(spark):
    p = plan(jobs.silver_build(spark, data_dir("sf0.01")))
    assert "EvalPython" not in p
    assert p.count("Exchange") == 1 and "WindowGroupLimit" in p
    assert "StringEndsWith(source_key,.json)" in p


def test_top_k_tables_avoid_global_sort(spark):
    s = jobs.silver_build(spark, data_dir("sf0.01"))
    for df in (gold.recalls_by_firm(s), gold.latest_class_one(s)):
        assert "TakeOrderedAndProject" in plan(df)


def test_longest_lags_avoid_global_sort(spark):
    assert "TakeOrderedAndProject" in plan(jobs.dq_longest_lags(spark, data_dir("sf0.01")))


def test_yearly_tables_add_up(spark):
    s = jobs.silver_build(spark, data_dir("sf0.01"))
    by_class = sum(r.recall_count for r in gold.recalls_by_year_class(s).collect())
    by_hazard = sum(r.recall_count for r in gold.recalls_by_hazard(s).collect())
    dated = s.where("report_date IS NOT NULL").count()
    assert by_class == by_hazard == dated


def test_summaries_reuse_the_key_partitioning(spark):
    s = jobs.silver_build(spark, data_dir("sf0.01"))
    # One exchange resolves versions; the per-key pass reuses it, one more folds or groups terms.
    assert plan(quality.quality_report(s, jobs.RUN_DAY)).count("Exchange") == 2
    assert plan(reports.reason_term_frequencies(s)).count("Exchange") == 2
