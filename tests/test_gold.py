"""Dashboard tables and quality checks on hand-made current states."""

import datetime as dt
import random

from recall_lake.plans import gold, quality
from recall_lake.schemas import SILVER_SCHEMA

AS_OF = dt.date(2026, 10, 8)


def silver(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(SILVER_SCHEMA.fieldNames())
        base["hazard_category"] = "other"
        base.update(r)
        full.append(tuple(base[f] for f in SILVER_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_top_firms_break_ties_by_name(spark):
    rows = [{"recall_number": f"F-{i}", "recalling_firm": f"Firm {i:02d}"} for i in range(21)]
    got = gold.recalls_by_firm(silver(spark, rows)).collect()
    assert [r.recalling_firm for r in got] == [f"Firm {i:02d}" for i in range(20)]


def test_empty_groups_and_null_dates(spark):
    rows = [
        {"recall_number": "A", "state": "", "classification": None, "report_date": dt.date(2020, 1, 1)},
        {"recall_number": "B", "state": None, "classification": "Class I", "report_date": None},
        {"recall_number": "C", "state": "CA", "classification": "Class I", "report_date": dt.date(2021, 1, 6)},
    ]
    s = silver(spark, rows)
    assert sorted((r.state, r.recall_count) for r in gold.recalls_by_state(s).collect()) == [("", 1), ("CA", 1)]
    yc = gold.recalls_by_year_class(s).collect()
    assert [(r.year, r.classification) for r in yc] == [(2020, None), (2021, "Class I")]
    assert [r.recall_number for r in gold.latest_class_one(s).collect()] == ["C", "B"]


def test_lag_bounds(spark):
    report = dt.date(2026, 10, 8)
    starts = [dt.date(2003, 12, 31), dt.date(2004, 1, 1), AS_OF, AS_OF + dt.timedelta(days=1)]
    rows = [{"recall_number": f"F-{i}", "recall_initiation_date": d, "report_date": report} for i, d in enumerate(starts)]
    got = sorted(r.recall_number for r in gold.disclosure_lag(silver(spark, rows), AS_OF).collect())
    assert got == ["F-1", "F-2"]


def test_empty_current_state(spark):
    s = silver(spark, [])
    assert tuple(quality.dq_freshness(s).collect()[0]) == (0, None)
    assert tuple(quality.dq_null_dates(s).collect()[0]) == (None, None)
    report = quality.quality_report(s, AS_OF).collect()[0]
    assert report.total_rows == 0 and report.passed and report.null_report_date is None


def test_quality_report_counts(spark):
    rows = [
        {"recall_number": "N/A", "report_date": dt.date(2020, 1, 8), "recall_initiation_date": dt.date(2020, 1, 1)},
        {"recall_number": "F-1", "report_date": None, "recall_initiation_date": None},
    ]
    r = quality.quality_report(silver(spark, rows), AS_OF).collect()[0]
    assert (r.total_rows, r.duplicate_keys, r.na_recall_numbers, r.null_report_date, r.null_initiation_date) == (2, 0, 1, 1, 1)
    assert (r.min_lag, r.max_lag, r.lag_rows, r.avg_lag) == (7, 7, 1, 7.0)


def test_changed_counts_equal_a_rebuild(spark):
    """Made-up recalls that move between groups, appear and vanish at random."""
    dice = random.Random(4)

    def row(number):
        year = dice.choice([None, 2019, 2020])
        return {
            "recall_number": f"F-{number}", "state": dice.choice([None, "", "CA"]), "classification": dice.choice([None, "Class I"]),
            "hazard_category": dice.choice(["other", "allergen"]), "report_date": year and dt.date(year, 1, 2),
        }

    before = {number: row(number) for number in range(40)}
    changed = {number: row(number) for number in range(30, 50)}
    vanished = set(range(5))
    after = {k: v for k, v in {**before, **changed}.items() if k not in vanished}
    touched_before = silver(spark, [v for k, v in before.items() if k in changed or k in vanished])
    touched_after = silver(spark, list(changed.values()))
    for name, summarise in gold.COUNTS.items():
        updated = gold.changed_counts(name, summarise(silver(spark, list(before.values()))), touched_before, touched_after)
        assert sorted(map(repr, updated.collect())) == sorted(map(repr, summarise(silver(spark, list(after.values()))).collect()))
