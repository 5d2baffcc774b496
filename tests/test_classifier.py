"""The learned hazard classifier meets its hold-out agreement and is repeatable."""

from recall_lake.operators import classifier
from recall_lake.plans import review, silver
from recall_lake.sources import tables

from .conftest import data_dir


def run(spark, base):
    labels = review.latest_reviews(tables.reviews(spark, base)).withColumnRenamed("reviewed_category", "label")
    current = silver.silver_build(tables.record_versions(spark, base))
    return classifier.train_and_predict(current, labels), current


def test_holdout_agreement_and_repeatability(spark):
    base = data_dir("sf0.1")
    (pred, agreement), current = run(spark, base)
    row = agreement.collect()[0]
    assert row.holdout_recalls > 50 and row.agreement >= 0.80
    first = {r.recall_number: r.predicted_category for r in pred.collect()}
    assert len(first) == current.count()
    assert set(first.values()) <= {"allergen", "pathogen", "foreign_material", "other"}
    (again, _), _ = run(spark, base)
    assert {r.recall_number: r.predicted_category for r in again.collect()} == first
