"""First shingles that several documents share."""

from pyspark.sql import functions as F

from recall_lake.llm import shingle_join


def test_first_shingles_are_read_and_moved_once(spark):
    """Sets 1 and 2 share shingle 5; set 1 is stated by two tasks, and once without its shingles."""
    rows = [(10, 4, 1, [5, 6]), (11, 4, 1, [5, 6]), (12, 4, 1, None), (13, 4, 2, [5, 7]), (14, 0, 3, None)]
    signed = spark.createDataFrame(rows, "doc_id long, n_shingles long, set_id long, first_shingles array<long>")
    sets = shingle_join.distinct_sets(signed).localCheckpoint()
    assert sorted((row.set_id, row.n_first, row.member) for row in sets.collect()) == [(1, 2, 10), (2, 2, 13)]
    entries = shingle_join.shared_entries(signed, sets, 80)
    assert sorted((row.shingle, row.set_id, row.n_shared) for row in entries.collect()) == [(5, 1, 1), (5, 2, 1)]
    assert entries._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1
    assert entries.where(F.col("end") == 6 - (1 << 63)).count() == 1
