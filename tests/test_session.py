"""Session helpers: shared work folder and sizing."""

from recall_lake import session


def test_work_dir_is_fresh_under_the_checkpoint_folder(spark):
    a, b = session.work_dir(spark, "x"), session.work_dir(spark, "x")
    assert a != b and a.startswith(session.checkpoint_root(spark))


def test_sizing_helpers():
    assert session.listing_conf(64) == {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}
