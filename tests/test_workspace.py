"""Working folders come from the session's shared checkpoint folder."""

from satstream.workspace import fresh_folder, shared_root


def test_shared_root_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = shared_root(spark)
    assert root
    if configured:
        assert root == configured.rstrip("/")


def test_fresh_folders_are_new_and_under_the_root(spark):
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a != b
    assert a.startswith(shared_root(spark) + "/x-") and b.startswith(shared_root(spark) + "/x-")
