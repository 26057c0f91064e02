"""Where jobs write: the session's shared folder, one sub-folder per extract."""

from cohort_engine.storage import dataset_tag, ensure_checkpoint_dir, table_location, workspace_root


def test_workspace_follows_session(spark):
    root = spark.conf.get("spark.cohort.workspace")
    assert workspace_root(spark) == root.rstrip("/")
    assert table_location(spark, "/data/x/sf1", "labels").startswith(f"{root.rstrip('/')}/cohort_engine/")
    assert ensure_checkpoint_dir(spark)


def test_dataset_tags_are_stable_and_distinct():
    assert dataset_tag("/data/a/sf0.1") == dataset_tag("/data/a/sf0.1/")
    assert dataset_tag("/data/a/sf0.1") != dataset_tag("/data/b/sf0.1")
    assert dataset_tag("/data/a/sf0.1").startswith("sf0.1-")
