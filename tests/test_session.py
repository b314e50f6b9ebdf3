"""Stored tables and stream state live under the session's checkpoint folder."""

from capsheet.session import checkpoint_root, work_dir


def test_work_dir_is_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    path = work_dir(spark, "tables", "x")
    assert path.startswith(root) and path.endswith("/capsheet/tables/x")


def test_fresh_work_dirs_differ(spark):
    assert work_dir(spark, "runs", fresh=True) != work_dir(spark, "runs", fresh=True)


def test_work_dirs_do_not_depend_on_the_application(spark):
    # SparkContext adds a per-application folder under the checkpoint folder; work
    # folders sit beside it, so a restarted application finds them again.
    app_folder = spark.sparkContext.getCheckpointDir().rstrip("/")
    assert not work_dir(spark, "tables", "y").startswith(app_folder + "/")
