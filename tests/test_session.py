import os

from tablewright import session


def test_work_paths_are_unique_and_under_the_checkpoint_folder(spark):
    base = session.checkpoint_dir(spark)
    a, b = session.work_path(spark, "x"), session.work_path(spark, "x")
    assert a != b and a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))


def test_cut_lineage_reads_back_a_written_table(spark):
    df = spark.range(10).withColumnRenamed("id", "n")
    cut = session.cut_lineage(df, "probe")
    assert sorted(r.n for r in cut.collect()) == list(range(10))
    assert "FileScan parquet" in cut._jdf.queryExecution().executedPlan().toString()


def test_path_exists(spark, scratch):
    assert session.path_exists(spark, scratch)
    assert not session.path_exists(spark, os.path.join(scratch, "absent"))
