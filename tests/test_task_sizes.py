"""Rows are grouped in parts that do not grow with the files behind them."""
import pytest
from conftest import data_root
from pyspark.sql import functions as F

from roomgrid import session
from roomgrid.plans import cleaning, climate, devices, features, planning


def test_larger_files_give_more_parts(spark, tmp_path, monkeypatch):
    spark.range(20_000).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    assert session.spread(rows, "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(session, "PART_BYTES", 5000)
    assert session.spread(rows, "id").rdd.getNumPartitions() > 10
    assert session.spread(rows, "id").distinct().count() == 20_000


def test_a_few_files_already_give_more_parts_than_cores(spark, tmp_path):
    spark.range(4_000_000, numPartitions=4).select(F.rand(1).alias("x")).write.parquet(f"{tmp_path}/rows")  # 32 MB
    parts = session.spread(spark.read.parquet(f"{tmp_path}/rows"), "x").rdd.getNumPartitions()
    assert parts > 2 * spark.sparkContext.defaultParallelism


def test_large_files_are_read_in_pieces(spark, tmp_path):
    spark.range(5_000_000, numPartitions=1).select(F.rand(1).alias("x")).write.parquet(f"{tmp_path}/rows")  # 40 MB
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # otherwise more cores give more pieces
    try:
        assert spark.read.parquet(f"{tmp_path}/rows").rdd.getNumPartitions() == 2
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.mark.parametrize("job", [
    devices.device_report,
    features.align_sources,
    climate.aligned_start,
    lambda spark, root: cleaning.clean_source(spark, root, "klimaat", None),
    climate.fuse_mean,
    planning.day_ahead_table,
    climate.downsample_mean,
])
def test_jobs_set_the_size_of_their_parts(spark, monkeypatch, job):
    monkeypatch.setattr(cleaning, "cut_lineage", lambda df: df)  # keeps the whole plan in sight
    plan = job(spark, data_root("sf0.001"))._jdf.queryExecution().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan
