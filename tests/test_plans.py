"""Physical-plan shape: pruning, broadcast dimensions, one exchange for the reading path."""

import re

from conftest import data_root
from roomgrid.operators import resample
from roomgrid.plans import climate
from roomgrid.plans.common import room_readings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    df = climate.downsample_mean(spark, data_root("sf0.001"))
    text = plan(df)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    klimaat = [s for s in schemas if "tijdstip" in s]
    assert klimaat and all("msg_timestamp" not in s for s in klimaat)


def test_bridge_is_broadcast_only_below_the_threshold(spark):
    root = data_root("sf0.001")
    small = room_readings(spark, root, "klimaat", ("co2",))
    assert "BroadcastHashJoin" in plan(small) and "SortMergeJoin" not in plan(small)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = room_readings(spark, root, "klimaat", ("co2",))
        assert "Broadcast" not in plan(large)
        assert large.exceptAll(small).count() == 0 and small.exceptAll(large).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_reading_path_has_one_large_exchange(spark):
    readings = room_readings(spark, data_root("sf0.001"), "klimaat", ("co2",))
    df = resample.bucket_means(readings, ["room"], {"co2": "mean"})
    executed = plan(df)
    exchanges = [line for line in executed.splitlines() if "Exchange hashpartitioning" in line]
    # one shuffle of the readings on (room, bucket); the dedupe, fusion and bucket
    # aggregates reuse it. Other exchanges belong to the small bridge-mapping side.
    on_bucket = [line for line in exchanges if "bucket" in line]
    assert len(on_bucket) == 1
    assert not [line for line in exchanges if re.search(r"hashpartitioning\((room#\d+, )?(ts|id)#", line)]


def test_no_python_in_bucket_path(spark):
    df = climate.downsample_mean(spark, data_root("sf0.001"))
    assert "ArrowEvalPython" not in plan(df) and "BatchEvalPython" not in plan(df)
