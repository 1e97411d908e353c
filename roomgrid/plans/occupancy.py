"""People-counter jobs: look-ahead demand and the split export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.operators import resample
from roomgrid.operators.features import lookahead
from roomgrid.operators.split import label_periods
from roomgrid.plans.cleaning import clean_occupancy
from roomgrid.plans.common import mapped_sql, room_readings
from roomgrid.session import output_dir
from roomgrid.sources.sink import read_partitioned, write_partitioned

KEYS = ["room"]


def lookahead_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per occupancy bucket: is anyone counted now, and within the next four hours."""
    readings = room_readings(spark, root, "personentellers", ("aantal_personen",))
    buckets = resample.bucket_means(readings, KEYS, {"aantal_personen": "max"})
    occupied = buckets.withColumn("occupied", F.coalesce(F.col("aantal_personen") > 0, F.lit(False)))
    return lookahead(occupied, KEYS, "occupied", hours=4).select("room", "ts", "occupied", "demand")


def export_occupancy_splits(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the cleaned head counts as train/valid1/valid2 Parquet partitioned by split and room.

    Imputation is fitted on the whole history before splitting. The target
    is overwritten, so a rerun after a stop yields the same files. Returns the
    written table as read back.
    """
    path = output_dir(spark, "occupancy_splits", root, target)
    split = label_periods(clean_occupancy(spark, root))
    write_partitioned(split, path, ["split", "room"], order=["ts"])
    back = read_partitioned(spark, path, split.schema)
    return back.select("room", "split", "ts", "personentellers_aantal_personen", "imputed")


LOOKAHEAD_DEMAND_SQL = f"""WITH {mapped_sql('personentellers', 'lokalen_personentellers', 'personenteller_id', ('aantal_personen',))},
    bk AS (SELECT room, time_bucket(INTERVAL '10 minutes', ts) AS ts, coalesce(max(aantal_personen) > 0, false) AS occupied
           FROM mr GROUP BY 1, 2)
    SELECT a.room, a.ts, a.occupied,
           EXISTS (SELECT 1 FROM bk b WHERE b.room = a.room AND b.occupied AND b.ts > a.ts
                   AND b.ts <= a.ts + INTERVAL '4 hours') AS demand FROM bk a"""
