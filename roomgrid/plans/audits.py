"""Raw-reading audits: exported copies, humidity range with quarantine, late arrivals, clock skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.operators.quality import clock_skew as skew_per_device
from roomgrid.operators.quality import dedupe_by_id, late_arrivals, range_counts
from roomgrid.session import output_dir
from roomgrid.sources.tables import measure, read_table, scan_readings

HUMIDITY_RANGE = (0.0, 100.0)


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """One climate row per id with its original columns and the number of exported copies."""
    raw = read_table(spark, root, "klimaat").select(
        "id", "sensor_id", "tijdstip", "msg_timestamp", "temperatuur", "relatieve_vochtigheid", "co2")
    return dedupe_by_id(raw)


def range_audit(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Per sensor: readings, humidity outside 0-100 % and missing humidity.

    The out-of-range readings are written whole, one row per id, to a
    quarantine table, overwritten so that a rerun yields the same rows. It is
    ``quarantine`` if given, else a folder below the configured output folder.
    """
    low, high = HUMIDITY_RANGE
    target = output_dir(spark, "klimaat_humidity_quarantine", root, quarantine)
    raw = read_table(spark, root, "klimaat")
    outside = ~measure("relatieve_vochtigheid").between(low, high)
    raw.where(outside).dropDuplicates(["id"]).write.mode("overwrite").parquet(target)
    readings = scan_readings(spark, root, "klimaat", ("relatieve_vochtigheid",)).dropDuplicates(["id"])
    return range_counts(readings, "sensor_id", "relatieve_vochtigheid", low, high)


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Climate readings stamped earlier than an earlier-exported reading of the same sensor."""
    readings = scan_readings(spark, root, "klimaat", ()).dropDuplicates(["id"])
    return late_arrivals(readings, "sensor_id", "ts", "id")


def clock_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: readings, approximate median lag of the device clock, share beyond five minutes."""
    raw = (read_table(spark, root, "klimaat").select("id", "sensor_id", "tijdstip", "msg_timestamp")
           .dropDuplicates(["id"]))
    return skew_per_device(raw, "sensor_id", "tijdstip", "msg_timestamp")


DEDUPED_READINGS_SQL = """SELECT id, any_value(sensor_id) AS sensor_id, any_value(tijdstip) AS tijdstip,
    any_value(msg_timestamp) AS msg_timestamp, any_value(temperatuur) AS temperatuur,
    any_value(relatieve_vochtigheid) AS relatieve_vochtigheid, any_value(co2) AS co2, count(*) AS copies
    FROM klimaat GROUP BY id"""
HUMIDITY_RANGE_SQL = """WITH k AS (SELECT DISTINCT id, sensor_id,
        CASE WHEN isnan(relatieve_vochtigheid::DOUBLE) THEN NULL ELSE relatieve_vochtigheid::DOUBLE END AS h FROM klimaat)
    SELECT sensor_id, count(*) AS n, count(*) FILTER (WHERE h < 0 OR h > 100) AS out_of_range,
           count(*) FILTER (WHERE h IS NULL) AS missing FROM k WHERE sensor_id IS NOT NULL GROUP BY sensor_id"""
LATE_ROWS_SQL = """WITH k AS (SELECT DISTINCT id, sensor_id, tijdstip FROM klimaat WHERE sensor_id IS NOT NULL),
    p AS (SELECT id, sensor_id, tijdstip, max(tijdstip) OVER (PARTITION BY sensor_id ORDER BY id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM k)
    SELECT id, sensor_id, (epoch(pm) - epoch(tijdstip))::BIGINT AS lateness_seconds FROM p WHERE pm > tijdstip"""
