"""The state of the measuring devices: where they hang and how reliably they report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.operators.quality import uptime
from roomgrid.plans.common import device_rooms, room_map_sql, window_rooms
from roomgrid.sources.tables import SOURCES, bridge, scan_readings, with_campaign

DEVICE_SOURCES = ("radiatoren", "ventilatie", "klimaat", "personentellers", "ramen")


def device_report(spark: SparkSession, root: str) -> DataFrame:
    """Every device with the rooms it serves, its readings, and how long it was silent.

    It lists devices to look after: those that report seldom, that a bridge
    names but that never reported, and that report without belonging to a
    room. The measuring campaign's readings count too.
    """
    readings, places = [], []
    for source in DEVICE_SOURCES:
        key = SOURCES[source].key
        rows = scan_readings(spark, root, source, (), raw=with_campaign(spark, root, source)).where(F.col(key).isNotNull())
        name = [F.lit(source).alias("source"), F.col(key).cast("string").alias("device")]
        readings.append(rows.select(*name, "id", "ts"))
        if source == "ramen":
            places.append(rows.select(key).distinct().join(window_rooms(spark, root, rows), F.lower(key) == F.col("label"))
                          .select(*name, "room"))
        else:
            places.append(device_rooms(spark, root, source).select(*name, "room"))
            places.append(bridge(spark, root, source).where(F.col(key).isNotNull())
                          .select(*name, F.lit(None).cast("string").alias("room")))
    each = ["source", "device"]
    served = reduce(DataFrame.union, places).groupBy(*each).agg(F.sort_array(F.collect_set("room")).alias("rooms"))
    return uptime(reduce(DataFrame.union, readings), each).join(served, each, "full").select(
        *each, F.coalesce("rooms", F.array().cast("array<string>")).alias("rooms"),
        F.coalesce("readings", F.lit(0)).alias("readings"), "first", "last", "availability", "longest_outage")


def _device_report_sql() -> str:
    rows, places = [], []
    for source in DEVICE_SOURCES:
        key, pairs = SOURCES[source].key, SOURCES[source].bridge
        rows.append(f"""SELECT DISTINCT '{source}' AS source, {key}::VARCHAR AS device, id, tijdstip AS ts FROM (
            SELECT {key}, id, tijdstip FROM {source} UNION ALL SELECT {key}, id, tijdstip FROM campagne WHERE bron = '{source}')
            WHERE {key} IS NOT NULL""")
        if pairs:
            places.append(f"SELECT '{source}' AS source, dev::VARCHAR AS device, room FROM ({room_map_sql(pairs, key)})")
            places.append(f"SELECT '{source}', {key}::VARCHAR, NULL FROM {pairs} WHERE {key} IS NOT NULL")
    places.append("SELECT 'ramen', device, room FROM r JOIN window_map ON source = 'ramen' AND lower(device) = label")
    return f"""WITH r AS ({" UNION ALL ".join(rows)}), p AS ({" UNION ALL ".join(places)}),
    served AS (SELECT source, device, coalesce(list(DISTINCT room ORDER BY room) FILTER (WHERE room IS NOT NULL), []) AS rooms
        FROM p GROUP BY ALL),
    m AS (SELECT source, device, date_trunc('minute', ts) AS m, count(*) AS n, min(ts) AS f, max(ts) AS l FROM r GROUP BY ALL),
    g AS (SELECT *, date_diff('minute', lag(m) OVER (PARTITION BY source, device ORDER BY m), m) - 1 AS gap FROM m),
    u AS (SELECT source, device, sum(n)::BIGINT AS readings, min(f) AS first, max(l) AS last,
            count(*) / (date_diff('minute', min(m), max(m)) + 1) AS availability, coalesce(max(gap), 0) AS longest_outage
        FROM g GROUP BY ALL)
    SELECT source, device, coalesce(rooms, []) AS rooms, coalesce(readings, 0) AS readings, first, last, availability, longest_outage
    FROM u FULL JOIN served USING (source, device)"""


# Reads a view ``window_map(label, room)`` of the lower-cased contact ids that name a room.
DEVICE_REPORT_SQL = _device_report_sql()
