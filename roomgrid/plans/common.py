"""Shared building blocks of the jobs: room-mapped readings of every source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.operators.entities import match_fuzzy, room_bridge
from roomgrid.session import small_enough
from roomgrid.sources.tables import SOURCES, bridge, rooms, scan_readings, with_campaign


def device_rooms(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Distinct ``(room, device key)`` pairs of a bridged source.

    A label maps to the longest room name it contains (case ignored); labels
    naming no requested room, repeated pairs and NULL devices drop; a device
    listed under two rooms maps to both.
    """
    key = SOURCES[source].key
    pairs, names = bridge(spark, root, source), rooms(spark, root)
    mapping = room_bridge(pairs, names, key)  # never more rows than the bridge has
    return F.broadcast(mapping) if small_enough(pairs, names) else mapping


def window_rooms(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """``(label, room)`` for lower-cased window contact ids that resolve to a room.

    Ids are lower-cased with white space kept and matched to the most similar
    room name (similarity at least 0.6, ties to the greatest name).
    """
    ramen = raw if raw is not None else scan_readings(spark, root, "ramen", (), keep_texts=False)
    labels = ramen.select(F.lower(F.col("raam_id")).alias("label"))
    return match_fuzzy(labels, rooms(spark, root), score_rest=False).select("label", "room")


def room_readings(spark: SparkSession, root: str, source: str,
                  measures: Sequence[str] | None = None, keep_key: bool = False,
                  keep_texts: bool = False, only: Sequence[str] | None = None,
                  campaign: bool = False) -> DataFrame:
    """Readings of a source with their ``room``: ``room, id, ts, measures``.

    ``only`` keeps the readings of the rooms it names; devices map to rooms as
    they do without it. ``campaign`` adds the measuring campaign's readings.

    Bridged sources join their device mapping, broadcast while the bridge is small;
    window contacts resolve their ids by similarity; weather readings get no
    room. Readings of unmapped or NULL devices drop.
    """
    src = SOURCES[source]
    ms = tuple(measures) if measures is not None else src.measures
    table = with_campaign(spark, root, source) if campaign else None
    chosen = F.lit(True) if only is None else F.col("room").isin(*only)
    if source == "ramen":
        raw = scan_readings(spark, root, "ramen", ms, keep_texts=keep_texts, raw=table)
        mapping = window_rooms(spark, root, raw)
        out = (raw.withColumn("label", F.lower(F.col("raam_id")))
               .join(mapping.where(chosen), "label").drop("label"))
        cols = ["room", "id", "ts", *ms] + (["raam_id"] if keep_key else []) + (list(src.texts) if keep_texts else [])
        return out.select(*cols)
    readings = scan_readings(spark, root, source, ms, keep_texts=keep_texts, raw=table)
    if src.key is None:
        return readings
    mapped = readings.join(device_rooms(spark, root, source).where(chosen), src.key, "inner")
    cols = ["room", "id", "ts", *ms] + ([src.key] if keep_key else []) + (list(src.texts) if keep_texts else [])
    return mapped.select(*cols)


# SQL fragments for DuckDB cross-checks: the same semantics written as plain SQL.

def room_map_sql(bridge_table: str, key: str) -> str:
    """CTE body: distinct (room, dev) pairs by longest contained room name."""
    return f"""
    SELECT DISTINCT m.room, b.{key} AS dev
    FROM {bridge_table} b
    JOIN (
      SELECT label, room FROM (
        SELECT l.label, r.naam AS room,
               row_number() OVER (PARTITION BY l.label ORDER BY length(r.naam) DESC, r.naam) AS rn
        FROM (SELECT DISTINCT lokaal_naam AS label FROM {bridge_table} WHERE lokaal_naam IS NOT NULL) l
        JOIN lokalen r ON strpos(lower(l.label), lower(r.naam)) > 0
      ) WHERE rn = 1
    ) m ON b.lokaal_naam = m.label
    WHERE b.{key} IS NOT NULL"""


def clean_measure_sql(col: str) -> str:
    return f"CASE WHEN isnan({col}::DOUBLE) THEN NULL ELSE {col}::DOUBLE END AS {col}"


def readings_sql(table: str, key: str | None, time: str, measures: Sequence[str]) -> str:
    """CTE body: distinct readings by id with DOUBLE measures and NaN as NULL."""
    cols = ["id"] + ([key] if key else []) + [f"{time} AS ts"] + [clean_measure_sql(m) for m in measures]
    return f"SELECT DISTINCT {', '.join(cols)} FROM {table}"


def mapped_sql(table: str, bridge_table: str, key: str, measures: Sequence[str]) -> str:
    """Two CTEs: ``rm`` (room map) and ``mr`` (mapped distinct readings)."""
    ms = ", ".join(f"r.{m}" for m in measures)
    sep = ", " if measures else ""
    return f"""rm AS ({room_map_sql(bridge_table, key)}),
    rd AS ({readings_sql(table, key, 'tijdstip', measures)}),
    mr AS (SELECT m.room, r.id, r.ts{sep}{ms} FROM rd r JOIN rm m ON r.{key} = m.dev)"""
