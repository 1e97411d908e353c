"""Ventilation jobs: label resolution, optional alignment and CO2 backup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.operators import resample
from roomgrid.operators.align import align_optional as optional_join
from roomgrid.operators.entities import match_contains
from roomgrid.plans.common import mapped_sql, room_readings
from roomgrid.sources.tables import bridge, rooms

KEYS = ["room"]


def ventilation_label_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ventilation bridge label with the room name it contains."""
    return match_contains(bridge(spark, root, "ventilatie").select("label"), rooms(spark, root))


def _buckets(spark: SparkSession, root: str, source: str, measure: str) -> DataFrame:
    readings = room_readings(spark, root, source, (measure,))
    return resample.bucket_means(readings, KEYS, {measure: "mean"})


def align_optional(spark: SparkSession, root: str) -> DataFrame:
    """Climate buckets with ventilation where the room has a unit, all climate buckets otherwise."""
    climate = _buckets(spark, root, "klimaat", "temperatuur").withColumnRenamed("temperatuur", "klimaat_temperatuur")
    vent = (_buckets(spark, root, "ventilatie", "aanvoersnelheid")
            .withColumnRenamed("aanvoersnelheid", "ventilatie_aanvoersnelheid"))
    return optional_join(climate, vent, KEYS).select("room", "ts", "klimaat_temperatuur",
                                                      "ventilatie_aanvoersnelheid")


def ventilation_backup(spark: SparkSession, root: str) -> DataFrame:
    """Climate CO2 per bucket, backed up by the ventilation unit's CO2 where it is missing."""
    climate = _buckets(spark, root, "klimaat", "co2")
    vent = _buckets(spark, root, "ventilatie", "co2").withColumnRenamed("co2", "_vco2")
    joined = climate.join(vent, [*KEYS, "ts"], "left")
    source = (F.when(F.col("co2").isNotNull(), F.lit("klimaat"))
              .when(F.col("_vco2").isNotNull(), F.lit("ventilatie")))
    return joined.select("room", "ts", F.coalesce("co2", "_vco2").alias("co2"), source.alias("source"))


VENTILATION_LABEL_ROOMS_SQL = """SELECT label, room FROM (
    SELECT l.label, r.naam AS room,
           row_number() OVER (PARTITION BY l.label ORDER BY length(r.naam) DESC, r.naam) AS rn
    FROM (SELECT DISTINCT lokaal_naam AS label FROM lokalen_ventilatie WHERE lokaal_naam IS NOT NULL) l
    JOIN lokalen r ON strpos(lower(l.label), lower(r.naam)) > 0) WHERE rn = 1"""


def _bucket_sql(table: str, bridge_table: str, key: str, measure: str, name: str) -> str:
    return f"""{mapped_sql(table, bridge_table, key, (measure,)).replace('rm AS', f'rm_{name} AS').replace('rd AS', f'rd_{name} AS').replace('mr AS', f'mr_{name} AS').replace('FROM rd r JOIN rm m', f'FROM rd_{name} r JOIN rm_{name} m')},
    fu_{name} AS (SELECT room, ts, avg({measure}) AS v FROM mr_{name} GROUP BY room, ts),
    bk_{name} AS (SELECT room, time_bucket(INTERVAL '10 minutes', ts) AS ts, avg(v) AS v FROM fu_{name} GROUP BY 1, 2)"""


ALIGNED_OPTIONAL_SQL = f"""WITH {_bucket_sql('klimaat', 'lokalen_klimaat', 'sensor_id', 'temperatuur', 'k')},
    {_bucket_sql('ventilatie', 'lokalen_ventilatie', 'ventilatie_id', 'aanvoersnelheid', 'v')},
    vr AS (SELECT DISTINCT room FROM bk_v)
    SELECT k.room, k.ts, k.v AS klimaat_temperatuur, v.v AS ventilatie_aanvoersnelheid
    FROM bk_k k LEFT JOIN bk_v v USING (room, ts)
    WHERE v.ts IS NOT NULL OR k.room NOT IN (SELECT room FROM vr)"""

VENTILATION_BACKUP_SQL = f"""WITH {_bucket_sql('klimaat', 'lokalen_klimaat', 'sensor_id', 'co2', 'k')},
    {_bucket_sql('ventilatie', 'lokalen_ventilatie', 'ventilatie_id', 'co2', 'v')}
    SELECT k.room, k.ts, coalesce(k.v, v.v) AS co2,
           CASE WHEN k.v IS NOT NULL THEN 'klimaat' WHEN v.v IS NOT NULL THEN 'ventilatie' END AS source
    FROM bk_k k LEFT JOIN bk_v v USING (room, ts)"""
