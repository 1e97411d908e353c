"""Radiator jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomgrid.operators.features import derive_difference
from roomgrid.operators.quality import dedupe_by_id
from roomgrid.sources.tables import scan_readings


def derive_delta(spark: SparkSession, root: str) -> DataFrame:
    """Supply-return difference filled from the two temperatures, flagged where it disagrees."""
    raw = scan_readings(spark, root, "radiatoren", ("delta_t", "aanvoer_temp", "retour_temp"))
    one = dedupe_by_id(raw.select("id", "delta_t", "aanvoer_temp", "retour_temp"), copies=None)
    return (derive_difference(one, "delta_t", "aanvoer_temp", "retour_temp", 0.1, "delta_t_filled")
            .select("id", "delta_t_filled", "mismatch"))


DERIVED_DELTA_SQL = """WITH r AS (SELECT DISTINCT id,
        CASE WHEN isnan(delta_t::DOUBLE) THEN NULL ELSE delta_t::DOUBLE END AS d,
        CASE WHEN isnan(aanvoer_temp::DOUBLE) THEN NULL ELSE aanvoer_temp::DOUBLE END AS s,
        CASE WHEN isnan(retour_temp::DOUBLE) THEN NULL ELSE retour_temp::DOUBLE END AS t FROM radiatoren)
    SELECT id, coalesce(d, s - t) AS delta_t_filled,
           CASE WHEN d IS NOT NULL AND s IS NOT NULL AND t IS NOT NULL THEN abs(d - (s - t)) > 0.1 END AS mismatch
    FROM r"""
