"""Weather-station jobs: typed scan, 10-minute series, sharing with rooms, carried values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.operators import coverage, resample
from roomgrid.operators.series import forward_fill
from roomgrid.plans.cleaning import weather_grid
from roomgrid.sources.tables import rooms, scan_readings, with_campaign

MODELLED = ("rAirTemperature", "rHousingTemperature", "rGlobalRadiation", "rBrightnessEast", "bPrecipitation")


def scan_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather rows with the five modelled measures; the precipitation flag as 1.0/0.0."""
    return scan_readings(spark, root, "weather_wsc11", MODELLED).select("id", "ts", *MODELLED)


def downsample_weather(spark: SparkSession, root: str) -> DataFrame:
    """Dense 10-minute weather buckets after the aligned-start trim (max for precipitation)."""
    return weather_grid(spark, root, MODELLED).select("ts", *MODELLED)


def share_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every room with every 10-minute outdoor air temperature bucket.

    Each room expands the weather series' extent (a one-row table) into its
    own bucket grid, which then equi-joins the weather buckets on time; the
    output is rooms x buckets by definition, and no side is a cross product
    of two data-sized inputs.
    """
    weather = weather_grid(spark, root, ("rAirTemperature",))
    extent = weather.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    per_room = coverage.with_scalars(rooms(spark, root), extent)
    grid = resample.grid(per_room, ["room"])
    return (grid.join(weather, "ts", "inner")
            .select("room", "ts", F.col("rAirTemperature").alias("weather_wsc11_rAirTemperature")))


def last_observed(spark: SparkSession, root: str, campaign: bool = False) -> DataFrame:
    """Latest measured outdoor air and housing temperature carried onto every weather bucket."""
    rows = scan_readings(spark, root, "weather_wsc11", ("rAirTemperature", "rHousingTemperature"),
                         raw=with_campaign(spark, root, "weather_wsc11") if campaign else None)
    rows = resample.colocate(resample.with_bucket(rows), [])
    rows = resample.drop_copies(rows, [], ["rAirTemperature", "rHousingTemperature"], carry=("bucket",))
    buckets = resample.downsample(rows, [], {"rAirTemperature": "mean", "rHousingTemperature": "mean"})
    dense = resample.densify(buckets, [], present=None)
    filled = forward_fill(dense, [], ["rAirTemperature", "rHousingTemperature"])
    return filled.select("ts", F.col("rAirTemperature_last").alias("last_air"),
                         F.col("rHousingTemperature_last").alias("last_housing"))


_W = """w AS (SELECT DISTINCT id, "timestamp" AS ts,
        CASE WHEN isnan(rAirTemperature::DOUBLE) THEN NULL ELSE rAirTemperature::DOUBLE END AS rAirTemperature,
        CASE WHEN isnan(rHousingTemperature::DOUBLE) THEN NULL ELSE rHousingTemperature::DOUBLE END AS rHousingTemperature,
        CASE WHEN isnan(rGlobalRadiation::DOUBLE) THEN NULL ELSE rGlobalRadiation::DOUBLE END AS rGlobalRadiation,
        CASE WHEN isnan(rBrightnessEast::DOUBLE) THEN NULL ELSE rBrightnessEast::DOUBLE END AS rBrightnessEast,
        bPrecipitation::DOUBLE AS bPrecipitation FROM weather_wsc11)"""
_WB = f"""{_W},
    tr AS (SELECT * FROM w WHERE ts >= (SELECT min(ts) FROM w WHERE minute(ts) % 10 = 0)),
    bk AS (SELECT time_bucket(INTERVAL '10 minutes', ts) AS ts, avg(rAirTemperature) AS rAirTemperature,
                  avg(rHousingTemperature) AS rHousingTemperature, avg(rGlobalRadiation) AS rGlobalRadiation,
                  avg(rBrightnessEast) AS rBrightnessEast, max(bPrecipitation) AS bPrecipitation FROM tr GROUP BY 1),
    g AS (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL '10 minutes')) AS ts FROM bk),
    dg AS (SELECT g.ts, bk.rAirTemperature, bk.rHousingTemperature, bk.rGlobalRadiation, bk.rBrightnessEast,
                  bk.bPrecipitation FROM g LEFT JOIN bk USING (ts))"""

WEATHER_SCAN_SQL = """SELECT id, "timestamp" AS ts,
    CASE WHEN isnan(rAirTemperature::DOUBLE) THEN NULL ELSE rAirTemperature::DOUBLE END AS rAirTemperature,
    CASE WHEN isnan(rHousingTemperature::DOUBLE) THEN NULL ELSE rHousingTemperature::DOUBLE END AS rHousingTemperature,
    CASE WHEN isnan(rGlobalRadiation::DOUBLE) THEN NULL ELSE rGlobalRadiation::DOUBLE END AS rGlobalRadiation,
    CASE WHEN isnan(rBrightnessEast::DOUBLE) THEN NULL ELSE rBrightnessEast::DOUBLE END AS rBrightnessEast,
    bPrecipitation::DOUBLE AS bPrecipitation FROM weather_wsc11"""
WEATHER_BUCKETS_SQL = f"WITH {_WB} SELECT * FROM dg"
SHARED_WEATHER_SQL = f"""WITH {_WB}
    SELECT l.naam AS room, dg.ts, dg.rAirTemperature AS weather_wsc11_rAirTemperature FROM lokalen l, dg"""
LAST_OBSERVED_SQL = f"""WITH {_W},
    bk AS (SELECT time_bucket(INTERVAL '10 minutes', ts) AS ts, avg(rAirTemperature) AS a,
                  avg(rHousingTemperature) AS h FROM w GROUP BY 1),
    g AS (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL '10 minutes')) AS ts FROM bk),
    dg AS (SELECT g.ts, bk.a, bk.h FROM g LEFT JOIN bk USING (ts))
    SELECT ts, last_value(a IGNORE NULLS) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_air,
           last_value(h IGNORE NULLS) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_housing
    FROM dg"""
