"""The table that forecasting models of the indoor climate are trained and checked on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.operators.features import ahead, calendar
from roomgrid.plans.features import CAMPUS_ROOMS, feature_table
from roomgrid.plans.forecast import CAMPUS_LOCATION, latest_forecast
from roomgrid.plans.weather import last_observed

#: Features of the table, by their names in the cleaned sources.
MODEL_FEATURES = {
    "klimaat_temperatuur": "temperature", "klimaat_co2": "co2", "radiatoren_delta_t": "delta_t", "ramen_raamopen": "window_open",
    "personentellers_aantal_personen": "head_count", "weather_wsc11_rBrightnessEast": "brightness_east",
}
TARGETS = ("temperature", "co2")
#: Buckets of ten minutes that a forecast reaches.
STEPS = 12


def model_rows(table: DataFrame, steps: int = STEPS) -> DataFrame:
    """Rows of ``table`` (room, split, ts, features) with the calendar and the next ``steps`` buckets' targets as arrays.

    A split's last rows, and those before a hole, lack some of these buckets
    and drop, so no target is taken from another split.
    """
    later = {f"target_{t}": F.collect_list(F.struct(t)) for t in TARGETS}
    found = ahead(table, ["room", "split"], steps * 10, later).where(F.size(f"target_{TARGETS[0]}") == steps)
    return calendar(found.withColumns({name: F.col(name)[name.removeprefix("target_")] for name in later}))


def model_table(spark: SparkSession, root: str, only: Sequence[str] = CAMPUS_ROOMS, location: str = CAMPUS_LOCATION) -> DataFrame:
    """Features, calendar, weather and forecast of each 10-minute bucket, and the two hours that followed as targets.

    The rooms named in ``only`` are aligned over the whole history, measuring
    campaign included. The outdoor temperatures are the latest measured ones
    and the forecast the latest known at the bucket's time, as a running model
    would have them.
    """
    table = feature_table(spark, root, only=only, campaign=True)
    rows = model_rows(table.select("room", "split", "ts", *[F.col(c).alias(name) for c, name in MODEL_FEATURES.items()]))
    observed = last_observed(spark, root, campaign=True)
    forecast = latest_forecast(spark, root, observed, location).select("ts", F.col("forecast_apparent_temperature").alias("forecast_temperature"))
    return rows.join(observed, "ts", "left").join(forecast, "ts", "left").select(
        "room", "ts", "split", "slot", "weekday", "month", "quarter", *MODEL_FEATURES.values(), "last_air", "last_housing",
        "forecast_temperature", *[f"target_{t}" for t in TARGETS])


# Over the rooms' gap-free features as a view ``room_features``, as imputation can't be stated in SQL.
MODEL_TABLE_SQL = """WITH f AS (SELECT room, split, ts, klimaat_temperatuur AS temperature, klimaat_co2 AS co2, radiatoren_delta_t AS delta_t,
        ramen_raamopen AS window_open, personentellers_aantal_personen AS head_count, weather_wsc11_rBrightnessEast AS brightness_east
        FROM room_features),
    targets AS (SELECT a.room, a.ts, list(b.temperature ORDER BY b.ts) AS target_temperature, list(b.co2 ORDER BY b.ts) AS target_co2
        FROM f a JOIN f b ON a.room = b.room AND a.split = b.split AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 2 HOURS
        GROUP BY a.room, a.ts HAVING count(*) = 12),
    w AS (SELECT DISTINCT id, "timestamp" AS ts, CASE WHEN NOT isnan(rAirTemperature) THEN rAirTemperature::DOUBLE END AS air,
        CASE WHEN NOT isnan(rHousingTemperature) THEN rHousingTemperature::DOUBLE END AS housing
        FROM (SELECT id, "timestamp", rAirTemperature, rHousingTemperature FROM weather_wsc11
              UNION ALL SELECT id, "timestamp", rAirTemperature, rHousingTemperature FROM campagne_weather_wsc11)),
    wb AS (SELECT time_bucket(INTERVAL '10 minutes', ts) AS ts, avg(air) AS air, avg(housing) AS housing FROM w GROUP BY 1),
    air AS (SELECT ts, air FROM wb WHERE air IS NOT NULL), housing AS (SELECT ts, housing FROM wb WHERE housing IS NOT NULL),
    blocks AS (SELECT DISTINCT ON (issued_at) * FROM forecasts WHERE location_id = 'loc_campus_oost'),
    steps AS (SELECT issued_at, timezone, time_start + i * interval_seconds AS start, interval_seconds, apparent_temperature[i + 1] AS v,
            i = least(len(apparent_temperature), ceil((time_end - time_start) / interval_seconds)) - 1 AS is_last
        FROM (SELECT *, unnest(range(len(apparent_temperature))) AS i FROM blocks)
        WHERE i < ceil((time_end - time_start) / interval_seconds)),
    minutes AS (SELECT issued_at, timezone, v, timezone(timezone, to_timestamp(unnest(range(start,
            start + CASE WHEN is_last THEN 60 ELSE interval_seconds END, 60)))) AS held FROM steps),
    issued AS (SELECT issued_at, timezone, time_bucket(INTERVAL '10 minutes', held) AS ts, avg(v) FILTER (WHERE NOT isnan(v)) AS v
        FROM minutes GROUP BY ALL),
    known AS (SELECT ts, arg_max(struct_pack(v := v), issued_at).v AS forecast FROM issued
        WHERE issued_at <= timezone(timezone, ts) GROUP BY ts)
    SELECT f.room, f.ts, f.split, (hour(f.ts) * 6 + minute(f.ts) // 10)::INT AS slot, (isodow(f.ts) - 1)::INT AS weekday,
        month(f.ts)::INT AS month, quarter(f.ts)::INT AS quarter, temperature, co2, delta_t, window_open, head_count, brightness_east,
        air.air AS last_air, housing.housing AS last_housing, known.forecast AS forecast_temperature,
        target_temperature, target_co2
    FROM f JOIN targets USING (room, ts) ASOF LEFT JOIN air ON f.ts >= air.ts ASOF LEFT JOIN housing ON f.ts >= housing.ts
        LEFT JOIN known ON known.ts = f.ts"""
