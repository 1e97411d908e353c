"""The per-source cleaning pipelines: raw readings to gap-free 10-minute series per room.

Bridged sources (climate, radiators, ventilation, occupancy) and the window
contacts run the same plan:

1. map readings to rooms and bucket them, hash-partitioned once on (room, bucket);
2. drop exported copies and fuse readings sharing a timestamp (mean, or max for flags);
3. crop to the rooms' common window (largest first, smallest last time, ends included);
4. drop each room's rows before its first reading in a minute divisible by ten;
5. reduce per 10-minute bucket and add the empty buckets between each room's first and last;
6. fill the gaps per room (mean, most frequent value or chained regression), fitted on
   the whole history, and mark the filled rows.

The weather station has no rooms: its rows are bucketed directly (max for the
precipitation flag, mean otherwise), trimmed, made dense and imputed once.
Column names get the source prefix so the sources can be aligned side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.operators import coverage, resample
from roomgrid.operators.impute import fill_mean, fill_mode, impute_chained
from roomgrid.plans.common import mapped_sql, room_readings
from roomgrid.session import cut_lineage
from roomgrid.sources.tables import rooms, scan_readings, with_campaign

KEYS = ["room"]

# Features kept per source for the feature table (table, measures, reducer, gap filler).
FEATURES: dict[str, tuple[tuple[str, ...], str, str]] = {
    "weather_wsc11": (("rAirTemperature", "rHousingTemperature", "rGlobalRadiation", "rBrightnessEast",
                       "bPrecipitation"), "mean", "chained"),
    "radiatoren": (("delta_t",), "mean", "chained"),
    "ventilatie": (("aanvoersnelheid", "afvoersnelheid"), "mean", "chained"),
    "klimaat": (("temperatuur", "relatieve_vochtigheid", "co2"), "mean", "chained"),
    "personentellers": (("aantal_personen",), "mean", "mean"),
    "ramen": (("raamopen",), "max", "mode"),
}


def _fill(grid: DataFrame, keys: Sequence[str], cols: Sequence[str], how: str | None) -> DataFrame:
    if how is None:
        return grid
    if how == "mean":
        return fill_mean(grid, keys, cols)
    if how == "mode":
        return fill_mode(grid, keys, cols)
    if how == "chained":
        return impute_chained(grid, keys, cols)
    raise ValueError(f"unknown gap filler {how}")


def trimmed_rows(readings: DataFrame, reducers: dict[str, str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Steps 1-4: fused rows inside the common window from each room's aligned start.

    Carries the ``bucket`` column; partitioned on (room, bucket).
    """
    b = resample.colocate(resample.with_bucket(readings), keys)
    # The fused rows feed the window, the crop and the anchors: cut the lineage
    # once after the single shuffle so those passes read the compact result.
    fused = cut_lineage(resample.fuse(b, keys, reducers, carry=("bucket",)))
    window = coverage.common_window(coverage.series_extent(fused, keys))
    return coverage.aligned_start(coverage.crop(fused, window), keys)


def room_grid(readings: DataFrame, reducers: dict[str, str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Steps 1-5: the dense 10-minute grid per room, empty buckets NULL."""
    buckets = resample.downsample(trimmed_rows(readings, reducers, keys), keys, reducers)
    return resample.densify(buckets, keys, present=None)


def clean_rooms(readings: DataFrame, reducers: dict[str, str], fill: str | None, prefix: str,
                keys: Sequence[str] = KEYS) -> DataFrame:
    """Steps 1-6 with prefixed value columns and an ``imputed`` flag."""
    cols = list(reducers)
    out = _fill(room_grid(readings, reducers, keys), keys, cols, fill)
    if fill is None:
        out = out.withColumn("imputed", F.lit(False))
    return out.select(*keys, "ts", *[F.col(c).alias(f"{prefix}_{c}") for c in cols], "imputed")


def weather_grid(spark: SparkSession, root: str, measures: Sequence[str],
                 flag_max: Sequence[str] = ("bPrecipitation",), campaign: bool = False) -> DataFrame:
    """Weather rows bucketed (max for flags, mean otherwise) after the aligned-start trim, dense."""
    reducers = {m: ("max" if m in flag_max else "mean") for m in measures}
    rows = scan_readings(spark, root, "weather_wsc11", measures,
                         raw=with_campaign(spark, root, "weather_wsc11") if campaign else None)
    rows = resample.colocate(resample.with_bucket(rows), [])
    rows = resample.drop_copies(rows, [], list(measures), carry=("bucket",))
    trimmed = coverage.aligned_start(rows, [])
    buckets = resample.downsample(trimmed, [], reducers)
    return resample.densify(buckets, [], present=None)


def clean_weather_series(spark: SparkSession, root: str, measures: Sequence[str] | None = None,
                         fill: str | None = "chained", campaign: bool = False) -> DataFrame:
    ms = list(measures or FEATURES["weather_wsc11"][0])
    out = _fill(weather_grid(spark, root, ms, campaign=campaign), [], ms, fill)
    if fill is None:
        out = out.withColumn("imputed", F.lit(False))
    return out.select("ts", *[F.col(c).alias(f"weather_wsc11_{c}") for c in ms], "imputed")


def clean_source(spark: SparkSession, root: str, source: str, fill: str | None = "default",
                 only: Sequence[str] | None = None, campaign: bool = False) -> DataFrame:
    """The cleaned, prefixed 10-minute series of a bridged source or the window contacts.

    ``only`` names the rooms wanted; the common window then spans just these.
    """
    measures, reducer, default_fill = FEATURES[source]
    how = default_fill if fill == "default" else fill
    readings = room_readings(spark, root, source, measures, only=only, campaign=campaign)
    return clean_rooms(readings, {m: reducer for m in measures}, how, source)


# ---------------------------------------------------------------- jobs

def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free 10-minute weather series of the five modelled measures (shared by all rooms)."""
    return clean_weather_series(spark, root)


def clean_radiators(spark: SparkSession, root: str) -> DataFrame:
    """Each room's gap-free 10-minute mean supply-return difference over the common window."""
    return clean_source(spark, root, "radiatoren", "mean")


def clean_climate(spark: SparkSession, root: str) -> DataFrame:
    """Each room's gap-free 10-minute temperature, humidity and CO2 (chained regression fill)."""
    return clean_source(spark, root, "klimaat")


def clean_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Each room's gap-free 10-minute mean head count (mean fill)."""
    return clean_source(spark, root, "personentellers")


def clean_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each room's gap-free 10-minute window-open flag (most frequent value fill)."""
    return clean_source(spark, root, "ramen")


def clean_ventilation(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free 10-minute fan speeds per room, with ``has_unit``.

    A room without cleaned rows gets a single one with NULL time and values:
    it has no unit, or its unit never ran while all others did.
    """
    cleaned = cut_lineage(clean_source(spark, root, "ventilatie"))
    with_unit = room_readings(spark, root, "ventilatie", ()).select("room").distinct().withColumn("has_unit", F.lit(True))
    absent = (rooms(spark, root).join(cleaned.select("room").distinct(), "room", "left_anti").join(with_unit, "room", "left")
              .select("room", F.coalesce("has_unit", F.lit(False)).alias("has_unit")))
    return cleaned.withColumn("has_unit", F.lit(True)).unionByName(absent, allowMissingColumns=True)


def common_window_grid(spark: SparkSession, root: str) -> DataFrame:
    """Span shared by all rooms after cropping, trimming and resampling their occupancy."""
    rows = trimmed_rows(room_readings(spark, root, "personentellers", ("aantal_personen",)),
                        {"aantal_personen": "mean"})
    ext = rows.groupBy("room").agg(F.min("bucket").alias("f"), F.max("bucket").alias("l"))
    return ext.agg(F.max("f").alias("start"), F.min("l").alias("end"))


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each room's dense 10-minute head counts with empty buckets set to the room's bucket mean."""
    readings = room_readings(spark, root, "personentellers", ("aantal_personen",))
    buckets = resample.bucket_means(readings, KEYS, {"aantal_personen": "mean"})
    grid = resample.densify(buckets, KEYS, present=None)
    return fill_mean(grid, KEYS, ["aantal_personen"]).select("room", "ts", "aantal_personen", "imputed")


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """Each room's dense 10-minute window flag with empty buckets set to its most frequent value."""
    readings = room_readings(spark, root, "ramen", ("raamopen",))
    buckets = resample.bucket_means(readings, KEYS, {"raamopen": "max"})
    grid = resample.densify(buckets, KEYS, present=None)
    return fill_mode(grid, KEYS, ["raamopen"]).select("room", "ts", "raamopen", "imputed")


# ---------------------------------------------------------------- SQL cross-checks (DuckDB)

def _mean_filled_sql(table: str, bridge_table: str, key: str, measure: str, out: str,
                     crop_and_trim: bool = True) -> str:

    steps = f"""WITH {mapped_sql(table, bridge_table, key, (measure,))},
    fu AS (SELECT room, ts, avg({measure}) AS v FROM mr GROUP BY room, ts),"""
    if crop_and_trim:
        steps += """
    w AS (SELECT max(f) AS s, min(l) AS e FROM (SELECT room, min(ts) AS f, max(ts) AS l FROM mr GROUP BY room)),
    cr AS (SELECT fu.* FROM fu, w WHERE fu.ts >= w.s AND fu.ts <= w.e),
    an AS (SELECT room, min(ts) FILTER (WHERE minute(ts) % 10 = 0) AS a FROM cr GROUP BY room),
    tr AS (SELECT cr.* FROM cr JOIN an USING (room) WHERE cr.ts >= an.a),"""
    else:
        steps += """
    tr AS (SELECT * FROM fu),"""
    steps += f"""
    bk AS (SELECT room, time_bucket(INTERVAL '10 minutes', ts) AS ts, avg(v) AS v FROM tr GROUP BY 1, 2),
    ex AS (SELECT room, min(ts) AS f, max(ts) AS l FROM bk GROUP BY room),
    g AS (SELECT room, unnest(generate_series(f, l, INTERVAL '10 minutes')) AS ts FROM ex),
    dg AS (SELECT g.room, g.ts, bk.v FROM g LEFT JOIN bk USING (room, ts)),
    mn AS (SELECT room, avg(v) AS m FROM dg GROUP BY room)
    SELECT dg.room, dg.ts, coalesce(dg.v, mn.m) AS {out}, dg.v IS NULL AS imputed
    FROM dg JOIN mn USING (room)"""
    return steps


CLEAN_OCCUPANCY_SQL = _mean_filled_sql("personentellers", "lokalen_personentellers", "personenteller_id",
                                       "aantal_personen", "personentellers_aantal_personen")
CLEAN_RADIATORS_SQL = _mean_filled_sql("radiatoren", "lokalen_radiatoren", "radiator_id",
                                       "delta_t", "radiatoren_delta_t")
OCCUPANCY_MEAN_FILL_SQL = _mean_filled_sql("personentellers", "lokalen_personentellers", "personenteller_id",
                                           "aantal_personen", "aantal_personen", crop_and_trim=False)


def _grid_window_sql() -> str:

    return f"""WITH {mapped_sql('personentellers', 'lokalen_personentellers', 'personenteller_id', ('aantal_personen',))},
    fu AS (SELECT room, ts FROM mr GROUP BY room, ts),
    w AS (SELECT max(f) AS s, min(l) AS e FROM (SELECT room, min(ts) AS f, max(ts) AS l FROM mr GROUP BY room)),
    cr AS (SELECT fu.* FROM fu, w WHERE fu.ts >= w.s AND fu.ts <= w.e),
    an AS (SELECT room, min(ts) FILTER (WHERE minute(ts) % 10 = 0) AS a FROM cr GROUP BY room),
    tr AS (SELECT cr.* FROM cr JOIN an USING (room) WHERE cr.ts >= an.a),
    ex AS (SELECT room, min(time_bucket(INTERVAL '10 minutes', ts)) AS f,
                  max(time_bucket(INTERVAL '10 minutes', ts)) AS l FROM tr GROUP BY room)
    SELECT max(f) AS start, min(l) AS "end" FROM ex"""


OCCUPANCY_GRID_WINDOW_SQL = _grid_window_sql()

OCCUPANCY_BUCKET_MEANS_SQL = f"""WITH {mapped_sql('personentellers', 'lokalen_personentellers', 'personenteller_id', ('aantal_personen',))},
    fu AS (SELECT room, ts, avg(aantal_personen) AS v FROM mr GROUP BY room, ts)
    SELECT room, time_bucket(INTERVAL '10 minutes', ts) AS ts, avg(v) AS aantal_personen FROM fu GROUP BY 1, 2"""
