"""Cross-source jobs: presence, shared windows, alignment and the feature tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.operators import coverage, resample
from roomgrid.operators.align import align_optional as optional_join
from roomgrid.operators.align import align_sources as inner_align
from roomgrid.operators.align import source_flags
from roomgrid.operators.impute import apply_fills, fit_fills, impute_chained
from roomgrid.operators.split import label_periods
from roomgrid.plans.cleaning import FEATURES, clean_source, clean_weather_series, trimmed_rows, weather_grid
from roomgrid.plans.common import device_rooms, room_readings, window_rooms
from roomgrid.session import cut_lineage, output_dir
from roomgrid.sources.sink import read_partitioned, write_partitioned
from roomgrid.sources.tables import SOURCES, read_table, rooms, scan_readings

KEYS = ["room"]
#: The rooms on the campus that forecasts are made for.
CAMPUS_ROOMS = ("f106", "f107", "f205", "f207")
ROOM_SOURCES = ("klimaat", "radiatoren", "ventilatie", "personentellers", "ramen")

# Column order of the feature table: weather, radiators, ventilation, climate, occupancy, windows.
FEATURE_COLUMNS = (
    "weather_wsc11_rAirTemperature", "weather_wsc11_rHousingTemperature", "weather_wsc11_rGlobalRadiation",
    "weather_wsc11_rBrightnessEast", "weather_wsc11_bPrecipitation", "radiatoren_delta_t",
    "ventilatie_aanvoersnelheid", "ventilatie_afvoersnelheid", "klimaat_temperatuur",
    "klimaat_relatieve_vochtigheid", "klimaat_co2", "personentellers_aantal_personen", "ramen_raamopen",
)


def source_presence(spark: SparkSession, root: str) -> DataFrame:
    """One row per requested room: does each source have any reading that maps to it.

    Only the distinct device keys of each readings table are needed (a
    partial aggregate), which are then mapped through the bridge.
    """
    present = {}
    for source in ("klimaat", "radiatoren", "ventilatie", "personentellers"):
        key = SOURCES[source].key
        devices = read_table(spark, root, source).select(F.col(key).cast(SOURCES[source].key_type).alias(key)).distinct()
        present[f"has_{source}"] = device_rooms(spark, root, source).join(devices, key, "left_semi")
    ids = read_table(spark, root, "ramen").select(F.lower("raam_id").alias("label")).distinct()
    present["has_ramen"] = window_rooms(spark, root).join(ids, "label", "left_semi")
    return source_flags(rooms(spark, root), present)


def cross_source_window(spark: SparkSession, root: str) -> DataFrame:
    """The span shared by all six sources, each source contributing its common window over rooms."""
    windows = []
    for source in ROOM_SOURCES:
        ext = coverage.series_extent(room_readings(spark, root, source, ()), KEYS)
        windows.append(coverage.common_window(ext))
    weather = scan_readings(spark, root, "weather_wsc11", ()).agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    windows.append(weather)
    union = windows[0]
    for w in windows[1:]:
        union = union.unionByName(w)
    return union.agg(F.max("start").alias("start"), F.min("end").alias("end"))


def source_windows(spark: SparkSession, root: str, only: Sequence[str] = CAMPUS_ROOMS) -> DataFrame:
    """The span of 10-minute buckets that each source covers for the chosen rooms, and the span all share.

    It shows which source narrows the feature table of these rooms, measuring
    campaign included. A source without buckets has NULLs and narrows nothing.
    """
    rows = []
    for source in ("weather_wsc11", *ROOM_SOURCES):
        measures, reducer, _ = FEATURES[source]
        if source == "weather_wsc11":
            extent = coverage.series_extent(weather_grid(spark, root, measures[:1], campaign=True), [])
        else:
            readings = room_readings(spark, root, source, measures[:1], only=only, campaign=True)
            extent = coverage.series_extent(trimmed_rows(readings, {measures[0]: reducer}), KEYS, "bucket")
        rows.append(coverage.common_window(extent).select(F.lit(source).alias("source"), "start", "end"))
    spans = reduce(DataFrame.unionByName, rows)
    return (spans.select(F.explode(F.array("source", F.lit("shared"))).alias("source"), "start", "end")
            .groupBy("source").agg(F.max("start").alias("start"), F.min("end").alias("end")))


def _raw_buckets(spark: SparkSession, root: str, source: str, measure: str, reducer: str) -> DataFrame:
    readings = room_readings(spark, root, source, (measure,))
    keys = [] if source == "weather_wsc11" else KEYS
    b = resample.bucket_means(readings, keys, {measure: reducer})
    return b.withColumnRenamed(measure, f"{source}_{measure}")


def align_sources(spark: SparkSession, root: str) -> DataFrame:
    """Room buckets covered by weather, radiator, climate, occupancy and window readings alike."""
    radiators = _raw_buckets(spark, root, "radiatoren", "delta_t", "mean")
    climate = _raw_buckets(spark, root, "klimaat", "temperatuur", "mean")
    occupancy = _raw_buckets(spark, root, "personentellers", "aantal_personen", "mean")
    windows = _raw_buckets(spark, root, "ramen", "raamopen", "max")
    weather = _raw_buckets(spark, root, "weather_wsc11", "rAirTemperature", "mean")
    out = inner_align([radiators, climate, occupancy, windows], KEYS, shared=[weather])
    return out.select("room", "ts", "weather_wsc11_rAirTemperature", "radiatoren_delta_t", "klimaat_temperatuur",
                      "personentellers_aantal_personen", "ramen_raamopen")


def _aligned(spark: SparkSession, root: str, fill: bool, only: Sequence[str] | None = None,
             campaign: bool = False, fit_on: Sequence[str] | None = None) -> DataFrame:
    """The sources' grids joined on (room, ts); ventilation only for rooms that have it.

    The join comes first and the fills after it: they are fitted on the whole
    grids (or on the periods ``fit_on``) of the rooms that are left, but only
    buckets that every source covers are filled.
    """
    grids = {"weather_wsc11": clean_weather_series(spark, root, fill=None, campaign=campaign)}
    grids |= {s: clean_source(spark, root, s, None, only, campaign) for s in ROOM_SOURCES}
    grids = {s: cut_lineage(g.drop("imputed")) if fill else g.drop("imputed") for s, g in grids.items()}
    core = inner_align([grids[s] for s in ("radiatoren", "klimaat", "personentellers", "ramen")], KEYS,
                       shared=[grids["weather_wsc11"]])
    table = optional_join(core, grids["ventilatie"], KEYS).select("room", "ts", *FEATURE_COLUMNS)
    if not fill:
        return table
    table = cut_lineage(table)
    if table.isEmpty():
        return table
    left = table.select("room").distinct()
    for source, grid in grids.items():
        measures, _, how = FEATURES[source]
        keys, cols = [] if source == "weather_wsc11" else KEYS, [f"{source}_{m}" for m in measures]
        taught = grid.join(left, KEYS, "left_semi") if keys else grid
        if fit_on is not None:
            taught = label_periods(taught).where(F.col("split").isin(*fit_on)).drop("split")
        table = apply_fills(table, fit_fills(taught, keys, cols, how), keys, cols, how, flag=None)
    return table


def feature_table(spark: SparkSession, root: str, only: Sequence[str] | None = None,
                  campaign: bool = False, fit_on: Sequence[str] | None = None) -> DataFrame:
    """Each room's gap-free 10-minute feature table cut into train, valid1 and valid2.

    Imputation is fitted per source over the whole history before the split.
    To keep validation data out of it, name the periods to learn from in
    ``fit_on``, such as ``["train"]``; what a room never observed there stays NULL.
    ``only`` names the rooms wanted (all by default), and the common windows
    span just these; ``campaign`` adds the measuring campaign's readings.
    """
    return label_periods(_aligned(spark, root, True, only, campaign, fit_on)).select("room", "split", "ts", *FEATURE_COLUMNS)


def feature_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write each room's aligned feature table over its whole history, partitioned by room."""
    path = output_dir(spark, "feature_history", root, target)
    table = _aligned(spark, root, True)
    write_partitioned(table, path, ["room"], order=["ts"])
    return read_partitioned(spark, path, table.schema).select("room", "ts", *FEATURE_COLUMNS)


def impute_after_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align the unfilled source grids, then impute all measures jointly per room.

    Every column then predicts the others, across sources; a column a room
    never observed (ventilation in a room without a unit) stays NULL.
    """
    aligned = _aligned(spark, root, False)
    return impute_chained(aligned, KEYS, list(FEATURE_COLUMNS)).select("room", "ts", *FEATURE_COLUMNS, "imputed")




# SQL cross-checks; like the window statements they read a ``window_map(label, room)`` view.
def _source_buckets_sql(name: str, table: str, bridge_table: str | None, key: str | None, measure: str,
                        reducer: str, time: str = "tijdstip") -> str:
    clean = f"CASE WHEN isnan({measure}::DOUBLE) THEN NULL ELSE {measure}::DOUBLE END"
    if table == "ramen":
        rows = (f"SELECT DISTINCT r.id, m.room, r.tijdstip AS ts, {clean} AS v FROM ramen r "
                f"JOIN window_map m ON lower(r.raam_id) = m.label")
    elif bridge_table is None:
        rows = f'SELECT DISTINCT id, NULL AS room, "{time}" AS ts, {clean} AS v FROM {table}'
    else:
        from roomgrid.plans.common import room_map_sql
        rows = (f"SELECT DISTINCT r.id, m.room, r.{time} AS ts, {clean.replace(measure, 'r.' + measure)} AS v "
                f"FROM {table} r JOIN ({room_map_sql(bridge_table, key)}) m ON r.{key} = m.dev")
    fused = f"SELECT room, ts, {reducer}(v) AS v FROM ({rows}) GROUP BY room, ts"
    return (f"{name} AS (SELECT room, time_bucket(INTERVAL '10 minutes', ts) AS ts, {reducer}(v) AS v "
            f"FROM ({fused}) GROUP BY 1, 2)")


ALIGNED_SOURCES_SQL = f"""WITH {_source_buckets_sql('wt', 'weather_wsc11', None, None, 'rAirTemperature', 'avg', 'timestamp')},
    {_source_buckets_sql('rd', 'radiatoren', 'lokalen_radiatoren', 'radiator_id', 'delta_t', 'avg')},
    {_source_buckets_sql('kl', 'klimaat', 'lokalen_klimaat', 'sensor_id', 'temperatuur', 'avg')},
    {_source_buckets_sql('pt', 'personentellers', 'lokalen_personentellers', 'personenteller_id', 'aantal_personen', 'avg')},
    {_source_buckets_sql('rm', 'ramen', None, None, 'raamopen', 'max')}
    SELECT rd.room, rd.ts, wt.v AS weather_wsc11_rAirTemperature, rd.v AS radiatoren_delta_t,
           kl.v AS klimaat_temperatuur, pt.v AS personentellers_aantal_personen, rm.v AS ramen_raamopen
    FROM rd JOIN kl USING (room, ts) JOIN pt USING (room, ts) JOIN rm USING (room, ts) JOIN wt ON wt.ts = rd.ts"""


def _presence_sql() -> str:
    from roomgrid.plans.common import room_map_sql
    parts = []
    for name, table, bridge_table, key in (("klimaat", "klimaat", "lokalen_klimaat", "sensor_id"),
                                           ("radiatoren", "radiatoren", "lokalen_radiatoren", "radiator_id"),
                                           ("ventilatie", "ventilatie", "lokalen_ventilatie", "ventilatie_id"),
                                           ("personentellers", "personentellers", "lokalen_personentellers",
                                            "personenteller_id")):
        parts.append(f"l.naam IN (SELECT m.room FROM ({room_map_sql(bridge_table, key)}) m "
                     f"WHERE m.dev IN (SELECT {key} FROM {table})) AS has_{name}")
    parts.append("l.naam IN (SELECT m.room FROM window_map m WHERE m.label IN (SELECT lower(raam_id) FROM ramen)) "
                 "AS has_ramen")
    return f"SELECT l.naam AS room, {', '.join(parts)} FROM lokalen l"


SOURCE_PRESENCE_SQL = _presence_sql()


def _cross_window_sql() -> str:
    from roomgrid.plans.common import room_map_sql
    parts = []
    for table, bridge_table, key in (("klimaat", "lokalen_klimaat", "sensor_id"),
                                     ("radiatoren", "lokalen_radiatoren", "radiator_id"),
                                     ("ventilatie", "lokalen_ventilatie", "ventilatie_id"),
                                     ("personentellers", "lokalen_personentellers", "personenteller_id")):
        parts.append(f"""SELECT max(f) AS s, min(l) AS e FROM (SELECT m.room, min(r.tijdstip) AS f, max(r.tijdstip) AS l
            FROM {table} r JOIN ({room_map_sql(bridge_table, key)}) m ON r.{key} = m.dev GROUP BY m.room)""")
    parts.append("""SELECT max(f) AS s, min(l) AS e FROM (SELECT m.room, min(r.tijdstip) AS f, max(r.tijdstip) AS l
            FROM ramen r JOIN window_map m ON lower(r.raam_id) = m.label GROUP BY m.room)""")
    parts.append('SELECT min("timestamp") AS s, max("timestamp") AS e FROM weather_wsc11')
    return f'SELECT max(s) AS start, min(e) AS "end" FROM ({" UNION ALL ".join(parts)})'


CROSS_SOURCE_WINDOW_SQL = _cross_window_sql()


def _source_windows_sql() -> str:
    from roomgrid.plans.common import room_map_sql
    ctes, spans = [], []
    for table, bridge_table, key in (("klimaat", "lokalen_klimaat", "sensor_id"),
                                     ("radiatoren", "lokalen_radiatoren", "radiator_id"),
                                     ("ventilatie", "lokalen_ventilatie", "ventilatie_id"),
                                     ("personentellers", "lokalen_personentellers", "personenteller_id"),
                                     ("ramen", None, "lower(raam_id)")):
        mapping = f"({room_map_sql(bridge_table, key)})" if bridge_table else "(SELECT room, label AS dev FROM window_map)"
        ctes.append(f"""{table}_rows AS (SELECT DISTINCT m.room, r.ts FROM (SELECT {key} AS dev, tijdstip AS ts FROM {table}
            UNION ALL SELECT {key}, tijdstip FROM campagne WHERE bron = '{table}') r JOIN {mapping} m ON r.dev = m.dev
            WHERE m.room IN {CAMPUS_ROOMS}),
        {table}_window AS (SELECT max(f) AS s, min(l) AS e FROM (
            SELECT min(ts) AS f, max(ts) AS l FROM {table}_rows GROUP BY room)),
        {table}_kept AS (SELECT room, ts, min(ts) FILTER (WHERE minute(ts) % 10 = 0) OVER (PARTITION BY room) AS first
            FROM {table}_rows, {table}_window WHERE ts BETWEEN s AND e)""")
        spans.append(f"""SELECT '{table}' AS source, max(f) AS start, min(l) AS "end" FROM (
            SELECT time_bucket(INTERVAL '10 minutes', min(ts)) AS f, time_bucket(INTERVAL '10 minutes', max(ts)) AS l
            FROM {table}_kept WHERE ts >= first GROUP BY room)""")
    ctes.append("""station AS (SELECT "timestamp" AS ts FROM weather_wsc11 UNION ALL SELECT "timestamp" FROM campagne_weather_wsc11)""")
    spans.append("""SELECT 'weather_wsc11', time_bucket(INTERVAL '10 minutes', min(ts) FILTER (WHERE minute(ts) % 10 = 0)),
        CASE WHEN bool_or(minute(ts) % 10 = 0) THEN time_bucket(INTERVAL '10 minutes', max(ts)) END FROM station""")
    return f"""WITH {", ".join(ctes)}, spans AS ({" UNION ALL ".join(spans)})
        SELECT * FROM spans UNION ALL SELECT 'shared', max(start), min("end") FROM spans"""


SOURCE_WINDOWS_SQL = _source_windows_sql()
