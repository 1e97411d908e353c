"""Indoor-climate jobs: room mapping, fusion, coverage, resampling and derived features.

Every job reads ``klimaat`` (and the room register and its bridge) from
``root``. Readings repeating a row id count once; NaN is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.operators import coverage, resample
from roomgrid.operators.entities import exact_label_filter, label_filter
from roomgrid.operators.entities import match_rank as pair_by_rank
from roomgrid.operators.features import (calendar, heating_setpoint as setpoint_of, horizon_pairs,
                                         persistence_scores)
from roomgrid.operators.impute import impute_chained as chained
from roomgrid.operators.quality import bucket_gaps, slot_coverage
from roomgrid.operators.split import label_periods
from roomgrid.plans.common import mapped_sql, room_readings
from roomgrid.sources.tables import bridge, read_table, rooms, scan_readings

CLIMATE = ("temperatuur", "relatieve_vochtigheid", "co2")
KEYS = ["room"]


def _climate(spark: SparkSession, root: str, measures=CLIMATE) -> DataFrame:
    return room_readings(spark, root, "klimaat", measures)


def _fused(spark: SparkSession, root: str) -> DataFrame:
    readings = resample.colocate(_climate(spark, root), KEYS, "ts")
    return resample.fuse(readings, KEYS, resample.mean_of(CLIMATE))


def _buckets(spark: SparkSession, root: str, measures=CLIMATE, minutes: int = 10,
             offset: int = 0) -> DataFrame:
    return resample.bucket_means(_climate(spark, root, measures), KEYS, resample.mean_of(measures),
                                 minutes, offset)


# ---------------------------------------------------------------- scans and entity filters

def scan_climate(spark: SparkSession, root: str) -> DataFrame:
    """Typed climate readings, repeated rows included; ``ts`` is the insertion time."""
    return scan_readings(spark, root, "klimaat", CLIMATE).select("id", "sensor_id", "ts", *CLIMATE)


def climate_bridge_filter(spark: SparkSession, root: str) -> DataFrame:
    """Climate bridge rows whose label contains a requested room name, case ignored."""
    b = read_table(spark, root, "lokalen_klimaat").select("lokaal_naam", "sensor_id")
    return label_filter(b, rooms(spark, root), "lokaal_naam")


def radiator_bridge_exact(spark: SparkSession, root: str) -> DataFrame:
    """Radiator bridge rows whose label is exactly ``d_`` + a requested room."""
    b = read_table(spark, root, "lokalen_radiatoren").select("lokaal_naam", "radiator_id")
    return exact_label_filter(b, rooms(spark, root), "lokaal_naam")


def climate_rank_pairing(spark: SparkSession, root: str) -> DataFrame:
    """Distinct filtered climate labels paired with rooms by sorted rank."""
    return pair_by_rank(bridge(spark, root, "klimaat").select("label"), rooms(spark, root))


# ---------------------------------------------------------------- mapping, fusion, coverage

def attach_room(spark: SparkSession, root: str) -> DataFrame:
    """Each climate reading with the room(s) its sensor maps to; unmapped sensors drop."""
    return _climate(spark, root).dropDuplicates(["id", "room"]).select("id", "room", "ts", *CLIMATE)


def fuse_mean(spark: SparkSession, root: str) -> DataFrame:
    """Per room and exact timestamp, the mean of each climate measure."""
    return _fused(spark, root).select("room", "ts", *CLIMATE)


def series_extent(spark: SparkSession, root: str) -> DataFrame:
    """First and last mapped climate reading time per room."""
    return coverage.series_extent(_climate(spark, root, ()), KEYS)


def common_window(spark: SparkSession, root: str) -> DataFrame:
    """The span shared by all rooms' raw climate readings (one row)."""
    return coverage.common_window(coverage.series_extent(_climate(spark, root, ()), KEYS))


def crop_common_window(spark: SparkSession, root: str) -> DataFrame:
    """Fused climate rows inside the rooms' common window."""
    fused = _fused(spark, root)
    window = coverage.common_window(coverage.series_extent(fused, KEYS))
    return coverage.crop(fused, window).select("room", "ts", *CLIMATE)


def aligned_start(spark: SparkSession, root: str) -> DataFrame:
    """Fused climate rows from each room's first reading in a minute divisible by ten."""
    return coverage.aligned_start(_fused(spark, root), KEYS).select("room", "ts", *CLIMATE)


def downsample_mean(spark: SparkSession, root: str) -> DataFrame:
    """10-minute climate means of per-timestamp means, per room."""
    return _buckets(spark, root).select("room", "ts", *CLIMATE)


def dense_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every 10-minute bucket from each room's first to last reading; empty ones NULL."""
    b = _buckets(spark, root, ("temperatuur",))
    return resample.densify(b, KEYS).select("room", "ts", "temperatuur", "present")


def missing_slots(spark: SparkSession, root: str) -> DataFrame:
    """Expected and missing 10-minute buckets between each room's first and last reading."""
    return slot_coverage(_buckets(spark, root, ()), KEYS)


def regular_step(spark: SparkSession, root: str) -> DataFrame:
    """Whether consecutive non-empty buckets of a room are exactly ten minutes apart."""
    return bucket_gaps(_buckets(spark, root, ()), KEYS)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Slot of day, weekday, month and quarter of each room's climate buckets."""
    return calendar(_buckets(spark, root, ()), "ts").select("room", "ts", "slot", "weekday", "month", "quarter")


def period_split(spark: SparkSession, root: str) -> DataFrame:
    """Climate buckets labelled train, valid1 or valid2; buckets outside the periods drop."""
    return label_periods(_buckets(spark, root, ("temperatuur",))).select("room", "ts", "split", "temperatuur")


def heating_setpoint(spark: SparkSession, root: str) -> DataFrame:
    """Heating target and shortfall of each room's climate bucket."""
    return setpoint_of(_buckets(spark, root, ("temperatuur",))).select("room", "ts", "setpoint", "shortfall")


def hourly_half_past(spark: SparkSession, root: str) -> DataFrame:
    """Hourly climate means in buckets that start at half past the hour."""
    return _buckets(spark, root, ("temperatuur", "co2"), 60, 30).select("room", "ts", "temperatuur", "co2")


def horizon_targets(spark: SparkSession, root: str) -> DataFrame:
    """Indoor temperature and CO2 of each of the next twelve buckets on the room's dense grid."""
    grid = resample.densify(_buckets(spark, root, ("temperatuur", "co2")), KEYS, present=None)
    return horizon_pairs(grid, KEYS, {"temperatuur": "target_temperature", "co2": "target_co2"})


def persistence_score(spark: SparkSession, root: str) -> DataFrame:
    """MSE and R-squared per room of predicting temperature by its value two hours earlier."""
    return persistence_scores(_buckets(spark, root, ("temperatuur",)), KEYS, "temperatuur", 120)


def daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each room's typical day: mean temperature and CO2 per 10-minute slot of day over all its buckets."""
    buckets = calendar(_buckets(spark, root, ("temperatuur", "co2")), "ts")
    return (buckets.groupBy("room", "slot")
            .agg(F.count(F.lit(1)).alias("n_buckets"), F.avg("temperatuur").alias("temperatuur"),
                 F.avg("co2").alias("co2")))


def impute_chained(spark: SparkSession, root: str) -> DataFrame:
    """Each room's dense climate grid with gaps filled by chained regression (up to ten rounds)."""
    grid = resample.densify(_buckets(spark, root), KEYS, present=None)
    return chained(grid, KEYS, list(CLIMATE)).select("room", "ts", *CLIMATE, "imputed")


# ---------------------------------------------------------------- SQL cross-checks (DuckDB)

_M = mapped_sql("klimaat", "lokalen_klimaat", "sensor_id", CLIMATE)
_FUSED = f"""{_M},
    fu AS (SELECT room, ts, avg(temperatuur) AS temperatuur, avg(relatieve_vochtigheid) AS relatieve_vochtigheid,
                  avg(co2) AS co2 FROM mr GROUP BY room, ts)"""
_BUCKETS = f"""{_FUSED},
    bk AS (SELECT room, time_bucket(INTERVAL '10 minutes', ts) AS ts, avg(temperatuur) AS temperatuur,
                  avg(relatieve_vochtigheid) AS relatieve_vochtigheid, avg(co2) AS co2
           FROM fu GROUP BY 1, 2)"""

ATTACHED_CLIMATE_SQL = f"WITH {_M} SELECT DISTINCT id, room, ts, temperatuur, relatieve_vochtigheid, co2 FROM mr"
FUSED_CLIMATE_SQL = f"WITH {_FUSED} SELECT * FROM fu"
CLIMATE_EXTENT_SQL = f"WITH {_M} SELECT room, min(ts) AS first_ts, max(ts) AS last_ts FROM mr GROUP BY room"
CLIMATE_COMMON_WINDOW_SQL = f"""WITH {_M}, ex AS (SELECT room, min(ts) AS f, max(ts) AS l FROM mr GROUP BY room)
    SELECT max(f) AS start, min(l) AS "end" FROM ex"""
CROPPED_CLIMATE_SQL = f"""WITH {_FUSED},
    w AS (SELECT max(f) AS s, min(l) AS e FROM (SELECT room, min(ts) AS f, max(ts) AS l FROM fu GROUP BY room))
    SELECT fu.* FROM fu, w WHERE fu.ts >= w.s AND fu.ts <= w.e"""
ALIGNED_CLIMATE_SQL = f"""WITH {_FUSED},
    an AS (SELECT room, min(ts) FILTER (WHERE minute(ts) % 10 = 0) AS a FROM fu GROUP BY room)
    SELECT fu.* FROM fu JOIN an USING (room) WHERE fu.ts >= an.a"""
CLIMATE_BUCKET_MEANS_SQL = f"WITH {_BUCKETS} SELECT * FROM bk"
CLIMATE_DENSE_GRID_SQL = f"""WITH {_BUCKETS},
    ex AS (SELECT room, min(ts) AS f, max(ts) AS l FROM bk GROUP BY room),
    g AS (SELECT room, unnest(generate_series(f, l, INTERVAL '10 minutes')) AS ts FROM ex)
    SELECT g.room, g.ts, bk.temperatuur, bk.ts IS NOT NULL AS present FROM g LEFT JOIN bk USING (room, ts)"""
CLIMATE_MISSING_SLOTS_SQL = f"""WITH {_BUCKETS}
    SELECT room, (epoch(max(ts)) - epoch(min(ts)))::BIGINT // 600 + 1 AS expected,
           (epoch(max(ts)) - epoch(min(ts)))::BIGINT // 600 + 1 - count(*) AS missing
    FROM bk GROUP BY room"""
CLIMATE_REGULAR_STEP_SQL = f"""WITH {_BUCKETS},
    d AS (SELECT room, (epoch(ts) - epoch(lag(ts) OVER (PARTITION BY room ORDER BY ts)))::BIGINT // 60 AS gap FROM bk)
    SELECT room, count(*) FILTER (WHERE gap > 10) AS gaps, count(*) FILTER (WHERE gap > 10) = 0 AS regular,
           coalesce(max(gap), 0) AS max_gap_minutes FROM d GROUP BY room"""
CLIMATE_CALENDAR_SQL = f"""WITH {_BUCKETS}
    SELECT room, ts, (hour(ts) * 6 + minute(ts) // 10)::INT AS slot, (isodow(ts) - 1)::INT AS weekday,
           month(ts)::INT AS month, quarter(ts)::INT AS quarter FROM bk"""
CLIMATE_PERIOD_SPLIT_SQL = f"""WITH {_BUCKETS}
    SELECT room, ts, CASE
      WHEN ts BETWEEN TIMESTAMP '2022-10-01 00:00:00' AND TIMESTAMP '2023-03-31 23:59:59' THEN 'train'
      WHEN ts BETWEEN TIMESTAMP '2023-10-01 00:00:00' AND TIMESTAMP '2023-12-31 23:59:59' THEN 'valid1'
      WHEN ts BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59' THEN 'valid2' END AS split,
      temperatuur FROM bk
    WHERE ts BETWEEN TIMESTAMP '2022-10-01 00:00:00' AND TIMESTAMP '2023-03-31 23:59:59'
       OR ts BETWEEN TIMESTAMP '2023-10-01 00:00:00' AND TIMESTAMP '2023-12-31 23:59:59'
       OR ts BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59'"""
CLIMATE_SETPOINT_SQL = f"""WITH {_BUCKETS},
    s AS (SELECT room, ts, CASE WHEN hour(ts) BETWEEN 7 AND 18 THEN 20.0 ELSE 15.0 END::DOUBLE AS setpoint,
                 temperatuur FROM bk)
    SELECT room, ts, setpoint, CASE WHEN temperatuur IS NULL THEN NULL
                                    ELSE greatest(setpoint - temperatuur, 0.0) END AS shortfall FROM s"""
CLIMATE_HALF_PAST_SQL = f"""WITH {_FUSED}
    SELECT room, time_bucket(INTERVAL '60 minutes', ts, INTERVAL '30 minutes') AS ts,
           avg(temperatuur) AS temperatuur, avg(co2) AS co2 FROM fu GROUP BY 1, 2"""
CLIMATE_HORIZON_SQL = f"""WITH {_BUCKETS},
    ex AS (SELECT room, min(ts) AS f, max(ts) AS l FROM bk GROUP BY room),
    g AS (SELECT room, unnest(generate_series(f, l, INTERVAL '10 minutes')) AS ts FROM ex),
    dg AS (SELECT g.room, g.ts, bk.temperatuur, bk.co2 FROM g LEFT JOIN bk USING (room, ts))
    SELECT a.room, a.ts, ((epoch(b.ts) - epoch(a.ts)) // 600)::INT AS h,
           b.temperatuur AS target_temperature, b.co2 AS target_co2
    FROM dg a JOIN dg b ON b.room = a.room AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL '120 minutes'"""
CLIMATE_PERSISTENCE_SQL = f"""WITH {_BUCKETS},
    p AS (SELECT a.room, a.temperatuur AS y, b.temperatuur AS p FROM bk a LEFT JOIN bk b
          ON b.room = a.room AND b.ts = a.ts - INTERVAL '120 minutes'
          AND a.temperatuur IS NOT NULL AND b.temperatuur IS NOT NULL)
    SELECT room, count(p) AS n, avg(CASE WHEN p IS NOT NULL THEN (y - p) * (y - p) END) AS mse,
           CASE WHEN count(p) = 0 OR var_pop(CASE WHEN p IS NOT NULL THEN y END) = 0 THEN NULL
                ELSE 1 - avg(CASE WHEN p IS NOT NULL THEN (y - p) * (y - p) END)
                         / var_pop(CASE WHEN p IS NOT NULL THEN y END) END AS r2
    FROM p GROUP BY room"""
CLIMATE_DAILY_PROFILE_SQL = f"""WITH {_BUCKETS}
    SELECT room, (hour(ts) * 6 + minute(ts) // 10)::INT AS slot, count(*) AS n_buckets,
           avg(temperatuur) AS temperatuur, avg(co2) AS co2 FROM bk GROUP BY 1, 2"""
CLIMATE_SCAN_SQL = """SELECT id, sensor_id, tijdstip AS ts,
    CASE WHEN isnan(temperatuur::DOUBLE) THEN NULL ELSE temperatuur::DOUBLE END AS temperatuur,
    CASE WHEN isnan(relatieve_vochtigheid::DOUBLE) THEN NULL ELSE relatieve_vochtigheid::DOUBLE END AS relatieve_vochtigheid,
    CASE WHEN isnan(co2::DOUBLE) THEN NULL ELSE co2::DOUBLE END AS co2 FROM klimaat"""
CLIMATE_BRIDGE_FILTER_SQL = """SELECT b.lokaal_naam, b.sensor_id FROM lokalen_klimaat b
    WHERE EXISTS (SELECT 1 FROM lokalen r WHERE strpos(lower(b.lokaal_naam), lower(r.naam)) > 0)"""
RADIATOR_BRIDGE_EXACT_SQL = """SELECT b.lokaal_naam, b.radiator_id FROM lokalen_radiatoren b
    WHERE EXISTS (SELECT 1 FROM lokalen r WHERE b.lokaal_naam = 'd_' || r.naam)"""
CLIMATE_RANK_PAIRING_SQL = """WITH l AS (SELECT label, row_number() OVER (ORDER BY label) AS rk FROM (
        SELECT DISTINCT lokaal_naam AS label FROM lokalen_klimaat b
        WHERE EXISTS (SELECT 1 FROM lokalen r WHERE strpos(lower(b.lokaal_naam), lower(r.naam)) > 0))),
    r AS (SELECT naam AS room, row_number() OVER (ORDER BY naam) AS rk FROM lokalen)
    SELECT l.label, r.room FROM l JOIN r USING (rk)"""
