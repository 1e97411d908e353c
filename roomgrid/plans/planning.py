"""The table for planning a day ahead: what was forecast at midnight, and what then happened in the rooms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.functions.timecols import bucket_start, epoch_to_local, local_to_epoch
from roomgrid.operators import forecast as fc
from roomgrid.operators import resample
from roomgrid.plans.common import mapped_sql, room_readings
from roomgrid.plans.forecast import _STEPS, CAMPUS_LOCATION, CAMPUS_ZONE
from roomgrid.sources.forecasts import read_forecasts
from roomgrid.sources.tables import table_path

#: What is told of the rooms, by source: measures and their names in the table.
CONDITIONS = {
    "klimaat": {"temperatuur": "temperature", "co2": "co2"},
    "radiatoren": {"positie_kraan": "valve"},
    "personentellers": {"aantal_personen": "head_count"},
}


def by_hour(hours: DataFrame, keys: list[str], values: dict[str, str], ts: str = "ts") -> DataFrame:
    """One row per key and ``day``; each of ``values`` becomes an array of the day's 24 hours, NULL where there is none."""
    held = F.map_from_entries(F.collect_list(F.struct(F.hour(ts), F.struct(*values))))
    days = hours.groupBy(*keys, F.to_date(ts).alias("day")).agg(held.alias("_held"))

    def array(value: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(23)), lambda hour: F.try_element_at("_held", hour)[value])

    return days.select(*keys, "day", *[array(value).alias(name) for value, name in values.items()])


def midnight_forecast(spark: SparkSession, root: str, location: str = CAMPUS_LOCATION, zone: str = CAMPUS_ZONE) -> DataFrame:
    """Per day, the hourly forecast of a location as it was known when the day began in ``zone``.

    Steps are weighted into quarters of an hour, which every zone's hours
    consist of. Each hour comes from the latest block that covers it.
    """
    blocks = read_forecasts(spark, table_path(root, "forecasts")).where(F.col("location_id") == location)
    parts = fc.overlap_buckets(fc.steps(blocks), 900)
    hourly = fc.weighted_means(parts.withColumn("ts", bucket_start(epoch_to_local(F.col("bucket_epoch"), F.col("timezone")), 60)),
                               ["issued_at", "ts"])
    midnight = local_to_epoch(F.to_date("ts").cast("timestamp_ntz"), zone)
    known = hourly.where(F.unix_micros("issued_at") <= midnight * 1_000_000)
    latest = known.groupBy("ts").agg(F.max_by(F.struct(*fc.VARIABLES), "issued_at").alias("v")).select("ts", "v.*")
    return by_hour(latest, [], {"apparent_temperature": "forecast_temperature", "precipitation": "forecast_precipitation"})


def day_ahead_table(spark: SparkSession, root: str, location: str = CAMPUS_LOCATION, zone: str = CAMPUS_ZONE) -> DataFrame:
    """Each room's day, hour by hour: climate, heating and people, beside the forecast known at its midnight.

    Days are those with climate readings of the room, measuring campaign
    included. Every array has 24 values; the hour that a clock change skips has
    none, and the one it repeats counts as one.
    """
    table = None
    for source, values in CONDITIONS.items():
        readings = room_readings(spark, root, source, [*values], campaign=True)
        days = by_hour(resample.bucket_means(readings, ["room"], resample.mean_of([*values]), 60), ["room"], values)
        table = days if table is None else table.join(days, ["room", "day"], "left")
    table = table.join(midnight_forecast(spark, root, location, zone), "day", "left")
    names = [n for values in CONDITIONS.values() for n in values.values()] + ["forecast_temperature", "forecast_precipitation"]
    empty = F.array_repeat(F.lit(None).cast("double"), 24)
    return table.select("room", "day", *[F.coalesce(n, empty).alias(n) for n in names])


def _day_ahead_sql() -> str:
    hours = []
    for source, (key, values) in {"klimaat": ("sensor_id", ("temperatuur", "co2")), "radiatoren": ("radiator_id", ("positie_kraan",)),
                                  "personentellers": ("personenteller_id", ("aantal_personen",))}.items():
        columns = ", ".join(["id", key, "tijdstip", *values])
        rows = f"(SELECT {columns} FROM {source} UNION ALL SELECT {columns} FROM campagne WHERE bron = '{source}')"
        means = ", ".join(f"avg({v}) AS {v}" for v in values)
        hours.append(f"""{source}_hours AS (WITH {mapped_sql(rows, f'lokalen_{source}', key, values)}
            SELECT room, time_bucket(INTERVAL '1 hour', ts) AS ts, {means} FROM (SELECT room, ts, {means} FROM mr GROUP BY ALL) GROUP BY 1, 2)""")
    return f"""WITH {_STEPS}, {", ".join(hours)},
    issued AS (SELECT issued_at, time_bucket(INTERVAL '1 hour', timezone(timezone, to_timestamp(m))) AS ts, avg(atv) AS t, avg(prv) AS p
        FROM mi WHERE location_id = 'loc_campus_oost' GROUP BY ALL),
    known AS (SELECT ts, arg_max(struct_pack(t := t, p := p), issued_at) AS v FROM issued
        WHERE issued_at <= timezone('Europe/Brussels', date_trunc('day', ts)::TIMESTAMP) GROUP BY ts),
    hours AS (SELECT room, day, day + to_hours(unnest(range(24))) AS ts
        FROM (SELECT DISTINCT room, date_trunc('day', ts)::TIMESTAMP AS day FROM klimaat_hours))
    SELECT h.room, h.day::DATE AS day, list(k.temperatuur ORDER BY ts) AS temperature, list(k.co2 ORDER BY ts) AS co2,
        list(r.positie_kraan ORDER BY ts) AS valve, list(p.aantal_personen ORDER BY ts) AS head_count,
        list(known.v.t ORDER BY ts) AS forecast_temperature, list(known.v.p ORDER BY ts) AS forecast_precipitation
    FROM hours h LEFT JOIN klimaat_hours k USING (room, ts) LEFT JOIN radiatoren_hours r USING (room, ts)
        LEFT JOIN personentellers_hours p USING (room, ts) LEFT JOIN known USING (ts) GROUP BY ALL"""


DAY_AHEAD_SQL = _day_ahead_sql()
