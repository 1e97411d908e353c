"""Fusion, downsampling and dense grids on keyed time series.

The raw-reading path is planned around a single hash exchange: readings
are partitioned once on ``(keys, bucket)`` and every later aggregate
(dropping exported copies by row id, fusing readings that share a timestamp,
averaging the bucket) groups by a superset of those columns, so Spark adds
no further exchange. A bucket is a mean of per-timestamp means, so a
timestamp weighs the same however many devices reported at it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomgrid.functions.timecols import add_minutes, bucket_start
from roomgrid.session import spread

REDUCERS = {
    "mean": F.avg,
    "max": F.max,
    "min": F.min,
}


def _or_count(aggs: list) -> list:
    """Aggregates to compute, or a row count when only the grouping itself is wanted."""
    return aggs or [F.count(F.lit(1)).alias("_rows")]


def with_bucket(df: DataFrame, ts: str = "ts", minutes: int = 10, out: str = "bucket",
                offset_minutes: int = 0) -> DataFrame:
    return df.withColumn(out, bucket_start(ts, minutes, offset_minutes))


def colocate(df: DataFrame, keys: Sequence[str], bucket: str = "bucket") -> DataFrame:
    """Hash-partition readings once on ``(keys, bucket)``; later aggregates reuse it."""
    return spread(df, *keys, bucket)


def drop_copies(df: DataFrame, keys: Sequence[str], cols: Sequence[str], ts: str = "ts",
                id_col: str = "id", carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``(keys, ts, id)``: rows repeating an id are equal copies, so any value wins."""
    return (df.groupBy(*keys, *carry, ts, id_col)
            .agg(*_or_count([F.max(c).alias(c) for c in cols])).drop("_rows"))


def fuse(df: DataFrame, keys: Sequence[str], reducers: dict[str, str], ts: str = "ts",
         id_col: str | None = "id", carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``(keys, ts)``: copies dropped by id, then each measure reduced.

    ``reducers`` maps a measure to ``mean`` or ``max``; aggregates skip NULL,
    so a measure missing at every device of the timestamp stays NULL.
    """
    cols = list(reducers)
    base = drop_copies(df, keys, cols, ts, id_col, carry) if id_col else df
    return (base.groupBy(*keys, *carry, ts)
            .agg(*_or_count([REDUCERS[r](c).alias(c) for c, r in reducers.items()])).drop("_rows"))


def downsample(df: DataFrame, keys: Sequence[str], reducers: dict[str, str],
               bucket: str = "bucket", out: str = "ts") -> DataFrame:
    """One row per ``(keys, bucket)`` holding at least one row; bucket labelled by its start."""
    return (df.groupBy(*keys, bucket)
            .agg(*_or_count([REDUCERS[r](c).alias(c) for c, r in reducers.items()]))
            .drop("_rows").withColumnRenamed(bucket, out))


def bucket_extent(df: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """First and last label per key."""
    return df.groupBy(*keys).agg(F.min(ts).alias("first"), F.max(ts).alias("last"))


def grid(extents: DataFrame, keys: Sequence[str], first: str = "first", last: str = "last",
         minutes: int = 10, out: str = "ts") -> DataFrame:
    """Every bucket label from ``first`` to ``last`` per key, on naive local time.

    Days are exploded first and slots second, so no key ever builds one long
    array; a day always has ``1440 / minutes`` slots (clock changes neither
    skip nor double a slot).
    """
    per_day = 1440 // minutes
    days = extents.where(F.col(first) <= F.col(last)).select(
        *keys, first, last,
        F.explode(F.sequence(F.to_date(first), F.to_date(last))).alias("_day"))
    slots = days.select(*keys, first, last, "_day",
                        F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))).alias("_slot"))
    label = add_minutes(F.col("_day").cast("timestamp_ntz"), F.col("_slot") * minutes)
    return (slots.select(*keys, first, last, label.alias(out))
            .where((F.col(out) >= F.col(first)) & (F.col(out) <= F.col(last)))
            .select(*keys, out))


def densify(buckets: DataFrame, keys: Sequence[str], ts: str = "ts", minutes: int = 10,
            present: str | None = "present") -> DataFrame:
    """Add the empty buckets between each key's first and last bucket, values NULL."""
    full = grid(bucket_extent(buckets, keys, ts), keys, minutes=minutes, out=ts)
    marked = buckets.withColumn("_present", F.lit(True)) if present else buckets
    out = full.join(marked, [*keys, ts], "left")
    if present:
        out = out.withColumn(present, F.coalesce(F.col("_present"), F.lit(False))).drop("_present")
    return out


def bucket_means(readings: DataFrame, keys: Sequence[str], reducers: dict[str, str],
                 minutes: int = 10, offset_minutes: int = 0, id_col: str | None = "id") -> DataFrame:
    """Raw readings to per-bucket values: copies dropped, per-timestamp fusion, bucket reduce.

    Planned as one exchange on ``(keys, bucket)``.
    """
    b = colocate(with_bucket(readings, "ts", minutes, "bucket", offset_minutes), keys)
    fused = fuse(b, keys, reducers, "ts", id_col, carry=("bucket",))
    return downsample(fused, keys, reducers)


def mean_of(cols: Sequence[str]) -> dict[str, str]:
    return {c: "mean" for c in cols}

