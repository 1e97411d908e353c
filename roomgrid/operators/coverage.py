"""Coverage windows, cropping and the aligned-start trim.

Per-entity summaries (one row per room) are joined back without a hint: Spark
broadcasts them where they are small, and splits a busy room's rows otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomgrid.functions.timecols import minute_divisible


def series_extent(df: DataFrame, keys: Sequence[str], ts: str = "ts",
                  first: str = "first_ts", last: str = "last_ts") -> DataFrame:
    """First and last time per key, whatever the measures hold there."""
    return df.groupBy(*keys).agg(F.min(ts).alias(first), F.max(ts).alias(last))


def common_window(extents: DataFrame, first: str = "first_ts", last: str = "last_ts") -> DataFrame:
    """One row ``(start, end)``: the largest first and smallest last over all keys.

    ``start`` may exceed ``end`` when the keys do not overlap; both are NULL
    when there are no keys.
    """
    return extents.agg(F.max(first).alias("start"), F.min(last).alias("end"))


def crop(df: DataFrame, window: DataFrame, ts: str = "ts") -> DataFrame:
    """Rows with ``start <= ts <= end`` (ends included); none when start exceeds end.

    ``window`` is a single row, so it is broadcast.
    """
    w = F.broadcast(window.select(F.col("start").alias("_start"), F.col("end").alias("_end")))
    return (df.join(w, (F.col(ts) >= F.col("_start")) & (F.col(ts) <= F.col("_end")), "inner")
            .drop("_start", "_end"))


def aligned_start(df: DataFrame, keys: Sequence[str], ts: str = "ts", every: int = 10) -> DataFrame:
    """Drop rows before each key's first time whose minute is divisible by ``every``.

    Seconds are ignored when testing the minute; a key without such a time
    keeps no rows.
    """
    anchors = (df.groupBy(*keys)
               .agg(F.min(F.when(minute_divisible(ts, every), F.col(ts))).alias("_anchor"))
               .where(F.col("_anchor").isNotNull()))
    if not keys:
        return (df.join(F.broadcast(anchors), F.col(ts) >= F.col("_anchor"), "inner")
                .drop("_anchor"))
    return (df.join(anchors, list(keys), "inner")
            .where(F.col(ts) >= F.col("_anchor")).drop("_anchor"))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row table (a global aggregate) to every row.

    The single row is broadcast; this is how key-less summaries (a series'
    mean, a common window) reach the rows without a shuffle.
    """
    return df.join(F.broadcast(one_row), how="inner")
