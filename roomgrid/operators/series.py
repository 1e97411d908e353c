"""Order-dependent series operators written without one-task-per-entity windows.

A window partitioned only by the entity puts a whole history into one task.
Here ordered steps run inside ``(entity, day)`` or ``(entity, id block)``
segments, and a small per-segment summary carries values across segment
boundaries; that summary has one row per segment (bounded by the time span
or the id range), not per reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_time(df: DataFrame, keys: Sequence[str], ts: str = "ts", out: str = "prev_ts") -> DataFrame:
    """Previous distinct time of the same key (NULL for the first), for bucket-level series."""
    keys = list(keys)
    seg = df.withColumn("_day", F.to_date(ts))
    inner = seg.withColumn(out, F.lag(ts).over(Window.partitionBy(*keys, "_day").orderBy(ts)))
    days = (seg.groupBy(*keys, "_day").agg(F.max(ts).alias("_day_last"))
            .withColumn("_carry", F.lag("_day_last").over(Window.partitionBy(*keys).orderBy("_day")))
            .select(*keys, "_day", "_carry"))
    return (inner.join(days, [*keys, "_day"], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
            .drop("_day", "_carry"))


def forward_fill(df: DataFrame, keys: Sequence[str], cols: Sequence[str], ts: str = "ts",
                 suffix: str = "_last") -> DataFrame:
    """Latest non-null value at or before each row, per key, for each column."""
    keys = list(keys)
    seg = df.withColumn("_day", F.to_date(ts))
    w_in = Window.partitionBy(*keys, "_day").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    inner = seg
    for c in cols:
        inner = inner.withColumn(f"{c}{suffix}", F.last(c, ignorenulls=True).over(w_in))
    day_last = seg.groupBy(*keys, "_day").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ts))).alias(f"_dl_{c}") for c in cols])
    w_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = day_last.select(*keys, "_day", *[F.last(f"_dl_{c}", ignorenulls=True).over(w_days).alias(f"_cy_{c}")
                                             for c in cols])
    out = inner.join(carry, [*keys, "_day"], "left")
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.col(f"_cy_{c}"))).drop(f"_cy_{c}")
    return out.drop("_day")


def running_max_before(df: DataFrame, keys: Sequence[str], order: str, value: str,
                       out: str = "prior_max", block_bits: int = 16) -> DataFrame:
    """Largest ``value`` over strictly earlier rows (by ``order``) of the same key.

    ``order`` must be unique per key (a row id). Rows are cut into blocks of
    ``2^block_bits`` consecutive order values; a window runs inside each
    (key, block), and the maxima of earlier blocks come from a per-block
    summary, so no task holds more than one block of one key.
    """
    keys = list(keys)
    seg = df.withColumn("_blk", F.shiftright(F.col(order), block_bits))
    w_in = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = seg.withColumn(out, F.max(value).over(w_in))
    blocks = seg.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    w_blk = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*keys, "_blk", F.max("_bmax").over(w_blk).alias("_carry"))
    return (inner.join(carry, [*keys, "_blk"], "left")
            .withColumn(out, F.greatest(F.col(out), F.col("_carry")))
            .drop("_blk", "_carry"))
