"""Aligning several sources on one keyed time grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_sources(frames: Sequence[DataFrame], keys: Sequence[str], ts: str = "ts",
                  shared: Sequence[DataFrame] = ()) -> DataFrame:
    """Inner-join keyed sources on ``(keys, ts)`` and key-less shared series on ``ts``.

    Only buckets present in every source survive. Shared series (weather)
    join on time alone, so they apply to every key without a cross product.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, [*keys, ts], "inner")
    for s in shared:
        out = out.join(s, ts, "inner")
    return out


def align_optional(base: DataFrame, optional: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """Join an optional source: keys having it keep only matching buckets, keys without it keep all.

    A plain left join would keep unmatched buckets of keys that do have the
    source. The set of keys with the source is one row per key.
    """
    keys = list(keys)
    having = optional.select(*keys).distinct().withColumn("_has", F.lit(True))
    marked = optional.withColumn("_hit", F.lit(True))
    joined = (base.join(marked, [*keys, ts], "left")
              .join(having, keys, "left"))
    return (joined.where(F.col("_hit").isNotNull() | F.col("_has").isNull())
            .drop("_hit", "_has"))


def source_flags(rooms: DataFrame, present: dict[str, DataFrame], key: str = "room") -> DataFrame:
    """One row per room with a boolean per source: does any reading of it map to the room."""
    out = rooms.select(key).distinct()
    for name, df in present.items():
        flag = df.select(key).distinct().withColumn(name, F.lit(True))
        out = out.join(flag, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
    return out
