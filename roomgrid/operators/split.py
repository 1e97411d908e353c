"""Named period splits of a time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Training and validation periods of the feature tables: name, first and last instant (both included).
PERIODS: tuple[tuple[str, str, str], ...] = (
    ("train", "2022-10-01 00:00:00", "2023-03-31 23:59:59"),
    ("valid1", "2023-10-01 00:00:00", "2023-12-31 23:59:59"),
    ("valid2", "2024-02-01 00:00:00", "2024-03-31 23:59:59"),
)


def label_periods(df: DataFrame, ts: str = "ts", periods: Sequence[tuple[str, str, str]] = PERIODS,
                  out: str = "split") -> DataFrame:
    """Label rows with the period holding ``ts``; rows in no period drop.

    Periods are few literal ranges, so this is a projection and a filter (no
    join); overlapping periods resolve to the first listed.
    """
    label = F.lit(None).cast("string")
    for name, start, end in reversed(list(periods)):
        lo = F.lit(start).cast("timestamp_ntz")
        hi = F.lit(end).cast("timestamp_ntz")
        label = F.when((F.col(ts) >= lo) & (F.col(ts) <= hi), F.lit(name)).otherwise(label)
    return df.withColumn(out, label).where(F.col(out).isNotNull())
