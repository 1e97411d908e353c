"""The dataset sink: Parquet partitioned by split and room, overwritten as a whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      order: Sequence[str] = ("ts",)) -> None:
    """Overwrite ``path`` with ``df`` partitioned by ``partition_by``; rows ascend by ``order`` in each file.

    Rows are clustered by the partition columns first so each task writes
    few files; a rerun with the same input produces the same partitions.
    """
    (df.repartition(*partition_by)
       .sortWithinPartitions(*partition_by, *order)
       .write.mode("overwrite").partitionBy(*partition_by).parquet(path))


def read_partitioned(spark, path: str, schema) -> DataFrame:
    """Read a table written by :func:`write_partitioned` with its known schema.

    An empty result leaves no data files, so the schema cannot be inferred;
    passing it keeps the read valid and the columns stable.
    """
    return spark.read.schema(schema).parquet(path)
