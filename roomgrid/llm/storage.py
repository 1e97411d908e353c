"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.session import shared_checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the session's checkpoint folder.

    A local session without one gets a temporary folder; a cluster session
    must name ``spark.checkpoint.dir``, as its executors share no other.
    """
    base = shared_checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        base = shared_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so later steps neither repeat the work nor lose it
    with an executor, and it tells Spark the table's true size.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete what ``stored`` wrote for these tables, once all that was read from them is stored itself."""
    for table in tables:
        session, path = table.sparkSession, table.stored_at
        folder = session._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(session._jsc.hadoopConfiguration()).delete(folder, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished tables now.

    Its cleaner only learns that they are unused when the driver collects
    garbage, which a large heap puts off while the executors' disks fill.
    """
    spark._jvm.System.gc()


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def beside(df: DataFrame, small: DataFrame, on, how: str = "inner", most_rows: int = 100_000) -> DataFrame:
    """Join a stored summary; it is broadcast only if it has at most ``most_rows`` rows, else Spark chooses."""
    return df.join(F.broadcast(small) if small.limit(most_rows + 1).count() <= most_rows else small, on, how)
