"""Session helpers: sensible defaults for local runs and the shared checkpoint folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # a task that reads files holds its rows until it has dealt them all out
    "spark.sql.files.maxPartitionBytes": "32m",
    # let Spark delete the reliable checkpoints it wrote once they are no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

#: Bytes of input files whose rows are grouped by one task.
PART_BYTES = 2 << 20


def build_session(master: str = "local[*]", app_name: str = "roomgrid",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with adaptive execution on and the UI off.

    ``checkpoint_dir`` is applied only when the cluster configuration names none,
    so a shared folder set by the cluster always wins.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder of this session, or None when unset."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder when one is configured.

    A reliable checkpoint survives executor loss and keeps a multi-pass job
    (such as chained imputation) from re-running the scan and shuffle
    upstream of it. Without a checkpoint folder the plan is returned unchanged
    and Spark recomputes from lineage.
    """
    if shared_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into parts that stay small as the files behind it grow.

    Left to itself, Spark merges parts up to a size on disk. Readings compress
    so well that such a part needs gigabytes once a task groups its rows.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [leaves.apply(i) for i in range(leaves.size())]
    if any(leaf.nodeName() == "LogicalRDD" for leaf in leaves):  # of unknown size
        return df.repartition(*keys)
    parts = sum(int(str(leaf.stats().sizeInBytes())) for leaf in leaves) // PART_BYTES
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys)


def output_dir(spark: SparkSession, name: str, root: str, explicit: str | None = None) -> str:
    """Folder for what a job writes from the tables below ``root``; the same one in every session.

    An explicit path wins; otherwise it lies below the setting
    ``roomgrid.output.dir``, else below the configured ``spark.checkpoint.dir``
    (not below the folder of its own that Spark gives each session there).
    Each input root has its own folder.
    """
    if explicit:
        return explicit
    base = spark.conf.get("roomgrid.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base and (of_session := shared_checkpoint_dir(spark)):
        base = of_session.rstrip("/").rpartition("/")[0]
    if not base:
        raise ValueError("no output folder: pass one or set roomgrid.output.dir or spark.checkpoint.dir")
    return f"{base.rstrip('/')}/roomgrid-output/{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}/{name}"


def small_enough(*tables: DataFrame) -> bool:
    """Whether the files behind these table scans are together within Spark's broadcast threshold."""
    session = tables[0].sparkSession
    most = session._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return sum(int(str(t._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) for t in tables) <= most
