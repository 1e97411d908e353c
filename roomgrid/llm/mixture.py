"""Mix sources to target weights by weighted fair queueing.

The documents of each source line up in shuffled order, up to MOST_REPEATS
times over. A document's virtual finish time is the number of words of its
source up to and including it, divided by the source's target. Served in order
of these times, all sources advance in proportion to their targets, so that
the queue can be cut off wherever the total budget is reached.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomgrid.llm.storage import beside, free_name, stored
from roomgrid.llm.text import slices, words_of

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Rows that are put in order within one task.
RUN_ROWS = 20_000


def _sizes(kept: list[str], name: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes = pa.array(np.diff(words_of(part.column("text")).first), pa.int64())
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], sizes], names=[*kept, name])
    return count


def sized(docs: DataFrame, kept: list[str], name: str) -> DataFrame:
    """The ``kept`` columns and the number of words of each text, 0 for a null one."""
    return docs.mapInArrow(_sizes(kept, name), docs.select(*kept).schema.add(name, "long"))


def targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``, one row per source.

    The sources in order of their names, null last, get ``weights`` in turn and
    share the sum of all sizes by them. No target exceeds MOST_REPEATS times the
    source's size; what is above goes to the others by weight. Filling up the
    sources in order of size per weight finds the level at which all fits.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    most = F.col("source_size") * MOST_REPEATS
    fullest = Window.orderBy(most / F.col("weight"), "source")
    earlier, later = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(most).over(earlier), F.lit(0))
    level = left / F.sum("weight").over(later)
    return (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < most, F.col("level"))).over(Window.partitionBy()))
            .select("source", "source_size", F.least(most.cast("double"), F.coalesce(F.col("level") * F.col("weight"), most))
                    .alias("target")))


def running_total(rows: DataFrame, groups: Sequence[str], run: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` up to and including each row, per group and in order of ``run``, then ``order``.

    Each run is summed in a task of its own; only one sum per run is put in
    line over a whole group.
    """
    rows = rows.withColumn("_own", F.sum(value).over(
        Window.partitionBy(*groups, run).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    before = (rows.groupBy(*groups, run).agg(F.sum(value).alias("_sum"))
              .withColumn("_before", F.sum("_sum").over(Window.partitionBy(*groups).orderBy(run)) - F.col("_sum"))
              .select(*[F.col(c).alias(f"_{c}") for c in [*groups, run]], "_before"))
    same = F.lit(True)
    for c in [*groups, run]:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (rows.join(before, same).withColumn(name, F.col("_own") + F.col("_before"))
            .drop("_own", "_before", *[f"_{c}" for c in [*groups, run]]))


def place(seed: int, doc_id="doc_id", size="size") -> Column:
    """A document's place in the shuffled order of its source, from 0 up to 1."""
    return (F.xxhash64(F.lit(seed), doc_id, size) / F.lit(2.0**64)) + 0.5


def queue_ends(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """How far the mix gets in each source: one row of ``source``, ``source_size``, ``target``, ``last``.

    ``sizes`` has doc_id, source, size and place. ``last`` is the round, place
    and doc_id of the last copy that the total budget pays for.
    """
    runs = max(1, -(-sizes.count() // RUN_ROWS))
    sources = stored(targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights))
    lined_up = running_total(sizes.where("size > 0").withColumn("run", F.floor(F.col("place") * runs)),
                             ["source"], "run", ["place", "doc_id"], "size", "queued")
    of = sources.select(F.col("source").alias("of"), "source_size", "target")
    copies = stored(beside(lined_up, of, F.col("source").eqNullSafe(F.col("of")))
                    .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
                    .withColumn("finish", (F.col("round") * F.col("source_size") + F.col("queued")) / F.col("target"))
                    .withColumn("lap", F.floor(F.col("finish") * runs))
                    .select("doc_id", "source", "size", "place", "round", "finish", "lap"))
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    served = running_total(copies, [], "lap", ["finish", "round", "source", "place", "doc_id"], "size", "served")
    ends = (served.where(F.col("served") <= budget).groupBy(F.col("source").alias("of"))
            .agg(F.max(F.struct("round", "place", "doc_id")).alias("last")))
    return stored(sources.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))


def _copies(place: Column, doc_id: Column, last: Column) -> Column:
    """How often the mix takes a document: in every full round, and in the last one if its turn came."""
    return F.coalesce(last["round"] + F.when(F.struct(place, doc_id) <= F.struct(last["place"], last["doc_id"]), 1)
                      .otherwise(0), F.lit(0))


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target and taken for every row of ``docs`` (doc_id, text, source).

    ``taken`` counts the words that the mix takes of the document, repeats
    included: 0 to MOST_REPEATS times its size. The shuffled order depends on
    doc_id, size and ``seed`` alone, so reruns agree. A null source is a source
    of its own, the last one; null, empty and wordless texts have size 0. Rows
    that are equal are taken alike. An empty table gives an empty result; other
    columns are ignored.
    """
    sizes = stored(sized(docs, ["doc_id", "source"], "size").withColumn("place", place(seed, "doc_id", "size")))
    ends = queue_ends(sizes, weights).withColumnRenamed("source", "of")
    return (beside(sizes, ends, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * _copies(F.col("place"), F.col("doc_id"), F.col("last"))).alias("taken")))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with their columns as they are."""
    sizes = stored(sized(docs, ["doc_id", "source"], "size").withColumn("place", place(seed, "doc_id", "size")))
    ends = queue_ends(sizes, weights).select(F.struct("*").alias(end := free_name(docs, "end")))
    size = free_name(docs, "size")
    rows = sized(docs, docs.columns, size)
    turn = _copies(place(seed, rows["doc_id"], rows[size]), rows["doc_id"], F.col(f"{end}.last"))
    return (beside(rows, ends, rows["source"].eqNullSafe(ends[end]["source"])).where(F.col(size) > 0)
            .withColumn(size, F.explode(F.array_repeat(F.lit(1), turn))).select(*docs.columns))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its part in the mix of all sources."""
    return mixture(spark.read.parquet(f"{root}/documents.parquet"))
