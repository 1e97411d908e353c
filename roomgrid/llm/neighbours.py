"""Approximate nearest neighbours by counting hash collisions.

Every vector is projected on a number of random lines, and each line keeps its
vectors in order. A query looks at a window around its own place on each line
and counts how many windows hold a vector. The windows widen, as if all vectors
were hashed anew with longer intervals, until enough vectors collide often;
those are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.llm.storage import stored

NEAREST = 20
LINES = 64
#: Half the first window, in standard deviations of a projected unit vector, and its growth.
WINDOW = 1.0
WIDENING = 1.25
#: A vector is compared if it collides on this share of the lines.
OFTEN = 0.6
#: Windows stop widening when so many of a part's vectors, or all of them, collide often.
ENOUGH = 1300
#: Below 65536, so that a place in line fits two bytes.
PART_VECTORS = 8192
PART_QUERIES = 1024


def _search(largest: float, nearest: int, table: pa.Table) -> pa.Table:
    """One part's vectors and some queries -> the nearest that each query finds there."""
    table = table.combine_chunks()
    asks = table.column("asks").to_numpy()
    ids = table.column("vec_id").to_numpy()
    values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids[~asks], kind="stable")
    own, vectors = ids[~asks][order], values[~asks][order]
    query_ids, queries = ids[asks], values[asks]
    found = []
    if len(own) and len(queries):
        # one more dimension gives all vectors the same length, so that near means a large inner product
        lines = np.random.default_rng(7).standard_normal((values.shape[1] + 1, LINES)).astype(np.float32)
        scaled = vectors / largest
        rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))
        places = np.column_stack([scaled, rest]).astype(np.float32) @ lines
        asked = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(np.float32) @ lines[:-1]
        in_order = np.sort(places, axis=0).T.copy()
        ranks = np.argsort(np.argsort(places, axis=0), axis=0).T.astype(np.uint16)  # each vector's place in line
        often, enough = int(np.ceil(OFTEN * LINES)), min(len(own), max(nearest + 1, ENOUGH))
        open_, half = np.arange(len(queries)), WINDOW
        while len(open_):
            later = []
            for some in np.array_split(open_, -(-len(open_) // 16)):
                low, high = (np.array([np.searchsorted(in_order[k], asked[some, k] + side) for k in range(LINES)])
                             for side in (-half, half))
                hits = np.zeros((len(some), len(own)), np.uint8)
                ahead, inside = np.empty(hits.shape, np.uint16), np.empty(hits.shape, bool)
                low, width = (x.astype(np.uint16)[:, :, None] for x in (low, high - low))
                for k in range(LINES):  # below the window the difference wraps around to a large number
                    np.less(np.subtract(ranks[k], low[k], out=ahead), width[k], out=inside)
                    np.add(hits, inside.view(np.uint8), out=hits)
                for q, often_hit in zip(some.tolist(), hits >= often):
                    near = np.flatnonzero(often_hit)
                    if len(near) < enough:
                        later.append(q)
                        continue
                    near = near[own[near] != query_ids[q]]
                    scores = (vectors[near] * queries[q]).sum(axis=1)  # in one order for all, so that equal vectors tie
                    best = np.lexsort((own[near], -scores))[:nearest]
                    found.append((np.full(len(best), query_ids[q]), own[near][best], scores[best]))
            open_, half = np.array(later, int), half * WIDENING
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query, nearest: int = NEAREST) -> DataFrame:
    """query_id, rank, vec_id and score: the ``nearest`` largest inner products found for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on it. A
    query never finds its own vec_id. Ties go to the smaller vec_id. Vectors
    that are null, zero, or hold a null or a non-finite component take no part.
    Vectors lie in parts of bounded size, each of which meets the queries in
    blocks. Rows that repeat a vec_id are vectors of their own. An empty table
    gives an empty result; other columns are ignored. All vectors need the same
    length.
    """
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    value = F.col("embedding").cast("array<double>")
    rows = stored(vectors.select("vec_id", value.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
                  .where(F.col("vector").isNotNull() & F.forall("vector", fine) & F.exists("vector", lambda x: x != 0))
                  .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))))
    n, asking, largest = rows.agg(F.count("*"), F.count_if("asks"), F.max("norm")).first()
    parts, blocks = max(1, -(-n // PART_VECTORS)), max(1, -(-asking // PART_QUERIES))
    deal = lambda into: F.pmod(F.xxhash64("vec_id"), F.lit(into)).cast("int")
    every = lambda into: F.explode(F.sequence(F.lit(0), F.lit(into - 1)))
    held = rows.select(deal(parts).alias("part"), every(blocks).alias("block"), "vec_id", "vector", F.lit(False).alias("asks"))
    asked = rows.where("asks").select(every(parts).alias("part"), deal(blocks).alias("block"), "vec_id", "vector", "asks")

    def search(table: pa.Table) -> pa.Table:
        return _search(largest, nearest, table)

    found = held.union(asked).groupBy("part", "block").applyInArrow(search, "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, nearest)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score")))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, among all others."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
