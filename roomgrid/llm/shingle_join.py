"""Exact similarity join of documents on their word shingles, by prefixes of token combinations.

Two similar sets share most tokens, so they meet within a short prefix of each
once all tokens are in one order, rare ones first. Rare tokens of a prefix are
indexed singly. Frequent ones would bring too many sets together: they are
dealt into classes, the prefix is extended by what the classes cost, and sets
meet only where they share a whole combination of one class. What meets is
verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.llm.components import components
from roomgrid.llm.storage import beside, free_shuffles, release, stored
from roomgrid.llm.text import lists_of, mix, set_ids, shingle_sets, signed, slices

WORDS = 3
PERCENT = 90
#: A token that more sets have is frequent.
RARE = 32
#: So many frequent tokens of a class are indexed together.
TOGETHER = 2
#: Tokens of a set for each class of frequent ones.
PER_CLASS = 16
#: The largest group that is compared within one task.
GROUP_SETS = 5000
GROUP_TOKENS = 1_000_000


def spare(n: int) -> int:
    """How many tokens of a set of ``n`` a similar one may lack."""
    return n * (100 - PERCENT) // 100


def least_partner(n: int) -> int:
    return -(-n * PERCENT // 100)


def _sampled(n: int) -> int:
    """How many shared tokens a similar set guarantees among the first ``spare(n)`` and as many more, in any order of all tokens."""
    return spare(n) // 2 + 1


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text -> doc_id, n_shingles, set_id and sample, the set's first tokens by hash"""
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(part.column("text"), WORDS)
            sample = [s[:spare(len(s)) + _sampled(len(s))] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(set_ids(sets)), lists_of(sample)],
                names=["doc_id", "n_shingles", "set_id", "sample"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text, set_id -> doc_id as node, and the shingles of texts with that set"""
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(part.column("text"), WORDS)
            same = set_ids(sets) == part.column("set_id").to_numpy()
            yield pa.RecordBatch.from_arrays([part.column("doc_id").filter(pa.array(same)), lists_of([s for s, own in zip(sets, same) if own])],
                                             names=["node", "shingles"])


def prefix_keys(n: int, own: int, uses: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a set of ``n`` tokens is indexed by, and how many tokens come before each key.

    ``own`` tokens have no other set; ``tokens`` are the next ones, rarest
    first, each with the number of sets that have it. ``spare(n) + 1`` tokens
    can't all be missing in a similar set. A class of frequent tokens counts
    only from TOGETHER tokens on, as fewer give no combination. Classes depend
    on the smaller set's size, which may lie in either of two bands. If a key
    is the first that two sets have in common, each lacks all that comes before
    it in the other.
    """
    open_ = spare(n) + 1 - own
    rare = int(np.searchsorted(uses, RARE, side="right"))
    keys, before = [tokens[:min(open_, rare)].view(np.uint64)], [own + np.arange(min(open_, rare))]
    if open_ > rare:
        for band in {n.bit_length(), least_partner(n).bit_length()}:
            classes, counted = {}, 0
            for token in tokens[rare:].tolist():
                held = classes.setdefault(token % max(1, (1 << band - 1) // PER_CLASS), [])
                held.append(token)
                counted += len(held) >= TOGETHER
                if counted == open_ - rare:
                    break
            found = np.array([c for held in classes.values() for c in combinations(held, TOGETHER)], np.int64).view(np.uint64)
            key = np.full(len(found), band, np.uint64)
            for place in range(TOGETHER if len(found) else 0):
                key = mix(key ^ found[:, place])
            keys.append(key)
            before.append(np.full(len(key), own + rare))
    return signed(np.concatenate(keys)), np.concatenate(before)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node, n, own, common -> node, n, own, key and before, a row for each key"""
    for batch in batches:
        inner = batch.column("common").flatten()
        uses, tokens = inner.field("uses").to_numpy(), inner.field("shingle").to_numpy()
        ends = np.cumsum(batch.column("common").value_lengths().to_numpy())
        found = [prefix_keys(n, own, uses[a:b], tokens[a:b]) for n, own, a, b in zip(
            batch.column("n").to_pylist(), batch.column("own").to_pylist(), [0, *ends[:-1]], ends)]
        if found:
            rows = batch.select(["node", "n", "own"]).take(pa.array(np.repeat(np.arange(len(found)), [len(k) for k, _ in found])))
            key, before = (pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([*rows.columns, key, before], names=["node", "n", "own", "key", "before"])


def _candidates(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """doc_id and set_id of the sets that may have a similar one.

    ``rows`` has the sample of every document, ``sets`` one document for each
    set. Of the sampled tokens, a set must share as many with others as any
    similar set guarantees. This drops most texts that merely quote another,
    before their tokens are counted.
    """
    tokens = rows.join(sets, ["doc_id", "set_id"]).select("doc_id", "n_shingles", F.explode("sample").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("uses")).where("uses > 1").select("token")
    least = f"({PERCENT} * n_shingles + 99) div 100"
    return (tokens.join(shared, "token").groupBy("doc_id", "n_shingles").agg(F.count("*").alias("shared"))
            .where(f"shared >= {least} * {100 - PERCENT} div 100 div 2 + 1").select("doc_id").join(sets, "doc_id"))


def similar_pairs(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets (node, shingles) are similar by PERCENT."""
    a, b = (full.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(a, "a").join(b, "b").where(100 * shared >= PERCENT * (F.size("of_a") + F.size("of_b") - shared))
            .select("a", "b"))


def connected(table: pa.Table) -> pa.Table:
    """The sets of one group (node, shingles) -> links that connect all similar ones, at most one for each set."""
    ids, lists = table.column("node").to_numpy(), table.column("shingles").combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    tokens = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    has, open_, a, b = np.zeros(tokens.max() + 1, bool), np.ones(len(ids), bool), [], []
    for root in range(len(ids)):
        reached = [root] if open_[root] else []
        open_[root] = False
        while reached and open_.any():
            at = reached.pop()
            has[:] = False
            has[tokens[starts[at]:starts[at] + sizes[at]]] = True
            shared = np.add.reduceat(has[tokens], starts, dtype=np.int64)
            linked = np.flatnonzero(open_ & (100 * shared >= PERCENT * (sizes + sizes[at] - shared)))
            open_[linked] = False
            reached += linked.tolist()
            a += ids[linked].tolist()
            b += [int(ids[root])] * len(linked)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def linked_sets(full: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar sets of ``full`` (node, shingles).

    Sets with a common key are first compared with the most central of them,
    the one with the fewest tokens of its own. Those that are not connected by
    then are compared within one task for each group that still meets, or in
    pairs by their keys where a group is too large for that.
    """
    each = full.select("node", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    uses = stored(each.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1"))
    free_shuffles(full.sparkSession)
    ordered = (each.join(uses, "shingle").groupBy("node", "n").agg(F.sort_array(F.collect_set(F.struct("uses", "shingle"))).alias("common"))
               .withColumn("own", F.col("n") - F.size("common"))
               .withColumn("open", F.expr(f"n * {100 - PERCENT} div 100 + 1 - own")).where("open > 0")
               .select("node", "n", "own", F.expr(f"slice(common, 1, int(open + (n div {PER_CLASS} + 1) * {TOGETHER - 1}))").alias("common")))
    keyed = stored(ordered.mapInArrow(_keys, "node long, n long, own long, key long, before long"))
    free_shuffles(full.sparkSession)
    groups = keyed.groupBy("key").agg(F.min(F.struct("own", "node", "n", "before")).alias("centre"), F.count("*").alias("sets")).where("sets > 1")
    held = stored(keyed.join(groups, "key").select("key", "node", "n", "before", "centre"))
    release(keyed, uses)
    close = lambda n, before: F.expr(f"{100 + PERCENT} * (before + {before}) <= {100 - PERCENT} * (n + {n})")
    near = stored(similar_pairs(held.where("node <> centre.node").where(close("centre.n", "centre.before"))
                                .select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct(), full))
    # sets that are similar to the same one belong together
    parts = near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("part"))
    apart = held.select("key", "node", "n", "before").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    split = (apart.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min("node").alias("first"))
             .where("low < high").select("key", "first"))
    rest = stored(apart.join(split, "key"))
    release(held)
    grouped = stored(components(rest.select(F.col("node").alias("a"), F.col("first").alias("b"))).join(
        full.select("node", F.size("shingles").alias("tokens")), "node"))
    fits = grouped.groupBy("component").agg(((F.count("*") <= GROUP_SETS) & (F.sum("tokens") <= GROUP_TOKENS)).alias("fits"))
    grouped = stored(grouped.join(fits, "component").select("node", "component", "fits"))
    links = near.union(full.join(grouped.where("fits"), "node").select("component", "node", "shingles")
                       .groupBy("component").applyInArrow(connected, "a long, b long"))
    large = rest.join(grouped.where("NOT fits").select("node"), "node")
    if large.isEmpty():
        return links
    other = large.select("key", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "before", "part")])
    pairs = (large.join(other, "key").where(f"part <> other_part AND n <= other_n AND 100 * n >= {PERCENT} * other_n")
             .where(close("other_n", "other_before"))
             .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct())
    return links.union(similar_pairs(pairs, full))


def shingle_components(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Two texts are linked when their sets of WORDS-word shingles are similar by
    at least PERCENT, without exception; a text of fewer words is one shingle.
    ``component_id`` is the smallest doc_id reachable over links. Words are
    lower-cased in A-Z only, and texts of any length count as a whole. Null,
    empty and wordless texts have an empty set and link with nothing. Rows that
    repeat a doc_id are one document; if their texts differ, it has the links of
    one of them. Rows without a doc_id link with nothing. An empty table gives
    an empty result; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(docs.mapInArrow(_sets, "doc_id long, n_shingles long, set_id long, sample array<long>"))
    of_set = stored(rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first")))
    sets = of_set.groupBy(F.col("first").alias("doc_id")).agg(F.min("set_id").alias("set_id"))
    chosen = stored(_candidates(rows, sets))
    plain = stored(rows.select("doc_id", "n_shingles", F.expr("if(n_shingles > 0 AND doc_id IS NOT NULL, set_id, NULL)").alias("set_id")))
    release(rows)
    free_shuffles(docs.sparkSession)
    full = stored(beside(docs, chosen, "doc_id").mapInArrow(_full_sets, "node long, shingles array<long>"))
    links = stored(linked_sets(full))
    release(full, chosen)
    found = components(links).select(F.col("node").alias("first"), F.col("component").alias("component_id"))
    return (plain.join(of_set.join(found, "first", "left"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest one that it is linked with by three-word shingles."""
    return shingle_components(spark.read.parquet(f"{root}/documents.parquet"))
