"""Passages that documents repeat from others, also where some words differ.

Texts are sampled as seeds, the least hashes among neighbouring word windows.
Seeds that an earlier document shares are matches; those in the same order in
both texts are chained, with a cost for the words between them. Aligning the
words along a chain gives the passage's bounds and its similarity. Where the
earliest holders of single seeds share too little, whole stretches of
LEAST_WORDS words are looked up instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomgrid.llm.storage import stored
from roomgrid.llm.text import signed, slices, windows, words_of

SEED_WORDS = 6
#: Among so many neighbouring windows one is a seed, so 21 equal words always share one. A power of two.
SPACING = 16
#: What a word between two seeds costs in either text, against SEED_WORDS gained for a seed.
GAP_COST = 0.1
LEAST_WORDS = 50
LEAST_SIMILARITY = 0.75
#: Stretches of one text that are cut out at a time.
CUTS = 1000
#: Words beyond the outer seeds that are looked at for the passage's bounds.
MARGIN = SEED_WORDS + SPACING + 2


def _spread(values: np.ndarray, least: bool, forward: bool) -> np.ndarray:
    """The least or largest of each value and its SPACING - 1 followers or forerunners."""
    best, step = values.copy(), 1
    while step < SPACING:
        a, b = (best[:-step], best[step:]) if forward else (best[step:], best[:-step])
        found = (np.minimum if least else np.maximum)(a, b)
        best = np.concatenate([found, best[-step:]] if forward else [best[:step], found])
        step *= 2
    return best


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text -> doc_id, at, seed"""
    for batch in batches:
        for part in slices(batch):
            found, bounds = windows(words_of(part.column("text"), lower=True), SEED_WORDS, short=False)
            if len(found) < SPACING:
                continue
            counts = np.diff(bounds)
            at = np.arange(len(found)) - np.repeat(bounds[:-1], counts)
            within = at + SPACING <= np.repeat(counts, counts)  # the neighbourhood ends in the same text
            least = np.where(within, _spread(found, least=True, forward=True), np.uint64(0))
            chosen = np.flatnonzero(_spread(least, least=False, forward=False) == found)
            texts = np.repeat(np.arange(len(counts)), counts)[chosen]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(texts)), pa.array(at[chosen].astype(np.int32)),
                                              pa.array(signed(found[chosen]))], names=["doc_id", "at", "seed"])


def best_chains(at: list[int], source_at: list[int]) -> list[list[int]]:
    """Chains of matches that ascend in both texts, each a list of places in the input, which ascends by ``at``.

    A match extends the chain that gains most after the cost of the words in
    between, or starts one. A Fenwick tree over the places in the source holds
    the best chain that ends before each.
    """
    rank = {p: k + 1 for k, p in enumerate(sorted(set(source_at)))}
    tree = [(0.0, -1)] * (len(rank) + 1)
    score, before, waiting = [0.0] * len(at), [-1] * len(at), []
    for k, (a, b) in enumerate(zip(at, source_at)):
        while waiting and at[waiting[0]] < a:  # only matches further left may come before this one
            done = waiting.pop(0)
            value, node = (score[done] + GAP_COST * (at[done] + source_at[done]), done), rank[source_at[done]]
            while node < len(tree):
                if tree[node][1] < 0 or value > tree[node]:
                    tree[node] = value
                node += node & -node
        best, node = (0.0, -1), rank[b] - 1
        while node > 0:
            if tree[node][1] >= 0 and (best[1] < 0 or tree[node] > best):
                best = tree[node]
            node -= node & -node
        gain = best[0] - GAP_COST * (a + b)
        score[k], before[k] = (SEED_WORDS + gain, best[1]) if best[1] >= 0 and gain > 0 else (SEED_WORDS, -1)
        waiting.append(k)
    chains, used = [], [False] * len(at)
    for k in sorted(range(len(at)), key=lambda k: -score[k]):
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(k)
            k = before[k]
        if len(chain) > 1:
            chains.append(chain[::-1])
    return chains


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's matches -> its chains."""
    schema = pa.schema([("doc_id", pa.int64()), ("source_id", pa.int64()), ("at", pa.list_(pa.int32())),
                        ("source_at", pa.list_(pa.int32()))])
    for batch in batches:
        inner = batch.column("matches").flatten()
        source, at, source_at = (inner.field(f).to_numpy() for f in ("source_id", "at", "source_at"))
        ends = np.cumsum(batch.column("matches").value_lengths().to_numpy())
        made = []
        for doc, start, stop in zip(batch.column("doc_id").to_pylist(), [0, *ends[:-1]], ends):
            order = start + np.lexsort((source_at[start:stop], at[start:stop], source[start:stop]))
            cuts = np.flatnonzero(np.diff(source[order])) + 1
            for group in np.split(order, cuts):
                if len(group) > 1:
                    a, b = at[group], source_at[group]
                    made += [{"doc_id": doc, "source_id": int(source[group[0]]), "at": a[c], "source_at": b[c]}
                             for c in best_chains(a.tolist(), b.tolist())]
        yield pa.RecordBatch.from_pylist(made, schema=schema)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """cuts, text -> for each cut its chain and side, and the hashes of the text's words from start to stop"""
    for batch in batches:
        for part in slices(batch):
            words = words_of(part.column("text"), lower=True)
            hashes = (words.hashes() >> np.uint64(32)).astype(np.uint32)
            cuts = part.column("cuts").flatten()
            texts = np.repeat(np.arange(part.num_rows), part.column("cuts").value_lengths().to_numpy())
            first, last = words.first[texts], words.first[texts + 1]
            start, stop = (np.minimum(first + cuts.field(c).to_numpy(), last).tolist() for c in ("start", "stop"))
            for at in range(0, len(start), CUTS):
                some = [hashes[a:b].tobytes() for a, b in zip(start[at:at + CUTS], stop[at:at + CUTS])]
                yield pa.RecordBatch.from_arrays([*(cuts.field(c)[at:at + CUTS] for c in ("chain", "own")), pa.array(some, pa.binary())],
                                                 names=["chain", "own", "words"])


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """The most words that two short stretches have in common, in order."""
    if len(a) == len(b) or not len(a) or not len(b):
        return int((a == b).sum()) if len(a) == len(b) else 0
    row = [0] * (len(b) + 1)
    b = b.tolist()
    for x in a.tolist():
        last = 0
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], last + 1 if x == y else max(row[k], row[k - 1])
    return row[-1]


def aligned(a: np.ndarray, b: np.ndarray, anchors: list[tuple[int, int]]) -> tuple[int, int, int, int, float]:
    """Bounds of the passage in both texts and the share of its words that agree, along the anchors' chain."""
    i, j = anchors[0]
    while i and j and a[i - 1] == b[j - 1]:
        i, j = i - 1, j - 1
    start, source_start, same = i, j, 0
    for x, y in anchors:
        if x < i or y < j:
            continue
        same += _common(a[i:x], b[j:y])
        length = min(len(a) - x, len(b) - y)
        differs = np.flatnonzero(a[x:x + length] != b[y:y + length])
        run = int(differs[0]) if len(differs) else length
        i, j, same = x + run, y + run, same + run
    return start, i, source_start, j, same / max(i - start, j - source_start, 1)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("start_word", pa.int32()), ("end_word", pa.int32()), ("source_id", pa.int64()),
                        ("source_start", pa.int32()), ("source_end", pa.int32()), ("similarity", pa.float64())])
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            a, b = (np.frombuffer(row[c], np.uint32) for c in ("words", "source_words"))
            left, source_left = max(0, row["at"][0] - MARGIN), max(0, row["source_at"][0] - MARGIN)
            start, end, source_start, source_end, share = aligned(
                a, b, [(x - left, y - source_left) for x, y in zip(row["at"], row["source_at"])])
            if end - start >= LEAST_WORDS and share >= LEAST_SIMILARITY:
                found.append({"doc_id": row["doc_id"], "start_word": left + start, "end_word": left + end,
                              "source_id": row["source_id"], "source_start": source_left + source_start,
                              "source_end": source_left + source_end, "similarity": share})
        yield pa.RecordBatch.from_pylist(found, schema=schema)


def _located(docs: DataFrame, chains: DataFrame) -> DataFrame:
    """The passages along ``chains`` (doc_id, source_id, at, source_at), as far as they are long and similar enough."""
    chains = stored(chains.withColumn("chain", F.monotonically_increasing_id()))

    def side(doc: str, at: str, own: bool) -> DataFrame:
        return chains.select(F.col(doc).alias("doc_id"), F.struct(
            "chain", F.lit(own).alias("own"), F.greatest(F.element_at(at, 1) - MARGIN, F.lit(0)).alias("start"),
            (F.element_at(at, -1) + SEED_WORDS + MARGIN).alias("stop")).alias("cut"))

    # each text is read once for all its cuts, a much-copied one once for every CUTS
    wanted = side("doc_id", "at", True).union(side("source_id", "source_at", False))
    often = wanted.groupBy("doc_id").agg(F.ceil(F.count("*") / CUTS).alias("pieces")).where("pieces > 1")
    piece = F.pmod(F.xxhash64("cut.chain"), F.coalesce("pieces", F.lit(1)))
    cuts = wanted.join(often, "doc_id", "left").groupBy("doc_id", piece.alias("piece")).agg(F.collect_list("cut").alias("cuts"))
    cut = docs.join(cuts, "doc_id").select("cuts", "text").mapInArrow(_cut, "chain long, own boolean, words binary")
    both = cut.groupBy("chain").agg(*[F.any_value(F.when(own, F.col("words")), F.lit(True)).alias(name)
                                      for own, name in ((F.col("own"), "words"), (~F.col("own"), "source_words"))])
    return (chains.join(both, "chain").mapInArrow(
        _align, "doc_id long, start_word int, end_word int, source_id long, source_start int, source_end int, similarity double"))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, places, text -> doc_id, at and stretch, a hash of each LEAST_WORDS words that have a seed at one of the places"""
    for batch in batches:
        for part in slices(batch):
            found, bounds = windows(words_of(part.column("text"), lower=True), LEAST_WORDS, short=False)
            rows, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for k, places in enumerate(part.column("places").to_pylist()):
                at = np.unique(np.array(places)[:, None] - np.arange(LEAST_WORDS - SEED_WORDS + 1))
                starts.append(at[(at >= 0) & (at < bounds[k + 1] - bounds[k])])
                rows.append(np.full(len(starts[-1]), k))
            row, at = np.concatenate(rows), np.concatenate(starts)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), pa.array(at.astype(np.int32)),
                                              pa.array(signed(found[bounds[row] + at]))], names=["doc_id", "at", "stretch"])


def _shadowed(docs: DataFrame, seeds: DataFrame, first: DataFrame, found: DataFrame) -> DataFrame:
    """Equal passages that ``found`` lacks, as earlier documents hold parts of them.

    Each stretch of LEAST_WORDS words around a repeated seed outside of all
    passages found has the smallest doc_id that holds it whole as its source.
    """
    by_place = Window.partitionBy("doc_id").orderBy("at")
    near = lambda other: F.abs(other("at").over(by_place) - F.col("at")) <= LEAST_WORDS - SEED_WORDS
    known = found.select("doc_id", "start_word", "end_word")
    repeated = (seeds.join(first, "seed").where("doc_id <> source.doc_id").select("seed", "doc_id", "at")
                .withColumn("near", F.coalesce(near(F.lag), F.lit(False)) | F.coalesce(near(F.lead), F.lit(False))).where("near"))
    inside = (repeated["doc_id"] == known["doc_id"]) & (repeated["at"] >= known["start_word"]) & (
        repeated["at"] + SEED_WORDS <= known["end_word"])
    places = (seeds.join(stored(repeated.join(known, inside, "left_anti").select("seed").distinct()), "seed")
              .groupBy("doc_id").agg(F.collect_set("at").alias("places")))
    held = stored(docs.join(places, "doc_id").select("doc_id", "places", "text")
                  .mapInArrow(_stretches, "doc_id long, at int, stretch long"))
    holders = stored(held.groupBy("stretch").agg(F.min(F.struct("doc_id", "at")).alias("source"), F.max("doc_id").alias("last"))
                     .where("source.doc_id < last"))
    matches = (held.join(holders, "stretch").where("doc_id <> source.doc_id")
               .select("doc_id", F.col("source.doc_id").alias("source_id"), "at", (F.col("at") - F.col("source.at")).alias("shift")))
    in_line = Window.partitionBy("doc_id", "source_id", "shift").orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(in_line) > LEAST_WORDS, F.lit(True))
    ends = F.array(F.min("at"), F.max("at") + (LEAST_WORDS - SEED_WORDS))
    chains = (matches.withColumn("opens", opens).withColumn("run", F.count_if("opens").over(in_line)).groupBy("doc_id", "source_id", "shift", "run").agg(ends.alias("at"))
              .select("doc_id", "source_id", "at", F.transform("at", lambda x: x - F.col("shift")).alias("source_at")))
    more = _located(docs, chains).distinct()
    covered = (more["doc_id"] == known["doc_id"]) & (more["start_word"] >= known["start_word"]) & (more["end_word"] <= known["end_word"])
    return more.join(known, covered, "left_anti")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The passages of at least LEAST_WORDS words that documents (doc_id, text) repeat from another one.

    A row has doc_id, start_word and end_word (exclusive), the document
    source_id and its own bounds source_start and source_end, and the share of
    words that agree. The source is the document with the smallest doc_id that
    has the same seeds, or else the same LEAST_WORDS words; it gets no row for
    the passage itself, and every other document is linked with it alone, so
    the rows grow with the repeats and not with their pairs. Edits may be
    anywhere, but two texts share a seed for sure only where SEED_WORDS +
    SPACING - 1 words in a row are equal: a passage with every sixth word
    changed is not found, nor is an edited one whose parts earlier documents
    hold. Case is ignored in A-Z. Null and short texts and rows
    without a doc_id have no passages; rows that repeat a doc_id are one
    document. An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    seeds = stored(docs.mapInArrow(_seeds, "doc_id long, at int, seed long"))
    # written first, so that the join is free to split the seeds that very many documents share
    first = stored(seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("source"), F.max("doc_id").alias("last"))
                   .where("source.doc_id < last"))
    matches = (seeds.join(first, "seed").where("doc_id <> source.doc_id").groupBy("doc_id")
               .agg(F.collect_list(F.struct(F.col("source.doc_id").alias("source_id"), "at", F.col("source.at").alias("source_at")))
                    .alias("matches")))
    reach = lambda c: F.element_at(c, -1) - F.element_at(c, 1) + 2 * MARGIN >= LEAST_WORDS
    chains = (matches.mapInArrow(_chain, "doc_id long, source_id long, at array<int>, source_at array<int>")
              .where(reach("at")))

    found = stored(_located(docs, chains))
    return found.union(_shadowed(docs, seeds, first, found))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """The passages that documents repeat from one another."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
