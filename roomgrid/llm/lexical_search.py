"""Ranked lexical search by Block-Max MaxScore.

Documents are indexed in shards of bounded size. A term's list in a shard is
cut into blocks that know their largest gain. A search reads the lists that can
still lift an unseen document into the best ones; of all others, it only
unpacks blocks whose largest gain can keep a known candidate among the best.
The best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomgrid.llm.storage import stored
from roomgrid.llm.text import BETWEEN_TERMS, signed, slices, words_of

BEST = 10
BLOCK = 128
#: A shard is closed once it holds so many terms, repeats included, or documents.
SHARD_TERMS = 2_000_000
SHARD_DOCS = 50_000
#: Items whose searches of a shard share its unpacked lists.
ITEMS_AT_ONCE = 256
#: How much a document's length weighs, in percent, and the weight of the length against a term's count.
LENGTH_PERCENT = 90
SATURATION = 8

_LIST = pa.schema([("shard", pa.int64()), ("docs", pa.int32()), ("term", pa.int64()), ("n", pa.int64()), ("gaps", pa.binary()),
                   ("gains", pa.binary()), ("firsts", pa.binary()), ("peaks", pa.binary()), ("doc_ids", pa.list_(pa.int64()))])
_LIST_SQL = ("shard long, docs int, term long, n long, gaps binary, gains binary, firsts binary, peaks binary, "
             "doc_ids array<long>")


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """text -> the number of texts with a term and of all their terms"""
    for batch in batches:
        for part in slices(batch):
            sizes = np.diff(words_of(part.column("text"), lower=True, between=BETWEEN_TERMS).first)
            yield pa.RecordBatch.from_pydict({"documents": [int((sizes > 0).sum())], "terms": [int(sizes.sum())]})


def _packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value for every ``counts`` numbers."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32) * np.int32(values.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _shard(name: int, held: list[tuple], documents: int, terms: int) -> Iterator[pa.RecordBatch]:
    """The lists of one shard's terms, and one row with its doc_ids in order."""
    ids, sizes, hashes = (np.concatenate(c) for c in zip(*held))
    ids, sizes = ids[sizes > 0], sizes[sizes > 0]
    if not len(ids):
        return
    in_order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[in_order] = np.arange(len(ids))
    doc = np.repeat(place, sizes)
    length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes[in_order] * documents // terms
    order = np.lexsort((doc, hashes))
    term, doc = signed(hashes)[order], doc[order]
    at = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])]))
    often = np.diff(np.append(at, len(term)))
    term, doc = term[at], doc[at]
    gain = (1_000_000_000 * often // (1000 * often + SATURATION * length[doc])).astype(np.uint32)

    begins = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))
    counts = np.diff(np.append(begins, len(term)))
    opens = (np.arange(len(term)) - np.repeat(begins, counts)) % BLOCK == 0
    gaps = np.diff(doc, prepend=0)
    gaps[opens] = 0
    firsts, peaks = doc[opens].astype(np.uint32), np.maximum.reduceat(gain, np.flatnonzero(opens))
    widest, blocks, least = np.maximum.reduceat(gaps, begins), -(-counts // BLOCK), 0
    for kind, most in ((np.uint8, 2**8), (np.uint16, 2**16), (np.uint32, 2**32)):  # lists by the bytes that their gaps need
        own = (widest >= least) & (widest < most)
        each, block, n, least = np.repeat(own, counts), np.repeat(own, blocks), int(own.sum()), most
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, name)), pa.array(np.full(n, len(ids), np.int32)), pa.array(term[begins[own]]),
                 pa.array(counts[own]), _packed(gaps[each].astype(kind), counts[own]), _packed(gain[each], counts[own]),
                 _packed(firsts[block], blocks[own]), _packed(peaks[block], blocks[own]), pa.nulls(n, pa.list_(pa.int64()))],
                schema=_LIST)
    yield pa.RecordBatch.from_pylist([{"shard": name, "docs": len(ids), "doc_ids": ids[in_order]}], schema=_LIST)


def search_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """The stored index of ``docs`` (doc_id, text) and the number of documents with at least one term."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    documents, terms = docs.select("text").mapInArrow(_totals, "documents long, terms long").agg(
        F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, held, rows, size = TaskContext.get().partitionId() << 32, [], 0, 0
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"), lower=True, between=BETWEEN_TERMS)
                held.append((part.column("doc_id").to_numpy(), np.diff(words.first), words.hashes()))
                rows, size = rows + part.num_rows, size + len(words.starts)
                if size >= SHARD_TERMS or rows >= SHARD_DOCS:
                    yield from _shard(name, held, documents, terms)
                    name, held, rows, size = name + 1, [], 0, 0
        if held:
            yield from _shard(name, held, documents, terms)

    return stored(docs.mapInArrow(index, _LIST_SQL)), documents


class Postings:
    """One term's list in a shard: documents, and what the term adds to the score of each."""

    def __init__(self, weight: int, gaps: bytes, gains: bytes, firsts: bytes, peaks: bytes):
        self.weight, self.unpacked = weight, None
        self.gains, self.firsts = np.frombuffer(gains, np.uint32), np.frombuffer(firsts, np.uint32)
        self.gaps = np.frombuffer(gaps, f"u{len(gaps) // len(self.gains)}")
        self.peaks = np.frombuffer(peaks, np.uint32).astype(np.int64) * weight
        self.most = int(self.peaks.max())

    def of_blocks(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        inside = at < len(self.gaps)
        docs = np.cumsum(self.gaps[np.minimum(at, len(self.gaps) - 1)].reshape(-1, BLOCK), axis=1, dtype=np.int64)
        docs += self.firsts[blocks][:, None]
        return docs.ravel()[inside], self.gains[at[inside]].astype(np.int64) * self.weight

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        if self.unpacked is None:
            self.unpacked = self.of_blocks(np.arange(len(self.firsts)))
        return self.unpacked


def best_documents(lists: list[Postings], docs: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``best`` of a shard's documents, ties to the smaller place; none with score 0."""
    lists = sorted(lists, key=lambda x: -x.most)
    left = np.append(np.cumsum([x.most for x in lists][::-1])[::-1], 0)  # the most that this list and all after it can add
    score, least, k = np.zeros(docs, np.int64), 1, 0

    def reached(scores: np.ndarray) -> int:
        return max(1, int(np.partition(scores, -best)[-best])) if len(scores) >= best else 1

    while k < len(lists) and left[k] >= least:  # essential: a document only in these and later lists could still be among the best
        found, gains = lists[k].whole()
        score[found] += gains
        least, k = reached(score), k + 1
    near = np.flatnonzero((score > 0) & (score + left[k] >= least))
    for at in range(k, len(lists)):
        more = lists[at]
        block = np.searchsorted(more.firsts, near, side="right") - 1
        peak = np.where(block >= 0, more.peaks[block], 0)
        open_ = score[near] + peak + left[at + 1] >= least
        near, block = near[open_], block[open_]
        wanted = np.unique(block[block >= 0])
        if len(wanted):
            found, gains = more.of_blocks(wanted)
            score[found] += gains
            least = max(least, reached(score[near]))
    near = near[score[near] >= least]
    near = near[np.lexsort((near, -score[near]))][:best]
    return near, score[near]


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """item_id, text -> item_id, term"""
    for batch in batches:
        for part in slices(batch):
            words = words_of(part.column("text"), lower=True, between=BETWEEN_TERMS)
            texts = np.repeat(np.arange(part.num_rows), np.diff(words.first))
            yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(texts)), pa.array(signed(words.hashes()))],
                                             names=["item_id", "term"])


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``best`` documents (doc_id, text) for each item (item_id, text).

    Terms are runs of letters, digits and all characters beyond ASCII; A-Z
    match a-z. Rare terms weigh more, repeats count ever less, and so do terms
    of long documents. Scores are whole numbers, and ties go to the smaller
    doc_id. Texts of any length are indexed and searched as a whole. Null and
    empty texts have no terms, so such items find nothing; rows without an id
    take no part. Rows that repeat a doc_id are ranked each, rows that repeat an
    item_id are one item with the terms of all. An empty table gives an empty
    result; other columns are ignored.
    """
    index, documents = search_index(docs)
    terms = stored(items.select("item_id", "text").where("item_id IS NOT NULL").mapInArrow(_terms, "item_id long, term long").distinct())
    blocks = max(1, -(-terms.select("item_id").distinct().count() // ITEMS_AT_ONCE))
    uses = index.select("term", "n").join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.ln((2 * F.lit(float(documents)) + 2) / (2 * F.col("df") + 1)))
    asked = stored(terms.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"), "term")
                   .agg(F.collect_list("item_id").alias("items")).join(uses, "term")
                   .select("block", "term", "items", weight.alias("weight")).where("weight > 0"))

    def search(table: pa.Table) -> pa.Table:
        of_item, found = {}, []
        parts = [table.column(c).to_pylist() for c in ("weight", "gaps", "gains", "firsts", "peaks")]
        for row, own in enumerate(zip(*parts)):
            postings = Postings(*own)
            for item in table.column("items")[row].as_py():
                of_item.setdefault(item, []).append(postings)
        for item, lists in of_item.items():
            places, scores = best_documents(lists, table.column("docs")[0].as_py(), best)
            found.append((np.full(len(places), item), places, scores))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table([np.full(len(columns[0]), table.column("shard")[0].as_py()), *columns],
                        names=["shard", "item_id", "place", "score"])

    found = (index.where("term IS NOT NULL").select("shard", "docs", "term", "gaps", "gains", "firsts", "peaks").join(asked, "term")
             .groupBy("shard", "block").applyInArrow(search, "shard long, item_id long, place long, score long"))
    names = index.where("term IS NULL").select("shard", "doc_ids")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.join(names, "shard").select("item_id", F.get("doc_ids", F.col("place").cast("int")).alias("doc_id"), "score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_documents(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark")))
