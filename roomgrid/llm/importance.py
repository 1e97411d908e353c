"""Draw documents that resemble a target text collection, by importance resampling.

Words are hashed into buckets, and each bucket's gain compares its share in the
target with that in the documents. A document's weight is the sum of its words'
gains, looked up in one array. Noise from its id turns the weight into a score,
so that taking the highest scores draws without replacement by weight. The
cutoff is found by weighted medians of medians: each partition names the median
of its remaining scores, and their median, weighted by what remains, rules out a
guaranteed share of all rows in every round.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomgrid.llm.storage import beside, free_name, stored
from roomgrid.llm.text import BETWEEN_TERMS, slices, words_of

BUCKETS = 10_000
#: Features are runs of 1 to so many words.
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Words up to so many bytes are hashed side by side, the rest of longer ones one by one.
SIDE_BY_SIDE = 48
#: So few remaining scores are put in order directly.
FEW = 1000


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> np.uint32(1))
    return table


_CRC = _crc_table()


def crc_after(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of texts that had ``crc`` before ``data[starts:ends]`` was added to each."""
    state, lengths = ~crc, ends - starts
    for k in range(min(int(lengths.max(initial=0)), SIDE_BY_SIDE)):
        more = np.flatnonzero(lengths > k)
        old = state[more]
        state[more] = _CRC[(old ^ data[starts[more] + k]) & np.uint32(255)] ^ (old >> np.uint32(8))
    crc = ~state
    for i in np.flatnonzero(lengths > SIDE_BY_SIDE):
        crc[i] = zlib.crc32(data[starts[i] + SIDE_BY_SIDE:ends[i]].tobytes(), int(crc[i]))
    return crc


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words, and the text and the bucket of every feature."""
    words = words_of(column, lower=True, between=BETWEEN_TERMS)
    sizes = np.diff(words.first)
    last = np.repeat(words.first[1:], sizes)
    at, crc, texts, buckets = np.arange(len(last)), np.zeros(len(last), np.uint32), [], []
    blank = np.frombuffer(b" ", np.uint8)
    for k in range(LONGEST_RUN):
        if k:
            inside = at + k < last[at]
            at, crc = at[inside], crc[inside]
            crc = crc_after(crc, blank, np.zeros(len(at), int), np.ones(len(at), int))
        crc = crc_after(crc, words.data, words.starts[at + k], words.ends[at + k])
        texts.append(np.searchsorted(words.first, at, side="right") - 1)
        buckets.append(crc % np.uint32(BUCKETS))
    return sizes, np.concatenate(texts), np.concatenate(buckets)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """text -> the number of features in each bucket, summed up by task"""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch):
            counts += np.bincount(features(part.column("text"))[2], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]  # at most one row per bucket
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: a thousand times the logarithm of how much commoner the target has it."""
    s, t = float(own.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(own.tolist(), target.tolist())], np.int64)


def _key(rows: pa.RecordBatch) -> np.ndarray:
    """score, doc_id as records that ascend from the highest score on, then by doc_id."""
    key = np.empty(rows.num_rows, [("rank", np.int64), ("doc_id", np.int64)])
    key["rank"], key["doc_id"] = -rows.column("score").to_numpy(), rows.column("doc_id").to_numpy()
    return key


def _medians(split: tuple[int, int] | None):
    """A task's keys before, at and beyond ``split`` (side -1, 0 and 1): how many there are, and their median."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [_key(batch) for batch in batches if batch.num_rows]
        if not keys:
            return
        keys = np.concatenate(keys)
        side = np.ones(len(keys), int)
        if split is not None:
            side = np.sign(keys["rank"] - split[0])
            side = np.where(side == 0, np.sign(keys["doc_id"] - split[1]), side)
        found = []
        for at in (-1, 0, 1):
            part = keys[side == at]
            if len(part):
                middle = part[np.lexsort((part["doc_id"], part["rank"]))[(len(part) - 1) // 2]]
                found.append({"side": at, "n": len(part), "rank": int(middle["rank"]), "doc_id": int(middle["doc_id"])})
        yield pa.RecordBatch.from_pylist(found)
    return find


def cutoff(scores: DataFrame, wanted: int) -> tuple[int, int] | None:
    """Score and doc_id of row number ``wanted`` of ``scores`` (score, doc_id), highest scores and smallest doc_ids first."""
    rows, split, held = scores.select("score", "doc_id"), None, None
    while wanted > 0:
        found = rows.mapInArrow(_medians(split), "side long, n long, rank long, doc_id long").collect()  # three rows a task at most
        before, same = (sum(r["n"] for r in found if r["side"] == at) for at in (-1, 0))
        side = -1 if wanted <= before else 0 if wanted <= before + same else 1
        if side == 0:
            return -split[0], split[1]
        if split is not None:
            score, doc_id = F.col("score"), F.col("doc_id")
            rows = rows.where((score > -split[0]) | ((score == -split[0]) & (doc_id < split[1])) if side < 0 else
                              (score < -split[0]) | ((score == -split[0]) & (doc_id > split[1])))
        wanted -= 0 if side < 0 else before + same
        medians = sorted((r["rank"], r["doc_id"], r["n"]) for r in found if r["side"] == side)
        left = sum(n for _, _, n in medians)
        if wanted > left:
            return None
        if left <= FEW:
            last = rows.orderBy(F.desc("score"), "doc_id").limit(wanted).collect()[-1]
            return last["score"], last["doc_id"]
        held = held or left
        if 4 * left < held:  # later rounds read only what remains
            rows, held = stored(rows), left
        passed = np.cumsum([n for _, _, n in medians])
        split = medians[int(np.searchsorted(2 * passed, left))][:2]
    return None


def importance(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank for every row of ``docs`` (doc_id, text), drawn to resemble ``target`` (text).

    Of the documents with at least LEAST_WORDS words, ``percent`` are drawn;
    ``rank`` numbers them from the highest score on, ties by doc_id, and is null
    for all others. Words are runs of letters, digits and characters beyond
    ASCII; A-Z match a-z. Texts of any length count as a whole. Null, empty and
    wordless texts have weight 0 and are never drawn, nor are rows without a
    doc_id, whose score is null. Rows that repeat a doc_id count and are drawn
    each. Empty tables give an empty result, or gains from the smoothing alone;
    other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes, texts, buckets = features(part.column("text"))
                weight = np.zeros(part.num_rows, np.int64)
                np.add.at(weight, texts, gains[buckets])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.bincount(texts, minlength=part.num_rows), pa.int64()),
                     pa.array(weight)], names=["doc_id", "n_words", "n_features", "weight"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / 4294967296)))
    rows = stored(docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
                  .withColumns({"score": F.col("weight") + noise, "row": F.monotonically_increasing_id()}))
    able = rows.where(f"n_words >= {LEAST_WORDS} AND doc_id IS NOT NULL").select("score", "doc_id", "row")
    wanted = able.count() * percent // 100
    least = cutoff(able, wanted)
    if least is None:
        return rows.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    # a global sort leaves its partitions in order, so a row's number follows from its place in its own one
    winners = stored(able.where((F.col("score") > least[0]) | ((F.col("score") == least[0]) & (F.col("doc_id") <= least[1])))
                     .orderBy(F.desc("score"), "doc_id").select("row", F.monotonically_increasing_id().alias("place"))
                     .select("row", F.shiftright("place", 33).alias("run"), F.col("place").bitwiseAND((1 << 33) - 1).alias("place")))
    runs = stored(winners.groupBy("run").agg(F.count("*").alias("n")).select(
        "run", (F.sum("n").over(Window.orderBy("run")) - F.col("n")).alias("before")))
    ranks = beside(winners, runs, "run").select("row", (F.col("before") + F.col("place") + 1).alias("rank")).where(f"rank <= {wanted}")
    return rows.join(ranks, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")


def resembling(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The documents that ``importance`` draws, with their columns as they are."""
    drawn = importance(docs, target, percent, seed).where("rank IS NOT NULL").select(
        F.col("doc_id").alias(name := free_name(docs, "drawn"))).distinct()
    return docs.join(drawn, docs["doc_id"] == drawn[name], "left_semi")


def benchmark_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight and score as training text for the benchmark, and its rank if it is drawn."""
    return importance(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark")))
