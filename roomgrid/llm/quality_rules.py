"""Quality rules whose thresholds adapt to each language and source.

A few counts of every whole text become rates per word. Mergeable quantile
sketches of each rate, one per language and source, give the range that is
usual there; a document far outside of it in any rate is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roomgrid.llm.storage import beside, free_name, stored
from roomgrid.llm.text import SHINGLE_WORDS, slices, windows, words_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals")
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Sketch size; the rank error is below 0.1 %.
SKETCH_SIZE = 4096
#: With so many texts, a group's own quantiles weigh as much as those of its language, and a language's as the whole table's.
EVEN_GROUP = 200
#: How many interquartile ranges beyond the quartiles are still usual.
REACH = 3.0
#: The least distance of a rate from its median that can count as unusual.
LEAST_DISTANCE = {"word_length": 3.0, "symbols": 0.25, "marks": 0.75, "capitals": 0.25, "dup_lines": 0.25}

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
_IS_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_IS_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
_STARTS_CHAR = np.array([b & 0xC0 != 0x80 and b not in b" \t\n\v\f\r" for b in range(256)])


def _dup_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _repeat_words(found: np.ndarray) -> int:
    """Words inside windows that occur at least twice."""
    ordered = np.sort(found)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = np.flatnonzero(np.isin(found, twice))
    change = np.zeros(len(found) + SHINGLE_WORDS, np.int64)
    change[again] += 1
    change[again + SHINGLE_WORDS] -= 1
    return int((np.cumsum(change) > 0).sum())


def _counter(kept: list[str], name: str) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                found, bounds = windows(words, short=False)

                def per_text(table: np.ndarray) -> np.ndarray:
                    sums = np.concatenate([[0], np.cumsum(table[words.data])])
                    return np.diff(sums[words.offsets])

                values = [np.diff(words.first), per_text(_STARTS_CHAR), per_text(_IS_SYMBOL),
                          [_dup_lines(t or "") for t in part.column("text").to_pylist()],
                          [_repeat_words(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])],
                          per_text(_IS_MARK), per_text(_IS_CAPITAL)]
                made = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], names=list(COUNTS))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], made], names=[*kept, name])
    return count


def counted(docs: DataFrame, kept: list[str], name: str) -> DataFrame:
    """The ``kept`` columns of ``docs`` and a struct ``name`` of the counts of each whole text."""
    schema = docs.select(*kept).schema.add(name, StructType([StructField(c, LongType()) for c in COUNTS]))
    return docs.mapInArrow(_counter(kept, name), schema)


def _base_failed(of: str) -> Column:
    return (F.col(f"{of}.n_words") < LEAST_WORDS) | (
        100 * F.col(f"{of}.n_repeat_words") > MOST_REPEATED_PERCENT * F.col(f"{of}.n_words"))


def _rates(of: str) -> dict[str, Column]:
    """The rates that are judged, from the struct column ``of`` of counts; null for a text without words."""
    count = {c: F.col(f"{of}.{c}") for c in COUNTS}
    return {"word_length": F.try_divide(count["word_chars"], count["n_words"]),
            "symbols": F.try_divide(count["n_symbols"], count["n_words"]),
            "marks": F.try_divide(count["n_marks"], count["n_words"]),
            "capitals": F.try_divide(count["n_capitals"], count["word_chars"]),
            "dup_lines": F.try_divide(count["n_dup_lines"] * SHINGLE_WORDS, count["n_words"])}


def _blended(rate: str, rank: float) -> Column:
    """The quantile of a group, its language and the whole table, each weighed by its size, so that no count flips a verdict."""
    quantile = lambda sketch: F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(rank))
    value = quantile(f"whole.{rate}")
    for sketch, n in ((f"by_lang.{rate}", F.col("by_lang.n")), (rate, F.col("n"))):
        value += (quantile(sketch) - value) * n / (n + EVEN_GROUP)
    return value


def usual_ranges(counts: DataFrame, of: str) -> DataFrame:
    """The range ``usual.<rate>.low`` to ``high`` of each rate for each ``usual.lang`` and ``usual.source``.

    ``counts`` has lang, source and the struct ``of`` of counts. Texts that
    fail the fixed rules are left out of the statistics.
    """
    names = list(LEAST_DISTANCE)
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in names]]
    own = stored(counts.where(~_base_failed(of)).select("lang", "source", *[x.alias(r) for r, x in _rates(of).items()])
                 .groupBy("lang", "source")
                 .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r, F.lit(SKETCH_SIZE)).alias(r) for r in names]))
    by_lang = own.groupBy("lang").agg(*merged).select(F.col("lang").alias("of_lang"), F.struct("n", *names).alias("by_lang"))
    whole = own.agg(*merged).select(F.struct("n", *names).alias("whole"))
    found = own.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(F.broadcast(whole))
    ranges = []
    for rate, least in LEAST_DISTANCE.items():
        low, mid, high = (_blended(rate, q) for q in (0.25, 0.5, 0.75))
        ranges.append(F.struct(F.least(low - REACH * (high - low), mid - least).alias("low"),
                               F.greatest(high + REACH * (high - low), mid + least).alias("high")).alias(rate))
    return stored(found.select(F.struct("lang", "source", *ranges).alias("usual")))


def judged(counts: DataFrame, ranges: DataFrame, of: str, verdict: str) -> DataFrame:
    """``counts`` with the boolean column ``verdict``: true for texts that pass the fixed rules and the usual ranges."""
    ranges = ranges.withColumnRenamed("usual", usual := free_name(counts, "usual"))
    fits = ~_base_failed(of)
    for name, rate in _rates(of).items():
        fits &= F.coalesce(rate.between(F.col(f"{usual}.{name}.low"), F.col(f"{usual}.{name}.high")), F.lit(True))
    same = counts["lang"].eqNullSafe(ranges[usual]["lang"]) & counts["source"].eqNullSafe(ranges[usual]["source"])
    return beside(counts, ranges, same, "left").withColumn(verdict, fits).drop(usual)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """doc_id, the counts, base_failed and kept for every row of ``docs`` (doc_id, text, lang, source).

    Words are runs of anything but ASCII white space. A null text has none and
    fails, as does any with fewer than LEAST_WORDS words or with more than
    MOST_REPEATED_PERCENT of them in repeated five-word windows. Null languages
    and sources are groups of their own. Repeated rows count each time. An
    empty table gives an empty result; other columns are ignored.
    """
    counts = stored(counted(docs, ["doc_id", "lang", "source"], "counts"))
    return judged(counts, usual_ranges(counts, "counts"), "counts", "kept").select(
        "doc_id", "counts.*", _base_failed("counts").alias("base_failed"), "kept")


def well_written(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are.

    Texts are counted twice, once for the ranges and once for the verdict, so
    that no text has to travel between executors.
    """
    of, verdict = free_name(docs, "counts"), free_name(docs, "verdict")
    ranges = usual_ranges(counted(docs, ["lang", "source"], of), of)
    return judged(counted(docs, docs.columns, of), ranges, of, verdict).where(verdict).select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its counts and the verdict of the rules."""
    return quality_verdicts(spark.read.parquet(f"{root}/documents.parquet"))
