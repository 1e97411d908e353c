"""Allow or block web addresses by rules, and by boosted trees where no rule fits.

The trees judge lexical features of the address alone, so a page can be
refused before it is fetched. All steps are DataFrame expressions and Spark's
own gradient-boosted trees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.llm.storage import beside, stored

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/"))
#: At most about so many labelled addresses train the trees.
TRAINING_ROWS = 200_000
TREES = 12
DEPTH = 3
#: Labelled addresses that the overall share of blocked ones counts for in a suffix's own share.
PRIOR_ROWS = 20
#: A labelled address gets its suffix's statistics from the other folds, so that they never hold its own label.
FOLDS = 5
FEATURES = ("url_length", "host_length", "depth", "labels", "hyphens", "digit_ratio", "path_digits", "entropy",
            "parameters", "fragment", "secure", "suffix_share", "suffix_rows")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """``rule`` and ``verdict`` of the longest rule, written host/path, that fits the host or a parent domain; else null."""
    best = [F.lit(None).cast("struct<length:int,rule:string,verdict:string>")] * 2
    for verdict, rule in rules:
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        best.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                          F.lit(verdict).alias("verdict"))))
    return F.greatest(*best)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _entropy(text: Column) -> Column:
    """Bits per character of the text's own character distribution."""
    chars = F.split(text, "")
    share = lambda c: F.size(F.filter(chars, lambda x: x == c)) / F.greatest(F.size(chars), F.lit(1))
    return F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def _lexical(pages: DataFrame) -> DataFrame:
    """Add the features that the address alone gives, and its ``suffix``, the last two labels of the host."""
    url, host, path = F.coalesce(F.col("url"), F.lit("")), F.col("host"), F.col("path")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    return pages.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"),
        "depth": _count(path, "/[^/]"), "labels": _count(host, r"[^.]+"), "hyphens": _count(host, "-"),
        "digit_ratio": _count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)), "path_digits": _count(path, "[0-9]"),
        "entropy": _entropy(host), "parameters": _count(query, "[^&]+"), "fragment": _count(url, "#"),
        "secure": F.startswith(url, F.lit("https://")).cast("double"),
        "suffix": F.substring_index(host, ".", -2)})


def judged_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``labelled`` has url and blocked (0 or 1); it trains the trees, which judge
    the addresses that no rule fits. If it lacks one of the two labels, those
    are allowed. A null address, or one without ``://``, has an empty host and
    path. Repeated rows are judged each; an empty table gives an empty result;
    other columns are ignored.
    """
    url = F.col("url")
    rows = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules))
    known = stored(_lexical(labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(
        "url", F.col("blocked").cast("double").alias("label"), F.pmod(F.xxhash64("url"), F.lit(FOLDS)).cast("int").alias("fold"), host_of(url).alias("host"), path_of(url).alias("path"))))
    n, blocked = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    verdict = F.lit("allow")
    if 0 < blocked < n:
        by_fold = lambda value: F.array(*[F.sum(F.when(F.col("fold") == k, value).otherwise(0.0)) for k in range(FOLDS)])
        suffixes = stored(known.groupBy("suffix").agg(by_fold(F.col("label")).alias("of_blocked"), by_fold(F.lit(1.0)).alias("of_rows")))

        def full(df: DataFrame) -> DataFrame:
            others = lambda c: F.coalesce(F.aggregate(c, F.lit(0.0), lambda s, x: s + x) - F.coalesce(F.get(c, F.col("fold")), F.lit(0.0)), F.lit(0.0))
            share = (others(F.col("of_blocked")) + PRIOR_ROWS * blocked / n) / (F.col("suffix_rows") + PRIOR_ROWS)
            return (beside(df, suffixes, "suffix", "left").withColumn("suffix_rows", others(F.col("of_rows")))
                    .withColumn("suffix_share", share))

        vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        part = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < 1_000_000 * min(1.0, TRAINING_ROWS / n)
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(
            vector.transform(full(known.where(part))).select("features", "label"))
        rows = trees.transform(vector.transform(full(_lexical(rows).withColumn("fold", F.lit(-1)))))
        verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "fitting.rule", F.coalesce("fitting.verdict", verdict).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's address with its verdict.

    A page's address ends in the number of the document that it shows. Those
    whose document is labelled train the trees: blocked is what is toxic or of
    low quality.
    """
    pages, labels = spark.read.parquet(f"{root}/pages.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    number = F.expr("try_cast(regexp_extract(url, '://[^?#]*/([0-9]+)', 1) AS bigint)")
    labelled = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select(
        "url", F.greatest("toxic", 1 - F.col("quality")).alias("blocked"))
    return judged_urls(pages, labelled)
