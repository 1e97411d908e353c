"""Secrets in texts, with weak findings backed by the parts that belong to them.

Some patterns are secrets by themselves. Others - a long mixed token, a login
name, an endpoint - are common in harmless text. They are reported only where
the parts of a credential stand together: an interval join looks for the
complementary parts within SCOPE characters. All steps are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomgrid.llm.storage import free_name, stored

SCOPE = 200
MASK = "[secret]"
#: Kind, role in a credential, pattern, the group whose length counts, and that group's least length.
STRONG = (
    ("assign", "secret", r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", "name", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", "secret", r"[0-9a-f]{24,}", 0, 24),
)
WEAK = (
    ("key", "secret", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20),
    ("name", "name", r"""(?:(?i)user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""
                     r"""|(?<![A-Za-z0-9_.-])[A-Za-z0-9_.-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+""", 0, 3),
    ("endpoint", "place", r"""[a-z][a-z0-9+]{1,15}://[^\x20\x09-\x0D"'<>]+|(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9.])""", 0, 7),
)
KINDS = [kind for kind, *_ in STRONG + WEAK]
#: What must stand near a weak part of each role.
NEEDS = {"secret": ("name",), "name": ("secret",), "place": ("secret", "name")}


def _pieces(text: Column, number: int) -> Column:
    """The matches of one pattern, each as the text's length before it, its own length and whether it is long enough."""
    _, _, pattern, group, least = (STRONG + WEAK)[number]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = matches if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    made = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("whole"), counted.alias("part")),
        lambda m, i: F.struct(F.lit(number).alias("kind"), i.alias("nth"), F.length(m["gap"]).alias("gap"),
                              F.length(m["whole"]).alias("length"), (F.length(m["part"]) >= least).alias("holds")))
    return F.when(F.rlike(text, F.lit(pattern)), made)


def _spans(rows: DataFrame) -> DataFrame:
    """``row``, ``kind``, ``start`` and ``end`` of each match that holds. ``rows``: row, pieces."""
    earlier = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.select("row", F.explode("pieces").alias("p")).select("row", "p.*").where("length IS NOT NULL")
            .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(earlier).cast("int"))
            .where("holds").select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def _role(kind: Column) -> Column:
    return F.element_at(F.array(*[F.lit(role) for _, role, *_ in STRONG + WEAK]), kind + 1)


def linked(spans: DataFrame) -> DataFrame:
    """The spans to report: all strong ones, and weak ones with their complementary parts in scope.

    Parts meet by block of SCOPE characters: a weak part looks into its own
    block and both neighbours, and each block answers with its first and last
    part of each role. The work so grows with the parts, not with their pairs.
    A weak part that a strong one covers is left out.
    """
    strong = F.col("kind") < len(STRONG)
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    spans = spans.withColumn("covered", F.max(F.when(strong, F.col("end"))).over(before))
    spans = spans.where(strong | F.col("covered").isNull() | (F.col("covered") <= F.col("start"))).drop("covered")
    roles = sorted({r for needed in NEEDS.values() for r in needed})
    block = F.floor(F.col("start") / SCOPE)
    seen = spans.withColumn("role", _role(F.col("kind"))).groupBy("row", block.alias("block")).agg(
        *[f(F.when(F.col("role") == r, F.col("start"))).alias(f"{f.__name__}_{r}") for r in roles for f in (F.min, F.max)])
    near = (spans.where(~strong).withColumn("block", F.explode(F.sequence(block - 1, block + 1))).join(seen, ["row", "block"])
            .groupBy("row", "kind", "start", "end")
            .agg(*[F.max((F.col(f"max_{r}") >= F.col("start") - SCOPE) & (F.col(f"min_{r}") <= F.col("start") + SCOPE))
                   .alias(r) for r in roles]))
    complete = F.lit(False)
    for role, needed in NEEDS.items():
        has_all = F.lit(True)
        for r in needed:
            has_all &= F.coalesce(F.col(r), F.lit(False))
        complete |= (_role(F.col("kind")) == role) & has_all
    return spans.where(strong).select("row", "kind", "start", "end").union(
        near.where(complete).select("row", "kind", "start", "end"))


def _found(docs: DataFrame, kept: list[Column]) -> DataFrame:
    """``kept`` columns, a ``row`` number and the ``spans`` of each document, in order of start and kind.

    ``reached`` is the end of what earlier spans cover.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<kind:int,nth:int,gap:int,length:int,holds:boolean>>")
    pieces = F.flatten(F.array(*[F.coalesce(_pieces(text, k), none) for k in range(len(KINDS))]))
    rows = stored(docs.select(*kept, F.monotonically_increasing_id().alias("row"), pieces.alias("pieces")))
    spans = linked(stored(_spans(rows.where(F.size("pieces") > 0))))
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
    found = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "reached"))).alias("spans"))
    return rows.drop("pieces").join(found, "row", "left")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def secrets(docs: DataFrame) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256 and spans for every row of ``docs`` (doc_id, text).

    ``spans`` lists every finding as kind:start:end in code points, end
    exclusive, by start and then kind; ``base_sha256`` is the hash of such a
    list of the strong kinds alone. Null and empty texts have no findings.
    Repeated rows are scanned each. An empty table gives an empty result; other
    columns are ignored.
    """
    spans = F.coalesce(F.col("spans"), F.array().cast("array<struct<start:int,kind:int,end:int,reached:int>>"))
    of = lambda k: F.size(F.filter(spans, lambda s: s["kind"] == k)).cast("long")
    return _found(docs, ["doc_id"]).select(
        "doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"),
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"] < len(STRONG))).cast("binary"), 256).alias("base_sha256"),
        _listed(spans).alias("spans"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with MASK in place of every finding; a column ``n_chars`` follows the new length.

    All rows stay, and so do their other columns.
    """
    found = _found(docs, ["doc_id", F.xxhash64("text").alias("text_hash")]).where("spans IS NOT NULL")
    found = found.select(F.struct("doc_id", "text_hash").alias("of"), "spans").dropDuplicates(["of"])
    span, doc = free_name(docs, "found"), docs["doc_id"]
    found = stored(found.select(F.struct("of", "spans").alias(span)))
    rows = docs.join(found, doc.eqNullSafe(F.col(f"{span}.of.doc_id")) & (
        F.xxhash64(docs["text"]) == F.col(f"{span}.of.text_hash")), "left")
    spans = F.col(f"{span}.spans")
    parts = F.transform(spans, lambda s: F.when(
        s["start"] >= s["reached"],
        F.concat(F.substring(docs["text"], s["reached"] + 1, s["start"] - s["reached"]), F.lit(MASK))).otherwise(F.lit("")))
    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    masked = F.concat(F.concat_ws("", parts), F.substring(docs["text"], last + 1, F.length(docs["text"])))
    new = F.when(F.col(span).isNotNull(), masked).otherwise(docs["text"])
    changed = {"text": new}
    if "n_chars" in docs.columns:
        length = F.length(new).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col(span).isNotNull(), length).otherwise(docs["n_chars"])
    return rows.select(*[changed[c].alias(c) if c in changed else c for c in docs.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the secrets in its text."""
    return secrets(spark.read.parquet(f"{root}/documents.parquet"))
