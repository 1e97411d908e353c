"""Entity name resolution: map inconsistent device labels to requested rooms.

All matching runs on *distinct* labels and is expressed as equi-joins, so
no label is ever compared with every room:

* containment: every substring of a label is generated and equi-joined to
  room names; the longest contained name (then the smallest) wins;
* rank pairing: the i-th sorted label pairs with the i-th sorted room, with
  a distributed rank (no single-partition window);
* fuzzy matching: candidates come from a join on sequences of characters,
  which provably keeps every pair able to reach the cutoff, and the exact
  similarity is computed on those pairs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomgrid.functions.similarity import ratio_udf

FUZZY_CUTOFF = 0.6
#: Characters in order that fuzzy candidates are joined on; longer sequences are rarer, but a text has more of them.
SEQUENCE = 4


def _substrings(text_col: str) -> F.Column:
    """All non-empty substrings of a string column, as an array."""
    return F.expr(
        f"CASE WHEN length({text_col}) > 0 THEN flatten(transform(sequence(1, length({text_col})), "
        f"i -> transform(sequence(i, length({text_col})), j -> substring({text_col}, i, j - i + 1)))) "
        f"ELSE array() END")


def match_contains(labels: DataFrame, rooms: DataFrame, label: str = "label",
                   room: str = "room", ignore_case: bool = True) -> DataFrame:
    """One row per distinct label containing some room name: ``(label, room)``.

    The room is the longest contained name, then the smallest. Labels that
    contain no room are not returned.
    """
    norm = (lambda c: F.lower(c)) if ignore_case else (lambda c: c)
    distinct = labels.select(F.col(label).alias("label")).where(F.col("label").isNotNull()).distinct()
    pieces = (distinct.withColumn("_l", norm(F.col("label")))
              .select("label", F.explode(_substrings("_l")).alias("_piece"))
              .distinct())
    names = rooms.select(F.col(room).alias("room")).where(F.col("room").isNotNull()).distinct()
    names = names.withColumn("_piece", norm(F.col("room")))
    hits = pieces.join(names, "_piece")
    return (hits.groupBy("label")
            .agg(F.min_by("room", F.struct(-F.length("room"), F.col("room"))).alias("room")))


def label_filter(bridge: DataFrame, rooms: DataFrame, label: str = "label") -> DataFrame:
    """Bridge rows whose label contains any room name, case ignored; rows repeat as given."""
    hit = match_contains(bridge.select(label), rooms, label).select(F.col("label").alias("_hit"))
    return bridge.join(hit, bridge[label] == hit["_hit"], "left_semi")


def exact_label_filter(bridge: DataFrame, rooms: DataFrame, label: str = "label",
                       prefix: str = "d_") -> DataFrame:
    """Bridge rows whose label is exactly ``prefix`` + a room name (case-sensitive)."""
    wanted = rooms.select(F.concat(F.lit(prefix), F.col("room")).alias("_wanted")).distinct()
    return bridge.join(wanted, bridge[label] == wanted["_wanted"], "left_semi")


def global_rank(df: DataFrame, order: list[str], out: str = "rank") -> DataFrame:
    """Consecutive 1-based rank by ``order`` without pulling rows into one partition.

    Rows are range-partitioned and sorted, each partition's size is counted,
    and the running offset of every partition (a table with one row per
    partition) is joined back to a per-partition row number.
    """
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn("_n", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(out, F.col("_offset") + F.col("_n"))
            .drop("_pid", "_n", "_offset"))


def match_rank(labels: DataFrame, rooms: DataFrame, label: str = "label",
               room: str = "room") -> DataFrame:
    """Pair the i-th distinct filtered label with the i-th room in binary string order."""
    hit = match_contains(labels.select(label), rooms.select(room)).select("label")
    ranked_labels = global_rank(hit, ["label"], "_r")
    ranked_rooms = global_rank(rooms.select(F.col(room).alias("room")).distinct(), ["room"], "_r")
    return ranked_labels.join(ranked_rooms, "_r").select("label", "room")


def room_bridge(bridge: DataFrame, rooms: DataFrame, key: str) -> DataFrame:
    """Distinct ``(room, key)`` pairs: labels mapped to the room name they contain."""
    labels = match_contains(bridge.select("label"), rooms)
    return (bridge.where(F.col(key).isNotNull()).join(labels, "label")
            .select("room", key).distinct())


# ---------------------------------------------------------------- fuzzy matching

def _chars(text: str) -> F.Column:
    """The characters of a string column, in order."""
    return F.expr(f"CASE WHEN length({text}) > 0 THEN transform(sequence(1, length({text})), "
                  f"i -> substring({text}, i, 1)) ELSE array() END")


def _sequences(text: str) -> F.Column:
    """All distinct runs of up to SEQUENCE characters that a string holds in order, with any others in between."""
    return F.aggregate(_chars(text), F.array(F.lit("")), lambda found, c: F.array_distinct(F.concat(
        found, F.transform(F.filter(found, lambda x: F.length(x) < SEQUENCE), lambda x: F.concat(x, c)))))


def match_fuzzy(labels: DataFrame, rooms: DataFrame, label: str = "label", room: str = "room",
                cutoff: float = FUZZY_CUTOFF, score_rest: bool = True) -> DataFrame:
    """Best room per distinct label: ``(label, room, score, matched)``.

    ``score`` is the best similarity over all rooms; ``room`` is the best
    scoring name (greatest name on ties) when ``score >= cutoff``, else the
    label itself. A pair that reaches the cutoff has ``cutoff / 2`` of all its
    characters in common, in the same order, so it meets by a sequence of as
    many of them, up to SEQUENCE. Labels that match no room are scored against
    every room that shares a character with them, unless ``score_rest`` is
    false; they are left out then.
    """
    labs = labels.select(F.col(label).alias("label")).where(F.col("label").isNotNull()).distinct()
    names = rooms.select(F.col(room).alias("room")).where(F.col("room").isNotNull()).distinct()
    sizes = names.select(F.length("room").alias("size")).distinct()  # a row for each length that names have
    needed = F.ceil(F.round((F.length("label") + F.col("size")) * (cutoff / 2), 9))
    held = (labs.join(F.broadcast(sizes), F.least(F.length("label"), F.col("size")) >= needed)
            .select("label", "size", F.explode(F.filter(_sequences("label"), lambda x: F.length(x) == F.least(needed, F.lit(SEQUENCE))))
                    .alias("held")))
    cand = held.join(names.select("room", F.length("room").alias("size"), F.explode(_sequences("room")).alias("held")),
                     ["held", "size"]).select("label", "room").distinct()
    scored = cand.withColumn("score", ratio_udf(F.col("room"), F.col("label")))
    best = (scored.where(F.col("score") >= cutoff).groupBy("label")
            .agg(F.max(F.struct("score", "room")).alias("_b"))
            .select("label", F.col("_b.room").alias("room"), F.col("_b.score").alias("score"), F.lit(True).alias("matched")))
    if not score_rest:
        return best
    rest = labs.join(best, "label", "left_anti")
    rest_chars = rest.select("label", F.explode(F.array_distinct(_chars("label"))).alias("_ch"))
    room_chars = names.select("room", F.explode(F.array_distinct(_chars("room"))).alias("_ch"))
    near = (rest_chars.join(room_chars, "_ch").select("label", "room").distinct()
            .withColumn("score", ratio_udf(F.col("room"), F.col("label")))
            .groupBy("label").agg(F.max("score").alias("score")))
    unmatched = (rest.join(near, "label", "left")
                 .select("label", F.col("label").alias("room"),
                         F.coalesce("score", F.lit(0.0)).alias("score")))
    return best.unionByName(unmatched.withColumn("matched", F.lit(False)))
