"""Room matching against brute force over every (label, room) pair, in plain Python."""

import difflib
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from roomgrid.operators.entities import match_contains, match_fuzzy
from roomgrid.sources.tables import read_table, rooms

ROOTS = [r for r in ("sf0.01", "odd") if os.path.isdir(data_root(r))]


def brute_fuzzy(label, names):
    best = max(((difflib.SequenceMatcher(None, n, label, autojunk=False).ratio(), n) for n in names),
               default=(0.0, label))
    return (best[1], best[0]) if best[0] >= 0.6 else (label, best[0])


@pytest.mark.parametrize("root", ROOTS)
def test_fuzzy_matches_brute_force(spark, root):
    path = data_root(root)
    names = [r.room for r in rooms(spark, path).collect()]
    ids = read_table(spark, path, "ramen").select(F.lower("raam_id").alias("label"))
    got = {r.label: (r.room, round(r.score, 9)) for r in match_fuzzy(ids, rooms(spark, path)).collect()}
    labels = {r.label for r in ids.distinct().collect() if r.label is not None}
    want = {}
    for label in labels:
        room, s = brute_fuzzy(label, names)
        want[label] = (room, round(s, 9))
    assert got == want


def test_fuzzy_handles_odd_labels(spark):
    # Made-up ids: empty, blank, very long and repeated-character labels.
    labels = spark.createDataFrame([("",), ("   ",), ("f106" * 40,), ("ffff1111",), ("F106",), (None,)], "label string")
    names = ["f106", "f107", "f1"]
    room_df = spark.createDataFrame([(n,) for n in names], "room string")
    got = {r.label: (r.room, round(r.score, 9)) for r in match_fuzzy(labels, room_df).collect()}
    want = {lab: tuple(round(v, 9) if isinstance(v, float) else v for v in brute_fuzzy(lab, names))
            for lab in ["", "   ", "f106" * 40, "ffff1111", "F106"]}
    assert got == want


def test_fuzzy_on_a_campus_of_many_rooms(spark):
    """Made-up rooms and ids: equal to brute force over all pairs, ties included, at a few candidates per id."""
    names = [f"{wing}{k:03d}" for wing in ("f", "g", "hb") for k in range(0, 1000, 3)]
    ids = [f"{p}{n}{e}" for n in names[::37] for p, e in (("d_", "_1"), ("raam_", "_2"), ("", ""), (" ", "x"), ("", "0"))] + ["f12", "1", "g"]
    labels, room_df = (spark.createDataFrame([(v,) for v in values], f"{c} string") for values, c in ((ids, "label"), (names, "room")))
    got = {r.label: (r.room, round(r.score, 9)) for r in match_fuzzy(labels, room_df, score_rest=False).collect()}
    want = {i: brute_fuzzy(i, names) for i in ids}
    assert got == {i: (n, round(s, 9)) for i, (n, s) in want.items() if s >= 0.6}


@pytest.mark.parametrize("table", ["lokalen_klimaat", "lokalen_radiatoren", "lokalen_ventilatie",
                                   "lokalen_personentellers"])
def test_containment_matches_brute_force(spark, table):
    path = data_root("odd")
    names = [r.room for r in rooms(spark, path).collect()]
    labels = [r.lokaal_naam for r in read_table(spark, path, table).select("lokaal_naam").distinct().collect()]
    want = {}
    for label in labels:
        if label is None:
            continue
        hits = sorted((n for n in names if n.lower() in label.lower()), key=lambda n: (-len(n), n))
        if hits:
            want[label] = hits[0]
    df = read_table(spark, path, table).select(F.col("lokaal_naam").alias("label"))
    got = {r.label: r.room for r in match_contains(df, rooms(spark, path)).collect()}
    assert got == want
