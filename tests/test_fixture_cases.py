"""Hand-worked cases on tiny frames built here (all values are made up for the tests)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomgrid.operators import coverage, resample
from roomgrid.operators.align import align_optional
from roomgrid.operators.entities import match_contains, match_fuzzy, match_rank
from roomgrid.operators.impute import fill_mean, fill_mode, impute_chained
from roomgrid.operators.split import label_periods
from roomgrid.sources.tables import measure

READING = "room string, id long, ts timestamp_ntz, v double"


def t(hhmm: str, day: str = "2024-01-10") -> datetime:
    return datetime.fromisoformat(f"{day} {hhmm}")


def test_mean_of_means(spark):
    df = spark.createDataFrame([("A", 1, t("10:00"), 20.0), ("A", 2, t("10:00"), 22.0), ("A", 3, t("10:01"), 24.0)],
                               READING)
    out = resample.bucket_means(df, ["room"], {"v": "mean"}).collect()
    assert [(r.ts, r.v) for r in out] == [(t("10:00"), 22.5)]


def test_nan_is_missing(spark):
    df = spark.createDataFrame([("A", 1, t("10:00"), 1.0), ("A", 2, t("10:01"), float("nan")),
                                ("A", 3, t("10:02"), None)], READING)
    df = df.withColumn("v", measure("v"))
    out = resample.bucket_means(df, ["room"], {"v": "mean"}).collect()
    assert [r.v for r in out] == [1.0]


def test_any_window_open(spark):
    df = spark.createDataFrame([("A", 1, t("10:00"), 0.0), ("A", 2, t("10:00"), 1.0), ("A", 3, t("10:01"), 0.0)],
                               READING)
    out = resample.bucket_means(df, ["room"], {"v": "max"}).collect()
    assert [r.v for r in out] == [1.0]


def test_copies_count_once(spark):
    df = spark.createDataFrame([("A", 1, t("10:00"), 10.0), ("A", 1, t("10:00"), 10.0), ("A", 2, t("10:00"), 40.0)],
                               READING)
    out = resample.bucket_means(df, ["room"], {"v": "mean"}).collect()
    assert [r.v for r in out] == [25.0]


def test_aligned_start(spark):
    df = spark.createDataFrame([("A", 1, t("09:57"), 1.0), ("A", 2, t("10:03"), 2.0),
                                ("A", 3, t("10:10:30"), 3.0), ("A", 4, t("10:14"), 5.0)], READING)
    trimmed = coverage.aligned_start(df, ["room"])
    out = resample.downsample(resample.with_bucket(trimmed), ["room"], {"v": "mean"}).collect()
    assert [(r.ts, r.v) for r in out] == [(t("10:10"), 4.0)]


def test_no_anchor(spark):
    df = spark.createDataFrame([("A", 1, t("10:03"), 1.0), ("A", 2, t("10:14"), 2.0)], READING)
    assert coverage.aligned_start(df, ["room"]).count() == 0


def test_common_window(spark):
    df = spark.createDataFrame([("A", 1, t("10:00"), 1.0), ("A", 2, t("11:00"), 1.0),
                                ("B", 3, t("10:20"), 1.0), ("B", 4, t("11:30"), 1.0)], READING)
    w = coverage.common_window(coverage.series_extent(df, ["room"])).collect()[0]
    assert (w.start, w.end) == (t("10:20"), t("11:00"))
    kept = sorted((r.room, r.ts) for r in coverage.crop(df, coverage.common_window(
        coverage.series_extent(df, ["room"]))).collect())
    assert kept == [("A", t("11:00")), ("B", t("10:20"))]


def test_disjoint_rooms(spark):
    df = spark.createDataFrame([("A", 1, t("10:00"), 1.0), ("A", 2, t("10:30"), 1.0),
                                ("B", 3, t("11:00"), 1.0), ("B", 4, t("11:30"), 1.0)], READING)
    window = coverage.common_window(coverage.series_extent(df, ["room"]))
    cropped = coverage.crop(df, window)
    grid = resample.densify(resample.downsample(resample.with_bucket(cropped), ["room"], {"v": "mean"}), ["room"])
    assert grid.count() == 0


def test_gap_and_mean_fill(spark):
    df = spark.createDataFrame([("A", 1, t("10:00"), 2.0), ("A", 2, t("10:01"), 4.0), ("A", 3, t("10:30"), 9.0)],
                               READING)
    grid = resample.densify(resample.bucket_means(df, ["room"], {"v": "mean"}), ["room"], present=None)
    out = fill_mean(grid, ["room"], ["v"]).orderBy("ts").collect()
    assert [r.v for r in out] == [3.0, 6.0, 6.0, 9.0]
    assert [r.imputed for r in out] == [False, True, True, False]


def test_mode_tie_takes_smaller(spark):
    df = spark.createDataFrame([("A", t("10:00"), 1.0), ("A", t("10:10"), None), ("A", t("10:20"), 0.0)],
                               "room string, ts timestamp_ntz, v double")
    out = fill_mode(df, ["room"], ["v"]).orderBy("ts").collect()
    assert [r.v for r in out] == [1.0, 0.0, 0.0]


def test_chained_whole_row_gap(spark):
    rows = [("A", t("10:00"), 1.0, 10.0), ("A", t("10:10"), None, None), ("A", t("10:20"), 2.0, 25.0),
            ("A", t("10:30"), 6.0, 40.0)]
    df = spark.createDataFrame(rows, "room string, ts timestamp_ntz, x double, y double")
    out = impute_chained(df, ["room"], ["x", "y"], materialize=False).orderBy("ts").collect()
    assert out[1].x == pytest.approx(3.0) and out[1].y == pytest.approx(25.0)
    assert [r.imputed for r in out] == [False, True, False, False]


def test_chained_partial_gap(spark):
    rows = [("A", datetime(2024, 1, 10, (x - 1) // 6, 10 * ((x - 1) % 6)), float(x),
             None if x == 3 else 2.0 * x + 1) for x in range(1, 21)]
    df = spark.createDataFrame(rows, "room string, ts timestamp_ntz, x double, y double")
    out = {r.x: r.y for r in impute_chained(df, ["room"], ["x", "y"], materialize=False).collect()}
    assert out[3.0] == pytest.approx(7.0, abs=1e-3)


def test_rank_and_containment_pairing(spark):
    labels = spark.createDataFrame([("d_f106",), ("d_f205",)], "label string")
    rooms = spark.createDataFrame([("f106",), ("f107",), ("f205",)], "room string")
    rank = {r.label: r.room for r in match_rank(labels, rooms).collect()}
    contain = {r.label: r.room for r in match_contains(labels, rooms).collect()}
    assert rank == {"d_f106": "f106", "d_f205": "f107"}
    assert contain == {"d_f106": "f106", "d_f205": "f205"}


def test_containment_prefers_longest_name(spark):
    labels = spark.createDataFrame([("D_F1067",), ("x",)], "label string")
    rooms = spark.createDataFrame([("f106",), ("f1067",), ("f10",)], "room string")
    assert {r.label: r.room for r in match_contains(labels, rooms).collect()} == {"D_F1067": "f1067"}


def test_fuzzy_match_scores(spark):
    labels = spark.createDataFrame([("f106",), ("d_f106_1",), ("d_f106_10",), ("d_f106_7",), ("raam_f207_1",)],
                                   "label string")
    rooms = spark.createDataFrame([("f106",), ("f107",), ("f205",), ("f207",)], "room string")
    out = {r.label: (r.room, round(r.score, 3)) for r in match_fuzzy(labels, rooms).collect()}
    assert out["f106"] == ("f106", 1.0)
    assert out["d_f106_1"] == ("f106", 0.667)
    assert out["d_f106_10"] == ("f106", 0.615)
    assert out["d_f106_7"] == ("f107", 0.667)
    assert out["raam_f207_1"] == ("raam_f207_1", 0.533)


def test_optional_source(spark):
    base = spark.createDataFrame([("A", t("10:00"), 1.0), ("A", t("10:10"), 2.0), ("B", t("10:00"), 3.0),
                                  ("B", t("10:10"), 4.0)], "room string, ts timestamp_ntz, c double")
    vent = spark.createDataFrame([("A", t("10:00"), 9.0)], "room string, ts timestamp_ntz, v double")
    out = sorted((r.room, r.ts, r.v) for r in align_optional(base, vent, ["room"]).collect())
    assert out == [("A", t("10:00"), 9.0), ("B", t("10:00"), None), ("B", t("10:10"), None)]


def test_period_edges(spark):
    df = spark.createDataFrame([(datetime(2023, 3, 31, 23, 50),), (datetime(2023, 4, 1),), (datetime(2024, 1, 15),),
                                (datetime(2024, 2, 1),)], "ts timestamp_ntz")
    out = sorted((r.ts, r.split) for r in label_periods(df).collect())
    assert out == [(datetime(2023, 3, 31, 23, 50), "train"), (datetime(2024, 2, 1), "valid2")]


def test_clock_change_day_has_144_slots(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Brussels")
    try:
        ext = spark.createDataFrame([("A", datetime(2023, 3, 26, 0, 0), datetime(2023, 3, 26, 23, 50))],
                                    "room string, first timestamp_ntz, last timestamp_ntz")
        assert resample.grid(ext, ["room"]).count() == 144
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
