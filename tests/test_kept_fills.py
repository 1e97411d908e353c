"""Fills that are fitted on some rows and applied to others."""

import numpy as np
import pytest
from conftest import data_root
from test_impute_chained import make_panel

from roomgrid.operators.impute import apply_fills, fill_mode, fit_fills, impute_chained
from roomgrid.plans import cleaning, features

COLS = ["x", "y", "z"]


def table(spark, panels):
    rows = [(room, i, *[None if np.isnan(v) else float(v) for v in row]) for room, data in panels.items() for i, row in enumerate(data)]
    return spark.createDataFrame(rows, "room string, i long, x double, y double, z double")


def values(df):
    return np.array([[np.nan if r[c] is None else r[c] for c in COLS] for r in df.orderBy("room", "i").collect()])


@pytest.mark.parametrize("keys", [["room"], []])
def test_applied_to_the_fitted_rows_they_equal_the_direct_fill(spark, keys):
    df = table(spark, {"a": make_panel(3, 200, 3, "a"), "b": make_panel(4, 90, 3, "b")})
    for how, direct in (("chained", impute_chained), ("mode", fill_mode)):
        got = apply_fills(df, fit_fills(df, keys, COLS, how), keys, COLS, how)
        np.testing.assert_allclose(values(got), values(direct(df, keys, COLS)), rtol=1e-9)
        assert got.where("imputed").count() == df.where("x is null or y is null or z is null").count()


def test_gaps_that_the_fitted_rows_lack_are_predicted(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=300)
    known = np.stack([x, 2 * x + 1, 4 - x], axis=1)
    fits = fit_fills(table(spark, {"a": known}), ["room"], COLS, "chained")
    other = np.array([[3.0, np.nan, 1.0], [np.nan, 5.0, np.nan], [np.nan] * 3])
    got = values(apply_fills(table(spark, {"a": other, "b": other}), fits, ["room"], COLS, "chained"))
    assert got[0] == pytest.approx([3, 7, 1], abs=0.01)
    assert got[1][1] == 5 and not np.isnan(got[:3]).any()
    np.testing.assert_array_equal(got[3:], other)  # nothing is known of room b


def test_feature_table_equals_sources_filled_before_the_join(spark):
    root, rooms = data_root("sf0.001"), features.CAMPUS_ROOMS
    got = features.feature_table(spark, root, only=rooms, campaign=True).toPandas().set_index(["room", "ts"]).sort_index()
    assert len(got) > 1000
    for source in features.ROOM_SOURCES:
        want = cleaning.clean_source(spark, root, source, only=rooms, campaign=True).toPandas().set_index(["room", "ts"])
        cols = [c for c in features.FEATURE_COLUMNS if c.startswith(source)]
        has = got.loc[got.index.get_level_values("room").isin(want.index.get_level_values("room").unique())]
        np.testing.assert_allclose(has[cols].astype(float), want.loc[has.index, cols].astype(float), rtol=1e-6)
    weather = cleaning.clean_weather_series(spark, root, campaign=True).toPandas().set_index("ts")
    cols = [c for c in features.FEATURE_COLUMNS if c.startswith("weather")]
    np.testing.assert_allclose(got[cols].astype(float), weather.loc[got.index.get_level_values("ts"), cols].astype(float), rtol=1e-6)
