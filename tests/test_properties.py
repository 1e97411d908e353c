"""Properties over generated readings (made-up values): grids are unique and regular, fills keep
observed values, and results do not depend on row order or partitioning."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roomgrid.operators import resample
from roomgrid.operators.impute import fill_mean, impute_chained

START = datetime(2023, 10, 28, 22, 0)

reading = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 600),
                    st.one_of(st.none(), st.floats(-50, 50, allow_nan=False)),
                    st.one_of(st.none(), st.floats(0, 2000, allow_nan=False)))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(room, i, START + timedelta(minutes=m), x, y) for i, (room, m, x, y) in enumerate(rows)]
    return spark.createDataFrame(data, "room string, id long, ts timestamp_ntz, x double, y double")


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=40))
def test_grid_unique_regular_and_fill_keeps_observed(spark, rows):
    df = _frame(spark, rows)
    buckets = resample.bucket_means(df, ["room"], {"x": "mean", "y": "mean"})
    grid = resample.densify(buckets, ["room"])
    got = grid.collect()
    keys = [(r.room, r.ts) for r in got]
    assert len(keys) == len(set(keys))
    for room in {r.room for r in got}:
        ts = sorted(r.ts for r in got if r.room == room)
        assert all((b - a) == timedelta(minutes=10) for a, b in zip(ts, ts[1:]))
    observed = {(r.room, r.ts): r.x for r in got if r.x is not None}
    filled = {(r.room, r.ts): r.x for r in fill_mean(grid, ["room"], ["x"]).collect()}
    assert all(filled[k] == v for k, v in observed.items())


@SETTINGS
@given(st.lists(reading, min_size=2, max_size=40), st.integers(1, 7))
def test_independent_of_order_and_partitioning(spark, rows, parts):
    df = _frame(spark, rows)
    shuffled = _frame(spark, list(reversed(rows))).repartition(parts)

    def result(frame):
        grid = resample.densify(resample.bucket_means(frame, ["room"], {"x": "mean", "y": "mean"}), ["room"],
                                present=None)
        out = impute_chained(grid, ["room"], ["x", "y"], materialize=False)
        return sorted((r.room, r.ts, None if r.x is None else round(r.x, 9), None if r.y is None else round(r.y, 9))
                      for r in out.collect())
    assert result(df) == result(shuffled)
