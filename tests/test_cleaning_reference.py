"""Cleaned series with chained-regression fills: the grid equals the SQL pipeline, and the filled
values equal a row-wise NumPy run per room."""

import numpy as np
import pytest

from conftest import data_root
from roomgrid.plans import cleaning
from roomgrid.plans.common import mapped_sql
from test_impute_chained import chained_rowwise

CLIMATE = ("temperatuur", "relatieve_vochtigheid", "co2")


def climate_grid_sql():
    avg = ", ".join(f"avg({m}) AS {m}" for m in CLIMATE)
    return f"""WITH {mapped_sql('klimaat', 'lokalen_klimaat', 'sensor_id', CLIMATE)},
    fu AS (SELECT room, ts, {avg} FROM mr GROUP BY room, ts),
    w AS (SELECT max(f) AS s, min(l) AS e FROM (SELECT room, min(ts) AS f, max(ts) AS l FROM mr GROUP BY room)),
    cr AS (SELECT fu.* FROM fu, w WHERE fu.ts >= w.s AND fu.ts <= w.e),
    an AS (SELECT room, min(ts) FILTER (WHERE minute(ts) % 10 = 0) AS a FROM cr GROUP BY room),
    tr AS (SELECT cr.* FROM cr JOIN an USING (room) WHERE cr.ts >= an.a),
    bk AS (SELECT room, time_bucket(INTERVAL '10 minutes', ts) AS ts, {avg} FROM tr GROUP BY 1, 2),
    ex AS (SELECT room, min(ts) AS f, max(ts) AS l FROM bk GROUP BY room),
    g AS (SELECT room, unnest(generate_series(f, l, INTERVAL '10 minutes')) AS ts FROM ex)
    SELECT g.room, g.ts, {', '.join('bk.' + m for m in CLIMATE)} FROM g LEFT JOIN bk USING (room, ts)
    ORDER BY g.room, g.ts"""


@pytest.mark.parametrize("root", ["sf0.001", "sf0.01"])
def test_clean_climate_matches_reference(spark, duck, root):
    path = data_root(root)
    grid = duck(path).execute(climate_grid_sql()).df()
    got = cleaning.clean_climate(spark, path).toPandas().sort_values(["room", "ts"]).reset_index(drop=True)
    assert len(got) == len(grid)
    cols = [f"klimaat_{m}" for m in CLIMATE]
    for room, part in grid.groupby("room"):
        data = part[list(CLIMATE)].to_numpy(dtype=float)
        mine = got[got.room == room][cols].to_numpy(dtype=float)
        usable = ~np.all(np.isnan(data), axis=0)
        want = np.full_like(data, np.nan)
        if usable.sum() > 1:
            want[:, usable] = chained_rowwise(data[:, usable].copy())
        elif usable.sum() == 1:
            col = data[:, usable]
            want[:, usable] = np.where(np.isnan(col), np.nanmean(col), col)
        np.testing.assert_allclose(mine, want, rtol=1e-6, atol=1e-6)
        assert (got[got.room == room]["imputed"].to_numpy() == np.isnan(data).any(axis=1)).all()
