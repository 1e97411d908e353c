"""Jobs that depend on the window-id similarity, against SQL fed with a brute-force mapping."""

import difflib
import os

import pandas as pd
import pytest

from conftest import data_root
from roomgrid.plans import audits, features

ROOTS = [r for r in ("sf0.001", "sf0.01", "odd") if os.path.isdir(data_root(r))]


def brute_map(con):
    names = [r[0] for r in con.execute("SELECT naam FROM lokalen").fetchall()]
    labels = [r[0] for r in con.execute("""SELECT DISTINCT lower(raam_id) FROM (SELECT raam_id FROM ramen UNION ALL SELECT raam_id FROM campagne)
        WHERE raam_id IS NOT NULL""").fetchall()]
    rows = []
    for label in labels:
        s, room = max((difflib.SequenceMatcher(None, n, label, autojunk=False).ratio(), n) for n in names)
        if s >= 0.6:
            rows.append((label, room))
    return pd.DataFrame(rows, columns=["label", "room"])


@pytest.fixture()
def mapped(duck):
    def connect(root):
        con = duck(root)
        con.register("window_map_df", brute_map(con))
        con.execute("CREATE OR REPLACE TEMP VIEW window_map AS SELECT * FROM window_map_df")
        return con
    return connect


def test_feature_table_of_chosen_rooms_is_gap_free_inside_the_shared_window(spark):
    path = data_root("sf0.001")
    table = features.feature_table(spark, path, only=features.CAMPUS_ROOMS, campaign=True).toPandas()
    shared = features.source_windows(spark, path).where("source = 'shared'").first()
    assert set(table["room"]) == set(features.CAMPUS_ROOMS) and set(table["split"]) == {"train", "valid1", "valid2"}
    assert not table.duplicated(["room", "ts"]).any()
    assert shared.start <= table["ts"].min() and table["ts"].max() <= shared.end
    always = [c for c in features.FEATURE_COLUMNS if not c.startswith("ventilatie")]
    assert table[always].notna().all().all()
    steps = table.sort_values("ts").groupby(["room", "split"])["ts"].diff().dropna()
    assert (steps == pd.Timedelta(minutes=10)).all()


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_clock_skew_median_within_rank_error(spark, duck, root):
    path = data_root(root)
    con = duck(path)
    skews = con.execute("""SELECT sensor_id, epoch(timezone('Europe/Brussels', tijdstip)) - msg_timestamp AS s
        FROM (SELECT DISTINCT id, sensor_id, tijdstip, msg_timestamp FROM klimaat)
        WHERE sensor_id IS NOT NULL AND msg_timestamp IS NOT NULL""").df()
    got = audits.clock_skew(spark, path).toPandas().set_index("sensor_id")
    for sensor, grp in skews.groupby("sensor_id"):
        values = sorted(grp["s"].astype(float))
        n = len(values)
        row = got.loc[sensor]
        assert row["n"] == n
        assert row["share_over_300"] == pytest.approx(sum(abs(v) > 300 for v in values) / n)
        lo = sum(v < row["median_skew"] for v in values)
        hi = sum(v <= row["median_skew"] for v in values)
        assert lo - 0.01 * n - 1 <= n / 2 <= hi + 0.01 * n + 1
