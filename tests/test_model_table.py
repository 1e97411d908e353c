"""The training table of forecasting models against SQL, on rooms whose sources overlap."""

from conftest import data_root
from roomgrid.plans.features import CAMPUS_ROOMS, feature_table
from roomgrid.plans.model import MODEL_TABLE_SQL, model_table


def test_model_table_equals_sql(spark, duck, tmp_path):
    root = data_root("sf0.001")
    feature_table(spark, root, only=CAMPUS_ROOMS, campaign=True).write.parquet(f"{tmp_path}/features")
    con = duck(root)
    con.execute(f"CREATE OR REPLACE TEMP VIEW room_features AS SELECT * FROM '{tmp_path}/features/*.parquet'")
    table = model_table(spark, root)
    table.write.parquet(f"{tmp_path}/model")
    want = con.execute(f"SELECT * FROM ({MODEL_TABLE_SQL}) ORDER BY room, ts").fetchall()
    got = con.execute(f"SELECT * FROM '{tmp_path}/model/*.parquet' ORDER BY room, ts").fetchall()
    assert table.columns == [d[0] for d in con.execute(MODEL_TABLE_SQL).description]
    fixed = lambda v: [round(x, 6) for x in v] if isinstance(v, list) else round(v, 6) if isinstance(v, float) else v
    assert len(want) > 1000 and [tuple(map(fixed, r)) for r in got] == [tuple(map(fixed, r)) for r in want]
    assert {r[0] for r in got} == set(CAMPUS_ROOMS) and any(r[15] is not None for r in got)
