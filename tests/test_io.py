"""CSV binding by name, and the partitioned export written, read back and rewritten."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from conftest import data_root
from roomgrid.plans import audits, cleaning, occupancy
from roomgrid.sources.exports import declared_schemas, import_export
from roomgrid.sources.tables import csv_schema, read_csv_by_name


def test_csv_binds_columns_by_name(spark, tmp_path):
    # Made-up export with columns in an unexpected order, flags spelled 1/t/false and a missing column.
    path = tmp_path / "weather.csv"
    path.write_text("rAirTemperature,timestamp,id,bPrecipitation,extra\n"
                    "12.5,2024-02-06 11:51:01,1,1,x\n"
                    "NaN,2024-02-06 11:52:01,2,t,y\n"
                    ",2024-02-06 11:53:01,3,false,z\n")
    df = read_csv_by_name(spark, str(path), csv_schema("weather_wsc11"))
    rows = {r.id: r for r in df.collect()}
    assert rows[1].rAirTemperature == 12.5 and rows[1].bPrecipitation is True
    assert rows[2].bPrecipitation is True and rows[3].bPrecipitation is False
    assert rows[3].rAirTemperature is None and rows[1].rWindSpeed is None
    assert str(rows[1].timestamp) == "2024-02-06 11:51:01"


def test_export_round_trip_and_rerun(spark, tmp_path):
    root = data_root("odd")
    target = str(tmp_path / "splits")
    first = occupancy.export_occupancy_splits(spark, root, target)
    expected = cleaning.clean_occupancy(spark, root)
    from roomgrid.operators.split import label_periods
    want = label_periods(expected).select(*first.columns)
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    files = sorted(os.listdir(target))
    again = occupancy.export_occupancy_splits(spark, root, target)
    assert sorted(os.listdir(target)) == files
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
    for split_dir in [d for d in files if d.startswith("split=")]:
        for room_dir in os.listdir(os.path.join(target, split_dir)):
            part = spark.read.parquet(os.path.join(target, split_dir, room_dir))
            ts = [r.ts for r in part.select("ts").collect()]
            assert ts == sorted(ts)
    assert first.where(F.col("split").isNull()).count() == 0


def test_csv_keeps_large_ids_exact(spark, tmp_path):
    path = tmp_path / "weather.csv"
    path.write_text("id,rAirTemperature\n9007199254740993,1\n12.0,2\n")
    rows = read_csv_by_name(spark, str(path), csv_schema("weather_wsc11")).collect()
    assert sorted(r.id for r in rows) == [12, 9007199254740993]


def test_quarantine_holds_whole_rows(spark, tmp_path):
    root, target = data_root("odd"), str(tmp_path / "quarantine")
    counts = audits.range_audit(spark, root, target)
    rows = spark.read.parquet(target)
    assert rows.columns == spark.read.parquet(f"{root}/klimaat.parquet").columns
    assert rows.where("sensor_id IS NOT NULL").count() == counts.agg(F.sum("out_of_range")).first()[0] > 0


def test_written_tables_keep_their_place_across_sessions(tmp_path):
    """Two sessions, one after the other, resolve the same folder; another input gets another one."""
    code = ("import sys; from roomgrid.session import build_session, output_dir;"
            "s = build_session('local[1]', extra={'spark.checkpoint.dir': sys.argv[1]});"
            "print('AT', output_dir(s, 'x', '/in/a'), output_dir(s, 'x', '/in/b'))")
    said = [subprocess.run([sys.executable, "-c", code, str(tmp_path)], capture_output=True, text=True,
                           env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}).stdout.split("AT ")[1].split() for _ in range(2)]
    assert said[0] == said[1] and said[0][0] != said[0][1]


def test_a_pipeline_runs_from_an_imported_export(spark, duck, tmp_path):
    root, names = data_root("odd"), ("personentellers", "lokalen_personentellers", "lokalen")
    for name in names:
        duck(root).execute(f"COPY {name} TO '{tmp_path}/{name}.csv' (HEADER)")
    schemas = {name: declared_schemas()[name] for name in names}
    profile = {(r.table_name, r.column_name): r for r in import_export(spark, str(tmp_path), f"{tmp_path}/landed", schemas).collect()}
    rows, first, last = duck(root).execute("SELECT count(*), min(id), max(id) FROM personentellers").fetchall()[0]
    found = profile["personentellers", "id"]
    assert (found.rows, found.filled, found.smallest, found.largest) == (rows, rows, first, last)
    got, want = (cleaning.impute_mean(spark, r) for r in (f"{tmp_path}/landed", root))
    near = lambda df: sorted(tuple(round(v, 3) if isinstance(v, float) else str(v) for v in r) for r in df.collect())
    assert near(got) == near(want) and got.count() > 0
