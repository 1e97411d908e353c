import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from roomgrid.session import build_session

DATA = os.environ["TEST_DATA_DIR"]
TABLES = ("klimaat", "radiatoren", "ventilatie", "personentellers", "ramen", "weather_wsc11", "lokalen",
          "lokalen_klimaat", "lokalen_radiatoren", "lokalen_ventilatie", "lokalen_personentellers", "forecasts",
          "campagne", "campagne_weather_wsc11")


def data_root(name: str) -> str:
    return os.path.join(DATA, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "roomgrid-tests", shuffle_partitions=8,
                            checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")),
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck(tmp_path_factory):
    scratch = str(tmp_path_factory.mktemp("duck"))
    conns = {}

    def connect(root: str):
        if root not in conns:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            con.execute("SET memory_limit='4GB'")
            con.execute(f"SET temp_directory='{scratch}'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
            conns[root] = con
        return conns[root]
    return connect


def normalise(value, digits=6):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records, digits=6):
    return sorted((tuple(normalise(v, digits) for v in r) for r in records), key=repr)


def _rounded(con, relation, digits):
    cols = con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()
    out = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        if typ in ("DOUBLE", "FLOAT", "REAL"):
            out.append(f"CASE WHEN isnan({q}) THEN NULL ELSE round({q}, {digits}) END AS {q}")
        elif typ in ("DOUBLE[]", "FLOAT[]"):
            out.append(f"list_transform({q}, lambda x: round(x, {digits})) AS {q}")
        elif typ.startswith("TIMESTAMP WITH TIME ZONE"):
            out.append(f"timezone('UTC', {q}) AS {q}")
        else:
            out.append(q)
    return f"SELECT {', '.join(out)} FROM {relation}"


def assert_same(df, con, sql, digits=6, scratch=None):
    """Spark result equals the SQL result as a multiset (doubles rounded), compared inside DuckDB."""
    import tempfile
    folder = tempfile.mkdtemp(prefix="cmp-", dir=scratch or "/tmp")
    df.write.mode("overwrite").parquet(f"{folder}/out")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    assert df.columns == cols
    con.execute(f"CREATE OR REPLACE TEMP VIEW _got AS SELECT * FROM read_parquet('{folder}/out/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW _want AS {sql}")
    got, want = _rounded(con, "_got", digits), _rounded(con, "_want", digits)
    n_got = con.execute("SELECT count(*) FROM _got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM _want").fetchall()[0][0]
    assert n_got == n_want
    extra = con.execute(f"SELECT count(*) FROM (({got}) EXCEPT ALL ({want}))").fetchall()[0][0]
    missing = con.execute(f"SELECT count(*) FROM (({want}) EXCEPT ALL ({got}))").fetchall()[0][0]
    assert (extra, missing) == (0, 0), con.execute(f"({got}) EXCEPT ALL ({want}) LIMIT 3").fetchall()
