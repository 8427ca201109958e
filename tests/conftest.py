"""Shared fixtures: one local Spark session, test-data folders, and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
import tempfile

import duckdb
import pytest

from paddock.workspace import local_session

LANDED = ("meetings", "sessions", "drivers", "laps", "race_control", "weather", "api_responses", "orders", "lineitem")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="paddock-tests-")
    session = local_session("paddock-tests", 4, {"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def canonical_json(rows: list[tuple], index: int) -> list[tuple]:
    """Rows with JSON text at ``index`` rewritten with sorted keys, so field order does not matter."""
    out = []
    for r in rows:
        r = list(r)
        if r[index] is not None:
            r[index] = json.dumps(json.loads(r[index]), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        out.append(tuple(r))
    return sorted(out, key=repr)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return normalized([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())
