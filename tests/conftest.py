"""Shared fixtures: one local Spark session and a DuckDB connection over the same Parquet tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

TABLES = ["census_features", "census_labels", "code_books", "tuning_trials", "trial_folds", "scored_rows"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fairlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.fairlake.lake.root", f"{scratch}/lake")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return sorted(out, key=_key)


def assert_same_rows(df, con, sql, tol=1e-9):
    """The Spark result and the SQL result hold the same multiset of rows (floats within ``tol``)."""
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, f"{c}: {a} vs {b} in {g} / {w}"
                if a is not None:
                    assert abs(a - b) <= tol * max(1.0, abs(b)), f"{c}: {a} vs {b} in {g} / {w}"
            else:
                assert a == b, f"{c}: {a!r} vs {b!r} in {g} / {w}"
