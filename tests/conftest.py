import math
import os
import pathlib
import tempfile

import duckdb
import pytest

from hydrant.session import local_session
from hydrant.sqlcheck import check_sql

# Stored ledger tables and the shared tables the checks read.
TABLES = ["pump_inflow", "household_consumption", "anomaly_flags", "meter_feed", "pump_feed",
          "fault_plan", "lineitem"]


def data_root() -> pathlib.Path:
    return pathlib.Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="hydrant-warehouse-")
    session = local_session(cores=4, shuffle_partitions=8, app="hydrant-tests",
                            extra_conf={"spark.sql.warehouse.dir": warehouse})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = pathlib.Path(folder) / f"{name}.parquet"
        if path.exists():
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_equal(actual, expected, rel=1e-9):
    """Compare two row lists as multisets, doubles within a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)


def compare_with_sql(df, folder: str, name: str, columns=None):
    """Run ``name``'s check SQL in DuckDB over ``folder`` and compare with ``df``."""
    con = duck(folder)
    rel = con.sql(check_sql(name))
    expected = rel.fetchall()
    cols = columns or df.columns
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    actual = [tuple(r) for r in df.select(*cols).collect()]
    rows_equal(actual, expected)
    return actual
