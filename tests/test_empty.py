"""Every ledger query runs on empty tables."""

import inspect

import pytest

from hydrant import schemas
from hydrant.plans import runs

SHARED = {
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
                "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
                "l_linestatus string, l_shipdate timestamp_ntz",
}

QUERIES = [name for name, fn in inspect.getmembers(runs, inspect.isfunction)
           if fn.__module__ == runs.__name__ and not name.startswith("_")
           and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    for name, ddl in SHARED.items():
        spark.createDataFrame([], ddl).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_folder, name):
    rows = getattr(runs, name)(spark, empty_folder).collect()
    assert isinstance(rows, list)
