"""Scans of the stored ledger tables.

A ledger folder holds one Parquet dataset per table (``<folder>/<name>.parquet``,
a file or a directory of files).  Known tables are conformed to their declared
schema by a projection of casts, which Catalyst folds away when the stored types
already match, so column pruning and filter pushdown still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrant import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, in declared order, cast to declared types."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table; ledger tables come back under their declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = schemas.TABLES.get(name)
    return conform(df, schema) if schema is not None else df


def read_named(spark: SparkSession, name: str, table: str | None = None) -> DataFrame:
    """Scan a catalog table or view by ``name`` (e.g. ``ledger.household_consumption``).

    ``table`` names the ledger table it holds, to conform it to that table's
    declared schema.
    """
    df = spark.table(name)
    schema = schemas.TABLES.get(table or name.split(".")[-1])
    return conform(df, schema) if schema is not None else df


class Ledger:
    """The tables of one ledger folder, scanned lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def pumps(self) -> DataFrame:
        return self.table("pump_inflow")

    @property
    def meters(self) -> DataFrame:
        return self.table("household_consumption")

    @property
    def flags(self) -> DataFrame:
        return self.table("anomaly_flags")

    @property
    def meter_feed(self) -> DataFrame:
        return self.table("meter_feed")

    @property
    def pump_feed(self) -> DataFrame:
        return self.table("pump_feed")

    @property
    def fault_plan(self) -> DataFrame:
        return self.table("fault_plan")
