"""Writing ledger tables: replace, day-partitioned loads and partition overwrites.

Tables are Parquet datasets at a path.  A replaced table is written in full;
a day-partitioned table is written with one folder per ``date`` so that date
filters prune partitions, and partial refreshes overwrite only the partitions
present in the new data (dynamic partition overwrite).  A table can also be
registered in a catalog namespace so SQL users find it by name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrant.sources.tables import conform

log = logging.getLogger("hydrant")

# Setting naming the folder that holds the ledger's stored tables.
LEDGER_DIR_CONF = "spark.hydrant.ledger.dir"

# Files a task keeps open while it writes a partitioned table; rows of further folders are sorted first.
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 64

# A file names every device it holds, and a day's files name the same devices again.  Faster codecs leave most of these
# names as they are, so that tables would grow faster than their rows.  Version 2 pages store only what a name doesn't
# share with the one before.
WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def ledger_dir(spark: SparkSession) -> str:
    """The folder of stored ledger tables: the setting above, else under the warehouse folder."""
    configured = spark.conf.get(LEDGER_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/hydrant_ledger"


def table_location(spark: SparkSession, name: str) -> str:
    return f"{ledger_dir(spark)}/{name}"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the catalog namespace when it is missing."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def register_table(spark: SparkSession, namespace: str, name: str, path: str,
                   schema: T.StructType | None = None, partition_by: str | None = None) -> None:
    """Point ``namespace.name`` at the Parquet dataset at ``path`` and refresh its listing.

    With a ``schema`` the table is declared rather than inferred, so an empty
    dataset registers too; a ``partition_by`` table has its partitions recovered.
    """
    ensure_namespace(spark, namespace)
    table = f"`{namespace}`.`{name}`"
    columns = ""
    if schema is not None:
        columns = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
    partitioned = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} holds data of its own and is not replaced")
        spark.sql(f"DROP TABLE {table}")  # only the entry: the data of an external table stays
    spark.sql(f"CREATE TABLE {table} {columns} USING parquet{partitioned} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {table}")


def replace_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> None:
    """Replace the table at ``path``, enforcing ``schema`` (names, order and types) when given."""
    (conform(df, schema) if schema is not None else df).write.mode("overwrite").options(**WRITE_OPTIONS).parquet(path)


def _write_partitioned(df: DataFrame, path: str, by: str, overwrite: str) -> None:
    """Write each row where it lies: a task keeps a file open per folder, with no shuffle or sort before."""
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_CONF)
    conf.set(OPEN_FILES_CONF, str(OPEN_FILES))
    try:
        (df.write.mode("overwrite").options(partitionOverwriteMode=overwrite, **WRITE_OPTIONS).partitionBy(by)
         .parquet(path))
    finally:
        conf.set(OPEN_FILES_CONF, before)


def replace_partitioned(df: DataFrame, path: str, schema: T.StructType | None = None, by: str = "date") -> None:
    """Replace the whole table at ``path``, one folder per value of ``by``.

    Tasks write the rows they hold, so a large day is split over many tasks.  Each
    adds a file to every folder it has rows for.
    """
    _write_partitioned(conform(df, schema) if schema is not None else df, path, by, "static")


def overwrite_partitions(df: DataFrame, path: str, schema: T.StructType | None = None, by: str = "date") -> None:
    """Overwrite only the partitions of ``by`` that occur in ``df``; others stay untouched."""
    _write_partitioned(conform(df, schema) if schema is not None else df, path, by, "dynamic")


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned table back with its declared column order (partition column first)."""
    return conform(spark.read.schema(schema).parquet(path), schema)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.schema(schema).parquet(path), schema)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, counted where the rows lie."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_counts(title: str, counts: DataFrame) -> dict[str, int]:
    """Collect a small per-group count table and log it (one line per group)."""
    rows = {r[0]: int(r[1]) for r in counts.collect()}
    for k, v in sorted(rows.items(), key=lambda kv: str(kv[0])):
        log.info("%s %s: %d", title, k, v)
    return rows
