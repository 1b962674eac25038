"""Spark session settings for running the ledger jobs.

On a cluster the session comes from the platform and only
:func:`ensure_checkpoint_dir` is used.  ``local_session`` is for single-machine
runs and tests.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every ledger job relies on: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and skewed join partitions are
# split.  Timestamps carry no zone in the ledger, so the session zone is fixed.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "hydrant",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in {**JOB_CONF, **(extra_conf or {})}.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("HYDRANT_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that setting
    is used as it is.  Only when it is unset (a local run) is a fresh private
    folder made and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="hydrant-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


#: Intermediate tables of this process, removed when it ends.
_written: list[tuple[SparkSession, str]] = []


def _remove_written() -> None:
    for spark, path in _written:
        if spark.sparkContext._jsc is not None:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df, name: str = "stage", options: dict[str, str] | None = None):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, but stays columnar: later
    scans prune columns and push filters, and a lost executor costs a re-read
    of durable files rather than a recomputation.  The table is removed when this
    process ends, as lazy results may read it until then.  ``options`` are those of
    the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").options(**(options or {})).parquet(path)
    if not _written:
        atexit.register(_remove_written)
    _written.append((spark, path))
    return spark.read.schema(df.schema).parquet(path)
