"""CSV export and import of ledger tables.

Written with one header line and no index column; read back with a declared
schema, never an inferred one.  Spark's CSV writer trims leading and trailing
spaces by default, which would change ward names such as ``" Ward_1 "``, so
both directions keep white space as it is.  NULL is written as an empty field,
an empty text as a quoted one and NaN as ``NaN``; all read back as they were.
A text may hold line breaks.  Files with them can't be split for reading, so the
writer bounds the rows of a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrant.sources.tables import conform

_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "dateFormat": "yyyy-MM-dd",
}


# Without a null value of their own, empty texts would read back as NULL.  No text holds this one.
NULL_TEXT = "null-5f0c1d1e-6f0b-4c57-9f0e-2b7a53b8c6d4"
_READ_OPTIONS = {**_OPTIONS, "nullValue": NULL_TEXT, "multiLine": "true"}
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header to the folder ``path``, replacing it."""
    df.write.mode("overwrite").options(**_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header under the declared ``schema``.

    Without a schema the types are inferred from the data (an extra pass), and
    inferred 32-bit integers and floats are widened to ``bigint`` and
    ``double`` so that a file of small numbers gets the same types as the tables.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    if schema is not None:
        return conform(reader.option("mode", "FAILFAST").schema(schema).csv(path), schema)
    df = reader.option("inferSchema", "true").csv(path)
    wide = {T.IntegerType(): "bigint", T.ShortType(): "bigint", T.ByteType(): "bigint", T.FloatType(): "double"}
    return df.select(*[F.col(f.name).cast(wide[f.dataType]).alias(f.name) if f.dataType in wide else F.col(f.name)
                       for f in df.schema.fields])
