import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                   StructField("lang", StringType()), StructField("source", StringType()),
                   StructField("n_chars", LongType())])


@pytest.fixture(scope="session")
def docs_of(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, lang) rows."""
    def make(rows, partitions=3):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, "s", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCS).repartition(partitions)
    return make


#: Texts that any operator may meet.
ODD_TEXTS = [None, "", " ", "\n", "\n\n", "a", "é", "日本語の文", "x" * 5000, "one line\r\nanother line\r\n",
             "tab\tseparated  double  spaces ", "\x00\x01 control", "😀 emoji 😀", "a b c d e f g h i j k l m n"]
