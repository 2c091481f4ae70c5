"""Reading the corpus tables and clearing column names for working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# For bytes of UTF-8 text: A-Z in lower case, and a space for ASCII characters but letters and digits.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, by any path that Spark can read."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the identifier and the text, a null text as the empty string.

    Operators work on these two columns, so further columns of the input cannot clash with theirs.
    """
    return docs.select(F.col(id_col).alias("doc_id"), text_or_empty(F.col(text_col)).alias("text"))


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def shuffle_width(spark: SparkSession) -> int:
    """The number of partitions that the session gives a shuffle."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
