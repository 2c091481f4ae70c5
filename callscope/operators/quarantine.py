"""Split a classified feed into usable records and a quarantine, in one pass.

Both sides are written by one partitioned write (``status=usable`` and ``status=quarantined``),
so the feed is read and parsed once however many records each side gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

USABLE = "usable"
QUARANTINED = "quarantined"


def split_usable(classified: DataFrame, out_dir: str, reason: str = "reason", payload: str = "payload") -> None:
    """Write ``classified`` under ``out_dir``, partitioned by status; NULL ``reason`` is usable.

    Only quarantined rows keep their ``payload``: nothing reads it again for the others.
    """
    if payload in classified.columns:
        classified = classified.withColumn(payload, F.when(F.col(reason).isNotNull(), F.col(payload)))
    status = F.when(F.col(reason).isNull(), F.lit(USABLE)).otherwise(F.lit(QUARANTINED))
    classified.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(out_dir)


def read_split(
    spark: SparkSession, out_dir: str, schema: StructType, status: str, columns: list[str]
) -> DataFrame:
    """One side of a split, read with the classified ``schema``; empty when it has no rows."""
    full = StructType(schema.fields + [StructField("status", StringType(), True)])
    rows = spark.read.schema(full).parquet(out_dir).where(F.col("status") == F.lit(status))
    return rows.select(*columns)
