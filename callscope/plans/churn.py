"""Queries over the churn topic: who churned and who stayed, by exact payload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.measures import CHURNED_PAYLOAD, RETAINED_PAYLOAD, flag
from callscope.functions.payload import payload_text
from callscope.operators.aggregates import flag_totals
from callscope.schemas import CHURN_TOPIC, RECORD_ID
from callscope.sources.feeds import read_feed


def churn_flags(feed: DataFrame) -> DataFrame:
    """Each churn record with is_true (payload exactly 'True') and is_false (exactly 'False')."""
    return feed.select(
        "src_partition",
        "src_offset",
        flag("value", CHURNED_PAYLOAD).alias("is_true"),
        flag("value", RETAINED_PAYLOAD).alias("is_false"),
    )


def churn_counts(feed: DataFrame) -> DataFrame:
    """One row: churned and retained records; other spellings count on neither side."""
    return flag_totals(churn_flags(feed), churned="is_true", retained="is_false")


def churn_counts_deduped(feed: DataFrame) -> DataFrame:
    """As ``churn_counts``, counting copies of one record (same position) once.

    Copies are identical rows, so one hash aggregate over position and payload leaves one row
    per record.
    """
    return churn_counts(feed.select(*RECORD_ID, "value").distinct())


def churn_payload_spellings(feed: DataFrame) -> DataFrame:
    """Records per exact payload spelling and the side each spelling is counted on.

    Raw payloads are counted first. Different invalid bytes can decode to the same text, so the few
    distinct ones are summed again by their text.
    """
    per_value = feed.groupBy("value").agg(F.count(F.lit(1)).alias("records"))
    per_text = per_value.groupBy(payload_text("value").alias("payload")).agg(F.sum("records").alias("records"))
    payload = F.col("payload")
    side = (
        F.when(payload == CHURNED_PAYLOAD, F.lit("churned"))
        .when(payload == RETAINED_PAYLOAD, F.lit("retained"))
        .otherwise(F.lit("neither"))
    )
    return per_text.select("payload", "records", side.alias("counted_as"))


def churn_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_flags(read_feed(spark, data_dir, CHURN_TOPIC))


def churn_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_counts(read_feed(spark, data_dir, CHURN_TOPIC))


def churn_counts_deduped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_counts_deduped(read_feed(spark, data_dir, CHURN_TOPIC))


def churn_payload_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_payload_spellings(read_feed(spark, data_dir, CHURN_TOPIC))


CHURN_FLAGS_SQL = """
SELECT src_partition, src_offset,
       CASE WHEN decode(value) = 'True' THEN 1 ELSE 0 END AS is_true,
       CASE WHEN decode(value) = 'False' THEN 1 ELSE 0 END AS is_false
FROM churn_msgs
"""

CHURN_COUNTS_SQL = f"""
SELECT CAST(sum(is_true) AS BIGINT) AS churned, CAST(sum(is_false) AS BIGINT) AS retained
FROM ({CHURN_FLAGS_SQL})
"""

CHURN_COUNTS_DEDUPED_SQL = """
WITH d AS (SELECT DISTINCT topic, src_partition, src_offset, value FROM churn_msgs)
SELECT CAST(sum(CASE WHEN decode(value) = 'True' THEN 1 ELSE 0 END) AS BIGINT) AS churned,
       CAST(sum(CASE WHEN decode(value) = 'False' THEN 1 ELSE 0 END) AS BIGINT) AS retained
FROM d
"""

CHURN_PAYLOAD_SPELLINGS_SQL = """
SELECT decode(value) AS payload, CAST(count(*) AS BIGINT) AS records,
       CASE WHEN decode(value) = 'True' THEN 'churned'
            WHEN decode(value) = 'False' THEN 'retained' ELSE 'neither' END AS counted_as
FROM churn_msgs GROUP BY value
"""
