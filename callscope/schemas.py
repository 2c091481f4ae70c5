"""Declared schemas of the feeds, the stored baseline and the result datasets.

Every input is read with an explicit schema: file streams require one, and a declared schema
keeps a job's output stable when a landed file happens to lack a column or carries extra ones.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A message-queue record as landed from the calls, chargedata and churn topics.
FEED_SCHEMA = StructType(
    [
        StructField("msg_key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("src_partition", IntegerType(), True),
        StructField("src_offset", LongType(), True),
        StructField("msg_ts", TimestampType(), True),
        StructField("ts_type", IntegerType(), True),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# The identity of a record: copies of one record agree on these columns.
RECORD_ID = ["topic", "src_partition", "src_offset"]

# The stored mean charge that the band-share jobs compare against.
BASELINE_SCHEMA = StructType([StructField("avg_value", DoubleType(), True)])

# Every mean that the mean-charge job stored, with the time of the write.
BASELINE_HISTORY_SCHEMA = StructType(
    [
        StructField("write_id", LongType(), True),
        StructField("written_at", TimestampType(), True),
        StructField("avg_value", DoubleType(), True),
    ]
)

# Rows of the remaining-calls result, as written to CSV datasets and tables.
REMAINING_CALLS_SCHEMA = StructType(
    [
        StructField("src_partition", IntegerType(), True),
        StructField("src_offset", LongType(), True),
        StructField("total_day_calls", IntegerType(), True),
        StructField("remaining_calls", IntegerType(), True),
    ]
)

CHURN_TOTALS_SCHEMA = StructType(
    [StructField("churned", LongType(), True), StructField("retained", LongType(), True)]
)

BAND_COUNTS_SCHEMA = StructType(
    [StructField("band", StringType(), True), StructField("customers", LongType(), True)]
)

SHARES_SCHEMA = StructType(
    [
        StructField("above_count", LongType(), True),
        StructField("below_count", LongType(), True),
        StructField("within_count", LongType(), True),
        StructField("above_pct", DoubleType(), True),
        StructField("below_pct", DoubleType(), True),
        StructField("within_pct", DoubleType(), True),
    ]
)

# Topic names and the landed table that holds each of them.
CALLS_TOPIC = "calls"
CHARGE_TOPIC = "chargedata"
CHURN_TOPIC = "churn"
FEED_TABLES = {CALLS_TOPIC: "call_msgs", CHARGE_TOPIC: "charge_msgs", CHURN_TOPIC: "churn_msgs"}
BASELINE_TABLE = "charge_baseline"
BASELINE_HISTORY_TABLE = "charge_baseline_history"
