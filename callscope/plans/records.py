"""Row-level views of a feed: payload text, fields, field 0 and its lenient numbers.

These are the building blocks every other job uses, exposed on their own so a data team can
inspect exactly how a record was read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.functions import payload as P
from callscope.functions import numbers
from callscope.functions.measures import MEASURE_COLUMN, daytime_charge, with_measure
from callscope.plans.sql_parts import CALLS, CHARGE, TEXT
from callscope.schemas import CALLS_TOPIC, CHARGE_TOPIC
from callscope.sources.feeds import read_feed

POSITION = ["src_partition", "src_offset"]


def decode_payload(feed: DataFrame) -> DataFrame:
    """Each record's payload as UTF-8 text, with the record's position only."""
    return feed.select(*POSITION, P.payload_text("value").alias("payload"))


def split_fields(feed: DataFrame) -> DataFrame:
    """Each record's payload split on ';', empty fields kept, nothing trimmed."""
    return feed.select(*POSITION, P.split_fields(P.payload_text("value")).alias("fields"))


def field_at(feed: DataFrame, index: int = 0) -> DataFrame:
    """Field ``index`` of each record's payload, untrimmed; NULL when missing."""
    return feed.select(*POSITION, P.field(P.payload_text("value"), index).alias(f"field{index}"))


def lenient_int(feed: DataFrame) -> DataFrame:
    """Daytime calls of each calls record as a 32-bit integer, NULL for junk."""
    return with_measure(feed).select(*POSITION, numbers.lenient_int(MEASURE_COLUMN).alias("total_day_calls"))


def lenient_double(feed: DataFrame) -> DataFrame:
    """Daytime charge of each chargedata record as a double, NULL for junk."""
    return feed.select(*POSITION, daytime_charge("value").alias("total_day_charge"))


def decode_payload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_payload(read_feed(spark, data_dir, CALLS_TOPIC))


def split_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_fields(read_feed(spark, data_dir, CALLS_TOPIC))


def field_at_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_at(read_feed(spark, data_dir, CALLS_TOPIC))


def lenient_int_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenient_int(read_feed(spark, data_dir, CALLS_TOPIC))


def lenient_double_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lenient_double(read_feed(spark, data_dir, CHARGE_TOPIC))


DECODED_PAYLOADS_SQL = f"SELECT src_partition, src_offset, {TEXT} AS payload FROM call_msgs"

FIRST_FIELDS_SQL = (
    f"SELECT src_partition, src_offset, split_part({TEXT}, ';', 1) AS field0 FROM call_msgs"
)

# DuckDB's string_split keeps empty fields, like the Spark split with no limit.
SPLIT_FIELDS_SQL = f"SELECT src_partition, src_offset, string_split({TEXT}, ';') AS fields FROM call_msgs"

DAYTIME_CALLS_SQL = f"SELECT src_partition, src_offset, {CALLS} AS total_day_calls FROM call_msgs"

DAYTIME_CHARGES_SQL = (
    f"SELECT src_partition, src_offset, {CHARGE} AS total_day_charge FROM charge_msgs"
)
