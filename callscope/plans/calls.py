"""Queries over the calls topic: calls left of the daily quota and the usage distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from callscope.functions.measures import DEFAULT_QUOTA, MEASURE_COLUMN, calls_rejection, remaining, with_measure
from callscope.functions.numbers import lenient_int
from callscope.functions.time import utc_day
from callscope.functions.payload import payload_text
from callscope.operators.ordered import DEFAULT_BUCKET_WIDTH, number_positions, number_rows
from callscope.operators.quarantine import QUARANTINED, read_split, split_usable
from callscope.plans.sql_parts import CALLS, INT_FORM, MEASURE, REMAINING, TEXT, calls_of
from callscope.schemas import CALLS_TOPIC, REMAINING_CALLS_SCHEMA
from callscope.sources.feeds import read_feed
from callscope.workspace import run_folder


def remaining_calls(calls: DataFrame, quota: int = DEFAULT_QUOTA) -> DataFrame:
    """Per record: its daytime calls and the calls left of ``quota`` (not clamped)."""
    parsed = with_measure(calls).select(
        "src_partition", "src_offset", lenient_int(MEASURE_COLUMN).alias("total_day_calls")
    )
    return parsed.withColumn("remaining_calls", remaining("total_day_calls", quota))


def remaining_calls_stats(rows: DataFrame) -> DataFrame:
    """One row summarising remaining-calls rows: count, NULL rows, range and sums."""
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("total_day_calls").isNull()).alias("null_rows"),
        F.min("total_day_calls").alias("min_calls"),
        F.max("total_day_calls").alias("max_calls"),
        F.sum("total_day_calls").cast("bigint").alias("sum_calls"),
        F.sum("remaining_calls").cast("bigint").alias("sum_remaining"),
    )


def calls_histogram(calls: DataFrame) -> DataFrame:
    """Records per parsed number of daytime calls; unparseable records form the NULL row."""
    return (
        with_measure(calls)
        .select(lenient_int(MEASURE_COLUMN).alias("total_day_calls"))
        .groupBy("total_day_calls")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def customer_ordinal(calls: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Numbers every calls record 1..n in arrival order (partition, then offset)."""
    positions = calls.select("src_partition", "src_offset")
    numbered = number_rows(positions, ["src_partition"], "src_offset", "customer_id", width)
    return numbered.select("customer_id", "src_partition", "src_offset")


def usage_plot_grid(calls: DataFrame, columns: int = 500, height: int = 10, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The usage plot as counts: customers per cell of arrival number and remaining calls.

    The arrival numbers are cut into ``columns`` parts of equal length, remaining calls into steps of
    ``height``. Each record position is one range of numbers, cut where cells meet, so rows are counted
    but never numbered one by one. Customers whose calls can't be read keep their number but no cell.
    """
    total = F.lit(calls.count())
    ranges = number_positions(remaining_calls(calls), ["src_partition"], "src_offset", width, carry=("remaining_calls",))
    first, last = F.col("_first") - 1, F.col("_first") + F.col("_copies") - 2
    ranges = ranges.where(F.col("remaining_calls").isNotNull()).select("remaining_calls", first.alias("_from"), last.alias("_to"))
    cells = ranges.withColumn("_n", total).withColumn("x", F.explode(F.expr(f"sequence(_from * {columns} div _n, _to * {columns} div _n)")))
    # A cell begins at the first number, from 0, whose share of all numbers reaches x / columns.
    begins, ends = (F.expr(f"(({x}) * _n + {columns - 1}) div {columns}") for x in ("x", "x + 1"))
    inside = F.least(F.col("_to"), ends - 1) - F.greatest(F.col("_from"), begins) + 1
    level = F.col("remaining_calls") - F.pmod("remaining_calls", F.lit(height))
    return cells.groupBy(F.col("x").cast("int").alias("x"), level.alias("y")).agg(F.sum(inside).alias("customers"))


def remaining_calls_series(results: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The per-customer series behind the usage plot: arrival number and calls left."""
    numbered = number_rows(
        results.select("src_partition", "src_offset", "remaining_calls"),
        ["src_partition"],
        "src_offset",
        "customer_id",
        width,
        carry=("remaining_calls",),
    )
    return numbered.select("customer_id", "remaining_calls")


# Rows of a classified calls feed: remaining-calls columns, payload and reason.
CLASSIFIED_CALLS_SCHEMA = StructType(
    REMAINING_CALLS_SCHEMA.fields
    + [StructField("payload", StringType(), True), StructField("reason", StringType(), True)]
)


def classify_calls(calls: DataFrame, quota: int = DEFAULT_QUOTA) -> DataFrame:
    """Every calls record with its remaining-calls columns, its payload and why it is unusable.

    ``reason`` is NULL for a usable record; otherwise null_payload, empty, header, out_of_range
    or malformed, the first that applies.
    """
    parsed = with_measure(calls).select(
        "src_partition",
        "src_offset",
        lenient_int(MEASURE_COLUMN).alias("total_day_calls"),
        payload_text("value").alias("payload"),
        calls_rejection("value", F.col(MEASURE_COLUMN)).alias("reason"),
    )
    return parsed.select(
        "src_partition",
        "src_offset",
        "total_day_calls",
        remaining("total_day_calls", quota).alias("remaining_calls"),
        "payload",
        "reason",
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """The unusable records of a classified feed, with payload and reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "src_partition", "src_offset", "payload", "reason"
    )


def quarantine_bad_calls_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the calls feed into usable rows and a quarantine; return the quarantine."""
    out = out_dir or run_folder(spark, "quarantine_bad_calls")
    split_usable(classify_calls(read_feed(spark, data_dir, CALLS_TOPIC)), out)
    columns = ["src_partition", "src_offset", "payload", "reason"]
    return read_split(spark, out, CLASSIFIED_CALLS_SCHEMA, QUARANTINED, columns)


def daily_over_quota(calls: DataFrame, quota: int = DEFAULT_QUOTA) -> DataFrame:
    """Per UTC day: calls records over the quota, and keyed subscribers who sent one.

    Two hash aggregates (per day and subscriber, then per day) count subscribers exactly
    without the row expansion of a distinct count; a bulk line costs one partial row per task.
    """
    days = with_measure(calls).select(
        utc_day("msg_ts").alias("day"),
        "msg_key",
        lenient_int(MEASURE_COLUMN).alias("c"),
    )
    flagged = days.where(F.col("c") > F.lit(int(quota)))
    per_subscriber = flagged.groupBy("day", "msg_key").agg(F.count(F.lit(1)).alias("_records"))
    return per_subscriber.groupBy("day").agg(
        F.sum("_records").alias("over_quota_records"),
        F.count("msg_key").alias("over_quota_subscribers"),
    )


def daily_over_quota_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_over_quota(read_feed(spark, data_dir, CALLS_TOPIC))


def remaining_calls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remaining_calls(read_feed(spark, data_dir, CALLS_TOPIC))


def remaining_calls_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remaining_calls_stats(remaining_calls(read_feed(spark, data_dir, CALLS_TOPIC)))


def calls_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls_histogram(read_feed(spark, data_dir, CALLS_TOPIC))


def usage_plot_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_plot_grid(read_feed(spark, data_dir, CALLS_TOPIC))


def customer_ordinal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ordinal(read_feed(spark, data_dir, CALLS_TOPIC))


REMAINING_CALLS_SQL = f"""
SELECT src_partition, src_offset, {CALLS} AS total_day_calls, {REMAINING} AS remaining_calls
FROM call_msgs
"""

REMAINING_CALLS_STATS_SQL = f"""
WITH r AS (SELECT {CALLS} AS c, {REMAINING} AS rem FROM call_msgs)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE c IS NULL) AS BIGINT) AS null_rows,
       min(c) AS min_calls, max(c) AS max_calls,
       CAST(sum(c) AS BIGINT) AS sum_calls, CAST(sum(rem) AS BIGINT) AS sum_remaining
FROM r
"""

CALLS_HISTOGRAM_SQL = f"""
SELECT {CALLS} AS total_day_calls, CAST(count(*) AS BIGINT) AS customers
FROM call_msgs GROUP BY 1
"""

CUSTOMER_ORDINAL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY src_partition, src_offset) AS BIGINT) AS customer_id,
       src_partition, src_offset
FROM call_msgs
"""

# The quarantine: records whose calls cannot be read, with the first reason that applies.
QUARANTINED_CALLS_SQL = f"""
WITH c AS (SELECT src_partition, src_offset, value, {TEXT} AS payload, {MEASURE} AS t FROM call_msgs)
SELECT src_partition, src_offset, payload,
       CASE WHEN value IS NULL THEN 'null_payload'
            WHEN t = '' THEN 'empty'
            WHEN t = 'Total day calls' THEN 'header'
            WHEN regexp_full_match(t, '{INT_FORM}') THEN 'out_of_range'
            ELSE 'malformed' END AS reason
FROM c
WHERE value IS NULL OR ({calls_of("t")}) IS NULL
"""

REMAINING_CALLS_SERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY src_partition, src_offset) AS BIGINT) AS customer_id,
       {REMAINING} AS remaining_calls
FROM call_msgs
"""

# One row per record position: copies of a record carry the same values.
REMAINING_CALLS_PER_RECORD_SQL = f"SELECT DISTINCT * FROM ({REMAINING_CALLS_SQL})"

DAILY_OVER_QUOTA_SQL = f"""
SELECT CAST(timezone('UTC', msg_ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS over_quota_records,
       CAST(count(DISTINCT msg_key) AS BIGINT) AS over_quota_subscribers
FROM call_msgs WHERE ({CALLS}) > 1000 GROUP BY 1
"""

USAGE_PLOT_GRID_SQL = f"""
WITH r AS (SELECT {REMAINING} AS r, row_number() OVER (ORDER BY src_partition, src_offset) - 1 AS i, count(*) OVER () AS n FROM call_msgs)
SELECT CAST(i * 500 // n AS INTEGER) AS x, CAST(floor(r / 10.0) * 10 AS INTEGER) AS y, count(*) AS customers
FROM r WHERE r IS NOT NULL GROUP BY ALL
"""
