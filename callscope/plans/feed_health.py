"""Checks a data team runs on the feeds before trusting any result.

Parse outcomes per topic, offset ranges and gaps per topic partition, timestamps that go
backwards, and payloads a producer sent more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.measures import MEASURE_COLUMN, parse_outcome, usable, with_measure
from callscope.operators.ordered import DEFAULT_BUCKET_WIDTH, next_position, prior_max
from callscope.plans.sql_parts import CALLS, CHARGE, MEASURE, TEXT
from callscope.schemas import CALLS_TOPIC, CHARGE_TOPIC, CHURN_TOPIC, FEED_TABLES, RECORD_ID
from callscope.sources.feeds import read_feed

TOPICS = [CALLS_TOPIC, CHARGE_TOPIC, CHURN_TOPIC]
PARTITION = ["topic", "src_partition"]


def all_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {topic: read_feed(spark, data_dir, topic) for topic in TOPICS}


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def feed_parse_quality(feeds: dict[str, DataFrame]) -> DataFrame:
    """Records per topic and parse outcome (parsed, null_payload, empty, header, malformed)."""
    outcomes = [
        with_measure(df).select(F.col("topic"), parse_outcome(topic, "value", F.col(MEASURE_COLUMN)).alias("outcome"))
        for topic, df in feeds.items()
    ]
    return union_all(outcomes).groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("records"))


def topic_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per topic: records, NULL payloads and records that carry a usable measure."""
    rows = [
        with_measure(df).select(
            F.col("topic"),
            F.col("value").isNull().alias("_null"),
            usable(topic, "value", F.col(MEASURE_COLUMN)).alias("_usable"),
        )
        for topic, df in feeds.items()
    ]
    return (
        union_all(rows)
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if("_null").alias("null_payloads"),
            F.count_if("_usable").alias("usable"),
        )
    )


def _positions(feeds: dict[str, DataFrame], *extra: str) -> DataFrame:
    return union_all([df.select(*RECORD_ID, *extra) for df in feeds.values()])


def partition_offset_ranges(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per topic partition: records, distinct offsets, offset range and time range.

    Two hash aggregates: per record position (which collapses copies map-side and spreads a hot
    partition over all tasks by offset), then per partition. This avoids the row expansion a
    distinct count inside one aggregate would need.
    """
    per_offset = (
        _positions(feeds, "msg_ts")
        .groupBy(*PARTITION, "src_offset")
        .agg(F.count(F.lit(1)).alias("_copies"), F.min("msg_ts").alias("_first"), F.max("msg_ts").alias("_last"))
    )
    return per_offset.groupBy(*PARTITION).agg(
        F.sum("_copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("src_offset").alias("min_offset"),
        F.max("src_offset").alias("max_offset"),
        F.min("_first").alias("min_ts"),
        F.max("_last").alias("max_ts"),
    )


def offset_gaps(feeds: dict[str, DataFrame], width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each maximal run of offsets missing between a partition's first and last offset.

    Offsets are made distinct first (combining copies map-side), so the bucketed scan sorts at
    most one row per offset however often a record was redelivered.
    """
    raw = _positions(feeds)
    nxt = next_position(raw.distinct(), PARTITION, "src_offset", "next_offset", width, summary_from=raw)
    gaps = nxt.where(F.col("next_offset") > F.col("src_offset") + 1)
    return gaps.select(
        *PARTITION,
        (F.col("src_offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("src_offset") - 1).alias("missing"),
    )


def out_of_order_timestamps(feeds: dict[str, DataFrame], width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per topic partition: distinct records, records older than an earlier offset, largest lag."""
    # Copies are identical rows: one row per record, combined map-side before the scan.
    raw = _positions(feeds, "msg_ts")
    records = raw.groupBy(*RECORD_ID).agg(F.min("msg_ts").alias("msg_ts"))
    scanned = prior_max(records, PARTITION, "src_offset", "msg_ts", "_prior", width=width, summary_from=raw)
    late = F.col("msg_ts") < F.col("_prior")
    lag_us = F.unix_micros(F.col("_prior")) - F.unix_micros(F.col("msg_ts"))
    return scanned.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late_records"),
        F.coalesce(F.max(F.when(late, lag_us)), F.lit(0)).cast("bigint").alias("max_lag_us"),
    )


def repeated_payloads(feeds: dict[str, DataFrame]) -> DataFrame:
    """Keyed payloads sent more than once at different offsets (producer retries)."""
    keyed = _positions(feeds, "msg_key", "value", "msg_ts").where(
        F.col("msg_key").isNotNull() & F.col("value").isNotNull()
    )
    # Copies of a record are identical rows, so grouping by the record's position and payload
    # counts each record once. Grouping (rather than dropDuplicates) keeps both steps hash
    # aggregates, and the position spreads a bulk line's records over all tasks.
    records = keyed.groupBy(*RECORD_ID, "msg_key", "value").agg(F.min("msg_ts").alias("msg_ts"))
    groups = records.groupBy("topic", "msg_key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "topic",
        F.make_valid_utf8(F.col("msg_key").cast("string")).alias("subscriber"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
        "copies",
        "first_ts",
        "last_ts",
    )


def feed_parse_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_parse_quality(all_feeds(spark, data_dir))


def partition_offset_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_offset_ranges(all_feeds(spark, data_dir))


def offset_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return offset_gaps(all_feeds(spark, data_dir))


def out_of_order_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return out_of_order_timestamps(all_feeds(spark, data_dir))


def repeated_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_payloads(all_feeds(spark, data_dir))


ALL_FEEDS_SQL = " UNION ALL ".join(f"SELECT * FROM {FEED_TABLES[t]}" for t in TOPICS)

_OUTCOME_SQL = f"""
SELECT topic, CASE WHEN value IS NULL THEN 'null_payload'
  WHEN (topic = 'calls' AND ({CALLS}) IS NOT NULL)
    OR (topic = 'chargedata' AND ({CHARGE}) IS NOT NULL)
    OR (topic = 'churn' AND {TEXT} IN ('True', 'False')) THEN 'parsed'
  WHEN {TEXT} = '' THEN 'empty'
  WHEN (topic = 'calls' AND {MEASURE} = 'Total day calls')
    OR (topic = 'chargedata' AND {MEASURE} = 'Total day charge')
    OR (topic = 'churn' AND {MEASURE} = 'Churn') THEN 'header'
  ELSE 'malformed' END AS outcome
FROM ({ALL_FEEDS_SQL})
"""

FEED_PARSE_OUTCOMES_SQL = f"""
SELECT topic, outcome, CAST(count(*) AS BIGINT) AS records FROM ({_OUTCOME_SQL}) GROUP BY 1, 2
"""

PARTITION_OFFSET_RANGES_SQL = f"""
SELECT topic, src_partition, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT src_offset) AS BIGINT) AS distinct_offsets,
       min(src_offset) AS min_offset, max(src_offset) AS max_offset,
       timezone('UTC', min(msg_ts)) AS min_ts, timezone('UTC', max(msg_ts)) AS max_ts
FROM ({ALL_FEEDS_SQL}) GROUP BY 1, 2
"""

OFFSET_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT topic, src_partition, src_offset FROM ({ALL_FEEDS_SQL})),
n AS (SELECT *, lead(src_offset) OVER (PARTITION BY topic, src_partition ORDER BY src_offset) AS nxt FROM d)
SELECT topic, src_partition, src_offset + 1 AS gap_start, nxt - 1 AS gap_end,
       nxt - src_offset - 1 AS missing
FROM n WHERE nxt > src_offset + 1
"""

OUT_OF_ORDER_TIMESTAMPS_SQL = f"""
WITH d AS (SELECT DISTINCT topic, src_partition, src_offset, msg_ts FROM ({ALL_FEEDS_SQL})),
p AS (SELECT *, max(msg_ts) OVER (PARTITION BY topic, src_partition ORDER BY src_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d)
SELECT topic, src_partition, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE msg_ts < prior) AS BIGINT) AS late_records,
       CAST(coalesce(max(epoch_us(prior) - epoch_us(msg_ts)) FILTER (WHERE msg_ts < prior), 0) AS BIGINT)
         AS max_lag_us
FROM p GROUP BY 1, 2
"""

REPEATED_PAYLOADS_SQL = f"""
WITH d AS (SELECT DISTINCT topic, src_partition, src_offset, msg_key, value, msg_ts
           FROM ({ALL_FEEDS_SQL}) WHERE msg_key IS NOT NULL AND value IS NOT NULL)
SELECT topic, decode(msg_key) AS subscriber, decode(value) AS payload, CAST(count(*) AS BIGINT) AS copies,
       timezone('UTC', min(msg_ts)) AS first_ts, timezone('UTC', max(msg_ts)) AS last_ts
FROM d GROUP BY topic, msg_key, value HAVING count(*) >= 2
"""

TOPIC_COUNTS_SQL = f"""
SELECT topic, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_payloads,
       CAST(count(*) FILTER (WHERE (topic = 'calls' AND ({CALLS}) IS NOT NULL)
                            OR (topic = 'chargedata' AND ({CHARGE}) IS NOT NULL)
                            OR (topic = 'churn' AND {TEXT} IN ('True', 'False'))) AS BIGINT) AS usable
FROM ({ALL_FEEDS_SQL}) GROUP BY topic
"""

# The calls records as stored, with the record time as naive UTC.
CALL_RECORDS_SQL = """
SELECT msg_key, value, topic, src_partition, src_offset, timezone('UTC', msg_ts) AS msg_ts, ts_type
FROM call_msgs
"""

# One row per record position: copies of a record are identical rows.
DISTINCT_CALL_RECORDS_SQL = f"SELECT DISTINCT * FROM ({CALL_RECORDS_SQL})"
