"""Each subscriber's records in order of time: bill shocks, used-up quotas, billed calls, retention.

Records repeated at one position are copies and count once, unless a query says otherwise. Producer
retries have positions of their own and count. Subscribers are told apart by the bytes of their key.
A bulk line's records are worked on in slices of time (``operators.timeline``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.functions.measures import (
    DEFAULT_QUOTA,
    FIXED_BASELINE,
    MEASURE_COLUMN,
    band_label,
    churn_flag,
    with_measure,
)
from callscope.functions.numbers import finite, lenient_double, lenient_int
from callscope.functions.time import MICROS_PER_DAY, utc_day
from callscope.operators.aggregates import share_counts, with_percentages
from callscope.operators.timeline import with_earlier_sums, with_nearest
from callscope.plans.sql_parts import CALLS, CHARGE, TEXT
from callscope.plans.subscribers import subscriber
from callscope.schemas import CALLS_TOPIC, CHARGE_TOPIC, CHURN_TOPIC
from callscope.sources.feeds import read_baseline_history, read_feed

TIME_ORDER = ["msg_ts", "src_partition", "src_offset"]

# A charge this much above the earlier mean is a jump; the least amounts keep rounding out of it.
JUMP_FACTOR = 1.2
LEAST_JUMP = LEAST_MEAN = 1e-6


def keyed_charges(feed: DataFrame) -> DataFrame:
    """Records of a known subscriber with a finite charge, copies included."""
    parsed = with_measure(feed.where(F.col("msg_key").isNotNull()))
    parsed = parsed.select("msg_key", *TIME_ORDER, finite(lenient_double(MEASURE_COLUMN)).alias("charge"))
    return parsed.where(F.col("charge").isNotNull())


def keyed_calls(feed: DataFrame) -> DataFrame:
    """Records of a known subscriber with a number of calls of at least 0, copies included."""
    parsed = with_measure(feed.where(F.col("msg_key").isNotNull()))
    return parsed.select("msg_key", *TIME_ORDER, lenient_int(MEASURE_COLUMN).alias("calls")).where(F.col("calls") >= 0)


def charge_jumps(feed: DataFrame, factor: float = JUMP_FACTOR, slice_rows: int | None = None) -> DataFrame:
    """Charges more than 20% above the mean of all that the subscriber was charged before."""
    rows = keyed_charges(feed)
    summed = with_earlier_sums(
        rows.distinct().withColumn("_one", F.lit(1)), ["msg_key"], TIME_ORDER, {"_sum": "charge", "_count": "_one"}, slice_rows, rows
    )
    summed = summed.withColumn("earlier_mean", F.col("_sum") / F.col("_count"))
    jumps = summed.where((F.col("earlier_mean") >= LEAST_MEAN) & (F.col("charge") - F.col("earlier_mean") * factor > LEAST_JUMP))
    return jumps.select("src_partition", "src_offset", subscriber().alias("subscriber"), "msg_ts", "charge", "earlier_mean")


def quota_run_out(feed: DataFrame, quota: int = DEFAULT_QUOTA, slice_rows: int | None = None) -> DataFrame:
    """The record with which a subscriber's calls exceed the quota, and by how many they do in the end."""
    rows = keyed_calls(feed)
    once = rows.distinct()
    summed = with_earlier_sums(once, ["msg_key"], TIME_ORDER, {"calls_before": "calls"}, slice_rows, rows)
    before = F.coalesce("calls_before", F.lit(0).cast("bigint"))
    # Calls are never negative, so the sum passes the quota once.
    passing = summed.withColumn("calls_before", before).where((before <= quota) & (before + F.col("calls") > quota))
    totals = once.groupBy("msg_key").agg((F.sum("calls") - quota).alias("calls_over")).where(F.col("calls_over") > 0)
    return passing.join(totals, "msg_key").select(
        subscriber().alias("subscriber"), F.col("msg_ts").alias("run_out_at"), "src_partition", "src_offset", "calls_before", "calls_over"
    )


def billed_calls(calls: DataFrame, charges: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Every charge with the calls since the one before, and a row for calls that no charge followed."""
    nothing = F.lit(None)
    # At one time, calls come before charges: such a charge covers them.
    made = keyed_calls(calls).distinct().select("msg_key", *TIME_ORDER, "calls", nothing.cast("double").alias("charge"), F.lit(0).alias("_kind"))
    billed = keyed_charges(charges).distinct().select("msg_key", *TIME_ORDER, nothing.cast("int").alias("calls"), "charge", F.lit(1).alias("_kind"))
    both = made.unionByName(billed).withColumn("_bill", F.when(F.col("_kind") == 1, F.struct(*TIME_ORDER, "charge")))
    order = ["msg_ts", "_kind", "src_partition", "src_offset"]
    matched = with_nearest(both, ["msg_key"], order, "_bill", "bill", following=True, slice_rows=slice_rows)
    sums = matched.groupBy("msg_key", "bill").agg(F.coalesce(F.sum("calls"), F.lit(0)).alias("calls"))
    return sums.select(
        subscriber().alias("subscriber"), "bill.src_partition", "bill.src_offset", F.col("bill.msg_ts").alias("charged_at"), "bill.charge",
        "calls", F.try_divide("bill.charge", "calls").alias("price_per_call"),
    )


def charge_shares_over_time(feed: DataFrame, means: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Per day, the charges above, below and within 20% of the mean that was stored when they were sent.

    Repeated records count each time, and charges of unknown subscribers count too. Stored means that
    are NULL, negative or not finite are passed over.
    """
    charge = with_measure(feed).select("msg_ts", finite(lenient_double(MEASURE_COLUMN)).alias("charge")).where(F.col("charge").isNotNull())
    usable = means.where(finite(F.col("avg_value")) >= 0)
    stored = usable.select(F.col("written_at").alias("msg_ts"), F.lit(None).cast("double").alias("charge"), "write_id", "avg_value")
    # A mean is valid from the moment at which it was stored, so it comes before charges of that time.
    sent = charge.withColumn("write_id", F.lit(2**63 - 1)).withColumn("avg_value", F.lit(None).cast("double"))
    both = stored.unionByName(sent).withColumn("_all", F.lit(0))
    judged = with_nearest(both, ["_all"], ["msg_ts", "write_id"], "avg_value", "mean", slice_rows=slice_rows).where(F.col("charge").isNotNull())
    counts = judged.groupBy(utc_day("msg_ts").alias("day")).agg(
        *share_counts(F.col("charge"), F.col("mean")), F.count_if(F.col("mean").isNull()).alias("no_mean_count")
    )
    return with_percentages(counts)


def retention_curve(charges: DataFrame, churn: DataFrame, baseline: float = FIXED_BASELINE, slice_rows: int | None = None) -> DataFrame:
    """Per band of the first charge, the share of subscribers still retained after each number of days.

    A subscriber is watched from the first charge to the first 'True' after it, or else to the last
    'False'. Those who were last seen retained leave the base without counting as churned, so the
    share is the product over days of one minus churned / at risk.
    """
    first = keyed_charges(charges).groupBy("msg_key").agg(F.min_by(F.struct("msg_ts", "charge"), F.struct(*TIME_ORDER)).alias("start"))
    starts = first.select("msg_key", F.col("start.msg_ts").alias("msg_ts"), F.lit(0).alias("_kind"), "start", F.lit(None).cast("boolean").alias("churned"))
    flags = churn.where(F.col("msg_key").isNotNull()).select("msg_key", "msg_ts", churn_flag("value").alias("churned")).where(F.col("churned").isNotNull())
    flags = flags.distinct().select("msg_key", "msg_ts", F.lit(1).alias("_kind"), F.lit(None).cast(first.schema["start"].dataType).alias("start"), "churned")
    watched = with_nearest(starts.unionByName(flags), ["msg_key"], ["msg_ts", "_kind"], "start", "since", slice_rows=slice_rows)
    ends = (
        watched.where(F.col("churned").isNotNull() & F.col("since").isNotNull())
        .groupBy("msg_key", "since")
        .agg(F.min(F.when(F.col("churned"), F.col("msg_ts"))).alias("left_at"), F.max("msg_ts").alias("seen_at"))
    )
    # Without a 'True' the last flag is the last 'False'.
    micros = F.unix_micros(F.coalesce("left_at", "seen_at")) - F.unix_micros("since.msg_ts")
    days = ends.select(
        band_label(F.col("since.charge"), baseline).alias("band"), F.floor(micros / MICROS_PER_DAY).cast("int").alias("day"),
        F.col("left_at").isNotNull().alias("churned"),
    )
    # From here on there is one row for each band and day.
    ending = days.groupBy("band", "day").agg(F.count(F.lit(1)).alias("_ending"), F.count_if("churned").alias("churned"))
    from_day = Window.partitionBy("band").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    to_day = Window.partitionBy("band").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = ending.withColumn("at_risk", F.sum("_ending").over(from_day)).withColumn("_kept", 1 - F.col("churned") / F.col("at_risk"))
    # The product by way of logarithms; a day on which everyone at risk leaves ends it at 0.
    logs = F.sum(F.when(F.col("_kept") > 0, F.ln("_kept"))).over(to_day)
    share = F.when(F.min("_kept").over(to_day) <= 0, 0.0).otherwise(F.exp(logs))
    return curve.select("band", "day", "at_risk", "churned", share.alias("retained_share"))


def charge_jumps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_jumps(read_feed(spark, data_dir, CHARGE_TOPIC))


def quota_run_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota_run_out(read_feed(spark, data_dir, CALLS_TOPIC))


def billed_calls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billed_calls(read_feed(spark, data_dir, CALLS_TOPIC), read_feed(spark, data_dir, CHARGE_TOPIC))


def charge_shares_over_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_shares_over_time(read_feed(spark, data_dir, CHARGE_TOPIC), read_baseline_history(spark, data_dir))


def retention_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_curve(read_feed(spark, data_dir, CHARGE_TOPIC), read_feed(spark, data_dir, CHURN_TOPIC))


_KEYED_CHARGES = f"""
SELECT DISTINCT msg_key, msg_ts, src_partition, src_offset, charge
FROM (SELECT *, {CHARGE} AS charge FROM charge_msgs WHERE msg_key IS NOT NULL) WHERE isfinite(charge)
"""
_KEYED_CALLS = f"""
SELECT DISTINCT msg_key, msg_ts, src_partition, src_offset, c
FROM (SELECT *, {CALLS} AS c FROM call_msgs WHERE msg_key IS NOT NULL) WHERE c >= 0
"""
_BY_TIME = "PARTITION BY msg_key ORDER BY msg_ts, src_partition, src_offset"

CHARGE_JUMPS_SQL = f"""
SELECT src_partition, src_offset, decode(msg_key) AS subscriber, timezone('UTC', msg_ts) AS msg_ts, charge, earlier_mean
FROM (SELECT *, avg(charge) OVER ({_BY_TIME} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_mean FROM ({_KEYED_CHARGES}))
WHERE earlier_mean >= 0.000001 AND charge - earlier_mean * 1.2 > 0.000001
"""

QUOTA_RUN_OUT_SQL = f"""
WITH s AS (SELECT *, sum(c) OVER ({_BY_TIME}) AS so_far, sum(c) OVER (PARTITION BY msg_key) AS total FROM ({_KEYED_CALLS}))
SELECT decode(msg_key) AS subscriber, timezone('UTC', msg_ts) AS run_out_at, src_partition, src_offset,
       CAST(so_far - c AS BIGINT) AS calls_before, CAST(total - 1000 AS BIGINT) AS calls_over
FROM s WHERE so_far > 1000 AND so_far - c <= 1000
"""

BILLED_CALLS_SQL = f"""
WITH b AS ({_KEYED_CHARGES}),
t AS (SELECT msg_key, msg_ts, min(struct_pack(p := src_partition, o := src_offset, charge := charge)) AS b FROM b GROUP BY ALL),
c AS (SELECT c.msg_key, t.msg_ts, t.b.p AS p, t.b.o AS o, sum(c) AS calls
      FROM ({_KEYED_CALLS}) c ASOF LEFT JOIN t ON c.msg_key = t.msg_key AND c.msg_ts <= t.msg_ts GROUP BY ALL)
SELECT decode(b.msg_key) AS subscriber, src_partition, src_offset, timezone('UTC', b.msg_ts) AS charged_at, charge,
       CAST(coalesce(calls, 0) AS BIGINT) AS calls, CASE WHEN calls > 0 THEN charge / calls END AS price_per_call
FROM b LEFT JOIN c ON b.msg_key = c.msg_key AND b.src_partition = c.p AND b.src_offset = c.o
UNION ALL SELECT decode(msg_key), NULL, NULL, NULL, NULL, CAST(calls AS BIGINT), NULL FROM c WHERE p IS NULL
"""

CHARGE_SHARES_OVER_TIME_SQL = f"""
WITH m AS (SELECT written_at, arg_max(avg_value, write_id) AS m FROM charge_baseline_history
           WHERE isfinite(avg_value) AND avg_value >= 0 GROUP BY written_at),
j AS (SELECT CAST(timezone('UTC', msg_ts) AS DATE) AS day, charge, m
      FROM (SELECT msg_ts, {CHARGE} AS charge FROM charge_msgs) c ASOF LEFT JOIN m ON c.msg_ts >= m.written_at WHERE isfinite(charge)),
n AS (SELECT day, count(*) FILTER (WHERE charge > m * 1.2) AS a, count(*) FILTER (WHERE charge < m * 0.8) AS b,
             count(*) FILTER (WHERE charge BETWEEN m * 0.8 AND m * 1.2) AS w, count(*) FILTER (WHERE m IS NULL) AS none
      FROM j GROUP BY day)
SELECT day, a AS above_count, b AS below_count, w AS within_count, none AS no_mean_count,
       100.0 * a / nullif(a + b + w, 0) AS above_pct, 100.0 * b / nullif(a + b + w, 0) AS below_pct, 100.0 * w / nullif(a + b + w, 0) AS within_pct
FROM n
"""

RETENTION_CURVE_SQL = f"""
WITH s AS (SELECT msg_key, min(struct_pack(t := msg_ts, p := src_partition, o := src_offset, charge := charge)) AS s FROM ({_KEYED_CHARGES}) GROUP BY msg_key),
e AS (SELECT any_value(s.charge) AS charge, any_value(s.t) AS t, min(msg_ts) FILTER (WHERE {TEXT} = 'True') AS gone, max(msg_ts) AS seen
      FROM churn_msgs JOIN s USING (msg_key) WHERE {TEXT} IN ('True', 'False') AND msg_ts >= s.t GROUP BY msg_key),
d AS (SELECT CASE WHEN charge > {FIXED_BASELINE} + {FIXED_BASELINE} * 0.2 THEN 'Above avg' WHEN charge < {FIXED_BASELINE} - {FIXED_BASELINE} * 0.2 THEN 'Under avg' ELSE 'in avg' END AS band,
             CAST((epoch_us(coalesce(gone, seen)) - epoch_us(t)) // 86400000000 AS INTEGER) AS day, gone IS NOT NULL AS churned FROM e),
n AS (SELECT band, day, count(*) AS ending, count(*) FILTER (WHERE churned) AS churned FROM d GROUP BY ALL),
r AS (SELECT *, sum(ending) OVER (PARTITION BY band ORDER BY day DESC) AS at_risk FROM n)
SELECT band, day, CAST(at_risk AS BIGINT) AS at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY band ORDER BY day) AS retained_share
FROM r
"""
