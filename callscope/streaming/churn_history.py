"""A table of the periods in which each subscriber was churned or retained.

Messages arrive late and out of order, so a record can split a period, join two, or move a border. All
usable flags are therefore kept in a table of their own. A batch changes nothing before its earliest
record: earlier periods stay, and later ones are worked out again from the stored flags. The new table
replaces the old one in a single step, so a write that fails loses nothing, and a batch that is applied
again gives the same table. This needs a store that replaces tables in one step, as ``CatalogTables``
does. Each batch writes the whole table of periods, which is much smaller than
the topic; on a busy topic, let batches cover several minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from callscope.functions.measures import churn_flag
from callscope.operators.timeline import with_nearest
from callscope.plans.sql_parts import TEXT
from callscope.plans.subscribers import subscriber
from callscope.schemas import CHURN_TOPIC
from callscope.sinks.tables import TableStore
from callscope.sources.feeds import read_feed_stream
from callscope.streaming.jobs import append_new
from callscope.streaming.runner import RAISE, launch, publish
from callscope.workspace import JobSpace

FLAGS_SCHEMA = StructType(
    [
        StructField("subscriber", StringType(), True),
        StructField("msg_ts", TimestampType(), True),
        StructField("src_partition", IntegerType(), True),
        StructField("src_offset", LongType(), True),
        StructField("churned", BooleanType(), True),
    ]
)

PERIODS_SCHEMA = StructType(
    [
        StructField("subscriber", StringType(), True),
        StructField("valid_from", TimestampType(), True),
        StructField("valid_to", TimestampType(), True),
        StructField("churned", BooleanType(), True),
    ]
)


def usable_flags(feed: DataFrame) -> DataFrame:
    """Records of a known subscriber whose whole payload is a churn flag."""
    flags = feed.where(F.col("msg_key").isNotNull()).select(
        subscriber().alias("subscriber"), "msg_ts", "src_partition", "src_offset", churn_flag("value").alias("churned")
    )
    return flags.where(F.col("churned").isNotNull())


def status_periods(flags: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """The periods that follow from all flags; of several at one time the last position counts."""
    at_once = flags.groupBy("subscriber", "msg_ts").agg(F.max_by("churned", F.struct("src_partition", "src_offset")).alias("churned"))
    before = with_nearest(at_once, ["subscriber"], ["msg_ts"], "churned", "_before", itself=False, slice_rows=slice_rows, counted=flags)
    begins = before.where(F.col("_before").isNull() | (F.col("_before") != F.col("churned"))).select("subscriber", F.col("msg_ts").alias("valid_from"), "churned")
    ended = with_nearest(
        begins, ["subscriber"], ["valid_from"], "valid_from", "valid_to", following=True, itself=False, slice_rows=slice_rows,
        counted=flags.withColumnRenamed("msg_ts", "valid_from"),
    )
    return ended.select("subscriber", "valid_from", "valid_to", "churned")


def correct_periods(store: TableStore, table: str, batch: DataFrame, slice_rows: int | None = None) -> None:
    """Apply one batch of churn records to the table of periods."""
    flags = usable_flags(batch)
    first = flags.agg(F.min("msg_ts")).first()[0]
    if first is None:
        return
    append_new(store, f"{table}_flags", flags, FLAGS_SCHEMA, ["src_partition"])
    # A period that began earlier counts as one flag of its time.
    since = F.lit(first)
    earlier = store.read(table).where(F.col("valid_from") < since).select(
        "subscriber", F.col("valid_from").alias("msg_ts"), F.lit(0).alias("src_partition"), F.lit(0).cast("bigint").alias("src_offset"), "churned"
    )
    later = store.read(f"{table}_flags").where(F.col("msg_ts") >= since)
    store.replace(status_periods(earlier.unionByName(later), slice_rows), table, PERIODS_SCHEMA)


def churn_status_history(
    churn: DataFrame, store: TableStore, checkpoint_root: str, table: str = "churn_periods",
    name: str = "churn_status_history", on_error: str = RAISE, processing_time: str | None = None,
):
    """Keep the periods of every subscriber in ``table`` as churn records arrive, late ones included."""
    store.create(table, PERIODS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        correct_periods(store, table, batch)

    return launch(publish(churn, write, "append", on_error), name, checkpoint_root, processing_time)


def churn_status_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    space = JobSpace.create(spark, "churn_status_history")
    churn_status_history(read_feed_stream(spark, data_dir, CHURN_TOPIC), space.store, space.checkpoints)
    return space.store.read("churn_periods")


CHURN_PERIODS_SQL = f"""
WITH f AS (SELECT decode(msg_key) AS s, msg_ts, arg_max({TEXT} = 'True', (src_partition, src_offset)) AS c
           FROM churn_msgs WHERE msg_key IS NOT NULL AND {TEXT} IN ('True', 'False') GROUP BY ALL),
b AS (SELECT *, lag(c) OVER (PARTITION BY s ORDER BY msg_ts) AS before FROM f)
SELECT s AS subscriber, timezone('UTC', msg_ts) AS valid_from,
       timezone('UTC', lead(msg_ts) OVER (PARTITION BY s ORDER BY msg_ts)) AS valid_to, c AS churned
FROM b WHERE before IS NULL OR before <> c
"""
