"""Read the message feeds as batch tables or as streams.

A landing folder holds one parquet dataset per table (``call_msgs.parquet`` and so on), each
either a single file or a folder of part files. The same record schema comes out of Kafka, so
every transform downstream works on both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.schemas import (
    BASELINE_HISTORY_SCHEMA,
    BASELINE_HISTORY_TABLE,
    BASELINE_SCHEMA,
    BASELINE_TABLE,
    FEED_SCHEMA,
    FEED_TABLES,
)


def table_path(data_dir: str, table: str) -> str:
    """Location of a landed table inside a landing folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """The landed records of ``topic`` as a batch DataFrame with the feed schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, FEED_TABLES[topic]))


def read_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored mean charge table, unvalidated."""
    return spark.read.schema(BASELINE_SCHEMA).parquet(table_path(data_dir, BASELINE_TABLE))


def read_baseline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored mean charge with the time at which it was written."""
    return spark.read.schema(BASELINE_HISTORY_SCHEMA).parquet(table_path(data_dir, BASELINE_HISTORY_TABLE))


def _is_single_file(spark: SparkSession, path: str) -> bool:
    if "://" not in path:
        return os.path.isfile(path)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isFile()


def read_feed_stream(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: str | None = None,
) -> DataFrame:
    """The landed records of ``topic`` as a file stream with the feed schema.

    Each new file in the table's folder is picked up once. The limits only cut the input into
    more micro-batches; they never change which rows are read.
    """
    path = table_path(data_dir, FEED_TABLES[topic])
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_single_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_options(
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of a Kafka subscription.

    ``starting_offsets`` is 'earliest', 'latest' or a JSON offset map; it only matters on the
    first start, later starts resume from the checkpoint. ``fail_on_data_loss=False`` lets a
    query continue when offsets were deleted or compacted away; the offset-gap report shows what
    was skipped. ``max_offsets_per_trigger`` bounds a micro-batch and ``min_partitions`` splits
    a hot Kafka partition over several tasks.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if min_partitions is not None:
        options["minPartitions"] = str(int(min_partitions))
    return options


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename Kafka's record columns to the feed schema."""
    return records.select(
        F.col("key").alias("msg_key"),
        F.col("value"),
        F.col("topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("timestampType").alias("ts_type"),
    )


def by_topic(records: DataFrame, topics: list[str] | None = None) -> dict[str, DataFrame]:
    """Split one record stream (for example a subscription to 'calls,chargedata,churn') by topic.

    The multi-topic jobs parse each topic its own way; they take the pieces as a dict and
    recombine them with one union, so the source is still read once per micro-batch.
    """
    names = topics if topics is not None else list(FEED_TABLES)
    return {t: records.where(F.col("topic") == F.lit(t)) for t in names}


def read_topic(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """A Kafka topic as a stream with the feed schema (needs the spark-sql-kafka package).

    ``topic`` may list several topics separated by commas; ``by_topic`` splits the result.
    """
    raw = spark.readStream.format("kafka").options(**kafka_options(servers, topic, **options)).load()
    return from_kafka_records(raw)
