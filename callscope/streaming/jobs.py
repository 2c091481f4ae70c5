"""Streaming jobs from a feed to a sink.

Each job takes a streaming DataFrame of feed records (from Kafka or from landed files) and a
sink location, and runs the same transform as its batch twin. The ``*_job(spark, data_dir)``
functions stream a landing folder in a bounded run and read the sink back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.operators.aggregates import band_shares
from callscope.operators.baseline import baseline_value
from callscope.plans.calls import remaining_calls, remaining_calls_series
from callscope.plans.charges import average_charge, charge_bands, charges
from callscope.plans.churn import churn_counts
from callscope.plans.feed_health import TOPICS, topic_counts
from callscope.schemas import (
    BAND_COUNTS_SCHEMA,
    BASELINE_SCHEMA,
    CALLS_TOPIC,
    CHARGE_TOPIC,
    CHURN_TOPIC,
    CHURN_TOTALS_SCHEMA,
    FEED_SCHEMA,
    REMAINING_CALLS_SCHEMA,
    SHARES_SCHEMA,
)
from callscope.sinks.files import csv_stream_writer
from callscope.sources.feeds import read_baseline, read_feed_stream
from callscope.sources.results import read_results_csv
from callscope.streaming.runner import RAISE, launch, publish, state_partitions
from callscope.sinks.tables import TableStore
from callscope.workspace import JobSpace

# State partitions for aggregates with a handful of groups.
SMALL_STATE_PARTITIONS = 4


def feed_copy(feed: DataFrame, out_path: str, checkpoint_root: str, name: str = "feed_source_scan",
              processing_time: str | None = None) -> StreamingQuery:
    """Land the rows as received, copies included, into a parquet dataset, each row once across restarts."""
    writer = feed.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return launch(writer, name, checkpoint_root, processing_time)


def remaining_calls_to_csv(
    calls: DataFrame, out_path: str, checkpoint_root: str, name: str = "remaining_calls_to_csv",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each record's calls and calls left to a headed CSV dataset."""
    return launch(csv_stream_writer(remaining_calls(calls), out_path), name, checkpoint_root, processing_time)


def append_new(
    store: TableStore, table: str, rows: DataFrame, schema, groups: list[str], position: str = "src_offset"
) -> None:
    """Append rows whose identity (``groups`` + ``position``) the table does not hold yet.

    Copies within the batch are dropped first (they are identical rows, so a distinct combines
    them map-side however many there are), then rows already stored are skipped, so a replayed
    batch or a copy that arrives in a later batch stores nothing twice. Of the stored table, only
    the batch's range of positions is read; the range is one filter, which reaches the parquet
    scan, however many topic partitions there are. The join does the exact matching.
    """
    key = [*groups, position]
    store.create(table, schema)
    # Two actions read the batch (the range, then the append): keep it for the write only.
    fresh = rows.distinct().persist()
    try:
        low, high = fresh.agg(F.min(position), F.max(position)).first()
        if low is None:
            return
        stored = store.read(table).where(F.col(position).between(low, high)).select(*key)
        store.append(fresh.join(stored, key, "left_anti"), table, schema)
    finally:
        fresh.unpersist()


def append_new_records(store: TableStore, table: str, rows: DataFrame) -> None:
    """Append remaining-calls rows whose (src_partition, src_offset) is not stored yet."""
    append_new(store, table, rows, REMAINING_CALLS_SCHEMA, ["src_partition"])


def remaining_calls_to_table(
    calls: DataFrame, store: TableStore, checkpoint_root: str, table: str = "remaining_calls",
    name: str = "remaining_calls_to_table", on_error: str = RAISE,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each record's calls and calls left to a table, each record position once."""
    store.create(table, REMAINING_CALLS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new_records(store, table, batch)

    return launch(publish(remaining_calls(calls), write, "append", on_error), name, checkpoint_root, processing_time)


def drop_stored_repeats(store: TableStore, table: str = "remaining_calls") -> None:
    """Replace a table of remaining calls by one with a row per record position, in a single step."""
    once = store.read(table).dropDuplicates(["src_partition", "src_offset"])
    store.replace(once, table, REMAINING_CALLS_SCHEMA)


def scan_in_ranges(store: TableStore, table: str = "remaining_calls", column: str = "src_offset", parts: int = 8) -> DataFrame:
    """The whole table as ``parts`` scans of like ranges of a numeric column."""
    low, high = store.read(table).agg(F.min(column), F.max(column)).first()
    return store.read(table, column, low or 0, high or 0, parts)


def snapshot_to_table(
    result: DataFrame, store: TableStore, table: str, schema, checkpoint_root: str, name: str, on_error: str = RAISE,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep a running aggregate in ``table``, replaced whole after every batch."""
    # Declared before the start, so a restart in a new process finds the table again.
    store.create(table, schema or result.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, table, schema)

    with state_partitions(result.sparkSession, SMALL_STATE_PARTITIONS):
        return launch(publish(result, write, "complete", on_error), name, checkpoint_root, processing_time)


def read_snapshot(store: TableStore, table: str, schema, empty: DataFrame) -> DataFrame:
    """The stored snapshot, or the result over no input when no batch ever wrote one."""
    stored = store.read(table)
    return empty if stored.isEmpty() else stored


def _empty_feed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FEED_SCHEMA)


def churn_totals_to_table(
    churn: DataFrame, store: TableStore, checkpoint_root: str, table: str = "churn_counts",
    name: str = "churn_counts_to_table", on_error: str = RAISE,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running churned and retained totals since the query first started."""
    return snapshot_to_table(
        churn_counts(churn), store, table, CHURN_TOTALS_SCHEMA, checkpoint_root, name, on_error, processing_time
    )


def average_charge_to_table(
    feed: DataFrame, store: TableStore, checkpoint_root: str, table: str = "average",
    name: str = "average_charge_to_table", on_error: str = RAISE,
    processing_time: str | None = None,
) -> StreamingQuery:
    """The running mean charge as a one-row table, the baseline of later share jobs."""
    return snapshot_to_table(
        average_charge(feed), store, table, BASELINE_SCHEMA, checkpoint_root, name, on_error, processing_time
    )


def charge_bands_to_table(
    feed: DataFrame, store: TableStore, checkpoint_root: str, table: str = "charge_bands",
    name: str = "charge_bands_to_table", on_error: str = RAISE,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running counts per band around the fixed mean, rows ordered by band."""
    return snapshot_to_table(
        charge_bands(feed), store, table, BAND_COUNTS_SCHEMA, checkpoint_root, name, on_error, processing_time
    )


def pinned_baseline(store: TableStore, table: str, baseline: DataFrame) -> float:
    """The mean kept in ``table``; if there is none yet, that of ``baseline``, which is then kept."""
    store.create(table, BASELINE_SCHEMA)
    if store.read(table).isEmpty():
        value = baseline_value(baseline)
        store.replace(baseline.sparkSession.createDataFrame([(value,)], BASELINE_SCHEMA), table, BASELINE_SCHEMA)
        return value
    return baseline_value(store.read(table))


def charge_shares_to_table(
    feed: DataFrame, baseline: DataFrame, store: TableStore, checkpoint_root: str, table: str = "percentage_data",
    name: str = "charge_shares_vs_stored_mean", on_error: str = RAISE,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running counts and shares around the stored mean, read and checked once at start.

    The first start keeps the value in a table of its own, and later starts of the query use that one,
    since counts already in the state were made against it. A new mean needs a new query name.
    """
    value = pinned_baseline(store, f"{name}_baseline", baseline)
    shares = band_shares(charges(feed), "charge", value)
    return snapshot_to_table(shares, store, table, SHARES_SCHEMA, checkpoint_root, name, on_error, processing_time)


def topic_counts_to_table(
    feeds: dict[str, DataFrame], store: TableStore, checkpoint_root: str, table: str = "topic_counts",
    name: str = "multi_topic_counts", on_error: str = RAISE,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Records, NULL payloads and usable records per topic over the three topics as one stream."""
    return snapshot_to_table(topic_counts(feeds), store, table, None, checkpoint_root, name, on_error, processing_time)


def _stream(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return read_feed_stream(spark, data_dir, topic)


def feed_source_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    space = JobSpace.create(spark, "feed_source_scan")
    out = space.output("records")
    feed_copy(_stream(spark, data_dir, CALLS_TOPIC), out, space.checkpoints)
    return spark.read.schema(FEED_SCHEMA).parquet(out)


def remaining_calls_to_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    space = JobSpace.create(spark, "remaining_calls_to_csv")
    out = space.output("remaining_calls")
    remaining_calls_to_csv(_stream(spark, data_dir, CALLS_TOPIC), out, space.checkpoints)
    return read_results_csv(spark, out)


def remaining_calls_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    space = JobSpace.create(spark, "remaining_calls_to_table")
    remaining_calls_to_table(_stream(spark, data_dir, CALLS_TOPIC), space.store, space.checkpoints)
    return space.store.read("remaining_calls")


def results_table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored remaining-calls table, read back in several ranges at once."""
    space = JobSpace.create(spark, "results_table_scan")
    remaining_calls_to_table(_stream(spark, data_dir, CALLS_TOPIC), space.store, space.checkpoints)
    return scan_in_ranges(space.store)


def churn_counts_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    space = JobSpace.create(spark, "churn_counts_to_table")
    churn_totals_to_table(_stream(spark, data_dir, CHURN_TOPIC), space.store, space.checkpoints)
    return read_snapshot(space.store, "churn_counts", CHURN_TOTALS_SCHEMA, churn_counts(_empty_feed(spark)))


def average_charge_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    space = JobSpace.create(spark, "average_charge_to_table")
    average_charge_to_table(_stream(spark, data_dir, CHARGE_TOPIC), space.store, space.checkpoints)
    return read_snapshot(space.store, "average", BASELINE_SCHEMA, average_charge(_empty_feed(spark)))


def charge_bands_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    space = JobSpace.create(spark, "charge_bands_to_table")
    charge_bands_to_table(_stream(spark, data_dir, CHARGE_TOPIC), space.store, space.checkpoints)
    stored = read_snapshot(space.store, "charge_bands", BAND_COUNTS_SCHEMA, charge_bands(_empty_feed(spark)))
    return stored.orderBy("band")


def charge_shares_vs_stored_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    space = JobSpace.create(spark, "charge_shares_vs_stored_mean")
    baseline = read_baseline(spark, data_dir)
    charge_shares_to_table(_stream(spark, data_dir, CHARGE_TOPIC), baseline, space.store, space.checkpoints)
    empty = band_shares(charges(_empty_feed(spark)), "charge", baseline_value(baseline))
    return read_snapshot(space.store, "percentage_data", SHARES_SCHEMA, empty)


def batch_publisher_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn totals handed batch by batch to a table writer that stops the query on failure."""
    space = JobSpace.create(spark, "batch_publisher")
    churn_totals_to_table(
        _stream(spark, data_dir, CHURN_TOPIC), space.store, space.checkpoints, name="batch_publisher"
    )
    return read_snapshot(space.store, "churn_counts", CHURN_TOTALS_SCHEMA, churn_counts(_empty_feed(spark)))


def multi_topic_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    space = JobSpace.create(spark, "multi_topic_counts")
    feeds = {topic: _stream(spark, data_dir, topic) for topic in TOPICS}
    topic_counts_to_table(feeds, space.store, space.checkpoints)
    empty = topic_counts({topic: _empty_feed(spark) for topic in TOPICS})
    return read_snapshot(space.store, "topic_counts", None, empty)


def results_csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The remaining-calls CSV dataset written by the streaming job, read back whole."""
    return remaining_calls_to_csv_job(spark, data_dir)


def remaining_calls_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-customer usage series read from the whole remaining-calls CSV dataset."""
    return remaining_calls_series(remaining_calls_to_csv_job(spark, data_dir))
