"""Start, resume and publish streaming queries.

Every query runs under its own name with its own checkpoint folder, kept apart from its
output, so a stopped query resumes exactly where it left off and two jobs never share offsets
or state.
"""

from __future__ import annotations

import contextlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger("callscope.streaming")

RAISE = "raise"
LOG = "log"


def checkpoint_for(checkpoint_root: str, name: str) -> str:
    """The checkpoint folder of query ``name``: one per query name."""
    return f"{checkpoint_root.rstrip('/')}/{name}"


def start(
    writer: DataStreamWriter,
    name: str,
    checkpoint_root: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start (or resume from its checkpoint) the named query.

    ``available_now`` processes everything present at start, possibly in several batches, and
    stops; otherwise the query runs until stopped, triggered every ``processing_time``.
    """
    w = writer.queryName(name).option("checkpointLocation", checkpoint_for(checkpoint_root, name))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_until_idle(writer: DataStreamWriter, name: str, checkpoint_root: str) -> StreamingQuery:
    """A bounded run: process all available input, stop, and raise if the query failed."""
    query = start(writer, name, checkpoint_root, available_now=True)
    query.awaitTermination()
    return query


def launch(
    writer: DataStreamWriter, name: str, checkpoint_root: str, processing_time: str | None = None
) -> StreamingQuery:
    """Run the named query: a bounded run by default, or continuously when a trigger is given.

    Without ``processing_time`` all available input is processed and the call returns when the
    query stops. With it (for example '1 minute') the query keeps running and is returned.
    """
    if processing_time is None:
        return run_until_idle(writer, name, checkpoint_root)
    return start(writer, name, checkpoint_root, processing_time=processing_time)


@contextlib.contextmanager
def state_partitions(spark: SparkSession, partitions: int):
    """Set the number of state partitions for queries first started inside the block.

    A stateful query keeps the shuffle width it was first started with in its checkpoint. An
    aggregate with a handful of groups needs only a few partitions; the default would run
    hundreds of near-empty tasks per micro-batch.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def batch_writer(
    write: Callable[[DataFrame, int], None], on_error: str = RAISE
) -> Callable[[DataFrame, int], None]:
    """Wrap a batch writer with an error policy.

    ``raise`` (the default) lets a failed write stop the query; the batch is then not committed
    and is written again on restart. ``log`` reports the failure and lets the query go on, so
    that batch's result may be missing from the sink.
    """
    if on_error not in (RAISE, LOG):
        raise ValueError(f"on_error must be {RAISE!r} or {LOG!r}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        try:
            write(batch, batch_id)
        except Exception:
            if on_error == RAISE:
                raise
            log.exception("writing batch %s failed; continuing", batch_id)

    return handle


def publish(
    df: DataFrame, write: Callable[[DataFrame, int], None], output_mode: str, on_error: str = RAISE
) -> DataStreamWriter:
    """Hand each micro-batch (the whole result in complete mode) to a batch writer."""
    return df.writeStream.outputMode(output_mode).foreachBatch(batch_writer(write, on_error))
