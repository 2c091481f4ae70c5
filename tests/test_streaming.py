"""Streaming jobs: stream equals batch, restarts, sinks, failure policies and replays."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from callscope.plans import calls, charges, churn
from callscope.schemas import CALLS_TOPIC, CHURN_TOPIC, FEED_TABLES, REMAINING_CALLS_SCHEMA
from callscope.sinks.tables import CatalogTables
from callscope.sources.feeds import read_feed_stream, table_path
from callscope.streaming import jobs
from callscope.streaming.runner import LOG, publish, run_until_idle
from tests.feeds import feed


def _land(df, folder, topic):
    """Append ``df`` as new files of the topic's table in a landing folder."""
    df.write.mode("append").parquet(table_path(folder, FEED_TABLES[topic]))


def _store(spark, scratch, name="t"):
    return CatalogTables(spark, f"test_{os.path.basename(scratch).replace('-', '_')}_{name}", f"{scratch}/tables")


CHURN = ["True", "False", "False", "true", None, "True ", "Churn", "False"]


def test_restart_counts_every_row_once(spark, scratch):
    landing, store = f"{scratch}/landing", _store(spark, scratch)
    groups = [CHURN[:3], CHURN[3:5], [], CHURN[5:]]
    start = 0
    for g in groups:
        if g:
            _land(feed(spark, CHURN_TOPIC, g, offsets=list(range(start, start + len(g)))), landing, CHURN_TOPIC)
            start += len(g)
        stream = read_feed_stream(spark, landing, CHURN_TOPIC)
        jobs.churn_totals_to_table(stream, store, f"{scratch}/ck", name="churn_restart")
    want = churn.churn_counts(feed(spark, CHURN_TOPIC, CHURN)).first()
    assert tuple(store.read("churn_counts").first()) == tuple(want) == (1, 3)


def test_failed_write_stops_query_and_is_retried(spark, scratch):
    landing, ck = f"{scratch}/landing", f"{scratch}/ck"
    _land(feed(spark, CHURN_TOPIC, CHURN), landing, CHURN_TOPIC)
    written = []

    def failing(batch, batch_id):
        raise RuntimeError("the table is unavailable")

    result = churn.churn_counts(read_feed_stream(spark, landing, CHURN_TOPIC))
    with pytest.raises(StreamingQueryException):
        run_until_idle(publish(result, failing, "complete"), "publisher", ck)

    def keep(batch, batch_id):
        written.append((batch_id, tuple(batch.first())))

    result = churn.churn_counts(read_feed_stream(spark, landing, CHURN_TOPIC))
    run_until_idle(publish(result, keep, "complete"), "publisher", ck)
    assert written == [(0, (1, 3))]


def test_logging_policy_continues(spark, scratch):
    landing, ck = f"{scratch}/landing", f"{scratch}/ck"
    _land(feed(spark, CHURN_TOPIC, CHURN[:4]), landing, CHURN_TOPIC)
    seen = []

    def flaky(batch, batch_id):
        seen.append(batch_id)
        raise RuntimeError("the table is unavailable")

    result = churn.churn_counts(read_feed_stream(spark, landing, CHURN_TOPIC))
    run_until_idle(publish(result, flaky, "complete", on_error=LOG), "publisher", ck)
    _land(feed(spark, CHURN_TOPIC, CHURN[4:], offsets=[4, 5, 6, 7]), landing, CHURN_TOPIC)
    result = churn.churn_counts(read_feed_stream(spark, landing, CHURN_TOPIC))
    run_until_idle(publish(result, flaky, "complete", on_error=LOG), "publisher", ck)
    assert seen == [0, 1]


def test_append_skips_stored_records_on_replay(spark, scratch):
    store = _store(spark, scratch)
    rows = calls.remaining_calls(feed(spark, CALLS_TOPIC, ["1", "2", "3"]))
    jobs.append_new_records(store, "remaining_calls", rows)
    jobs.append_new_records(store, "remaining_calls", rows)
    more = calls.remaining_calls(feed(spark, CALLS_TOPIC, ["3", "4"], offsets=[2, 3]))
    jobs.append_new_records(store, "remaining_calls", more.unionByName(more))
    stored = sorted(tuple(r) for r in store.read("remaining_calls").collect())
    assert [r[1] for r in stored] == [0, 1, 2, 3]


def test_append_replays_thousands_of_partitions(spark, scratch):
    store = _store(spark, scratch)
    rows = spark.range(5000).selectExpr(
        "cast(id AS int) AS src_partition", "id * 7 AS src_offset", "1 AS total_day_calls", "999 AS remaining_calls"
    ).select(*REMAINING_CALLS_SCHEMA.fieldNames())
    jobs.append_new_records(store, "remaining_calls", rows)
    jobs.append_new_records(store, "remaining_calls", rows)
    assert store.read("remaining_calls").count() == 5000


def test_stream_equals_batch_for_bands(spark, scratch):
    payloads = ["10", "30", "40", "", None, "NaN", "25.5"]
    landing, store = f"{scratch}/landing", _store(spark, scratch)
    _land(feed(spark, "chargedata", payloads[:3]), landing, "chargedata")
    _land(feed(spark, "chargedata", payloads[3:], offsets=[3, 4, 5, 6]), landing, "chargedata")
    stream = read_feed_stream(spark, landing, "chargedata", max_files_per_trigger=1)
    jobs.charge_bands_to_table(stream, store, f"{scratch}/ck")
    got = [tuple(r) for r in store.read("charge_bands").orderBy("band").collect()]
    assert got == [tuple(r) for r in charges.charge_bands(feed(spark, "chargedata", payloads)).collect()]


def test_stored_baseline_must_be_one_usable_value(spark):
    for rows, message in [([], "empty"), ([(1.0,), (2.0,)], "2 rows"), ([(None,)], "NULL"), ([(-3.0,)], "negative")]:
        base = spark.createDataFrame(rows, "avg_value double")
        with pytest.raises(ValueError, match=message):
            charges.baseline_lookup(base)
    good = spark.createDataFrame([(30.0,)], "avg_value double")
    assert charges.baseline_lookup(good).first()["avg_value"] == 30.0


def test_continuous_run_until_stopped(spark, scratch):
    landing, store = f"{scratch}/landing", _store(spark, scratch)
    _land(feed(spark, CHURN_TOPIC, CHURN[:3]), landing, CHURN_TOPIC)
    query = jobs.churn_totals_to_table(
        read_feed_stream(spark, landing, CHURN_TOPIC),
        store,
        f"{scratch}/ck",
        name="continuous",
        processing_time="1 second",
    )
    try:
        assert query.isActive
        query.processAllAvailable()
        _land(feed(spark, CHURN_TOPIC, CHURN[3:], offsets=list(range(3, 8))), landing, CHURN_TOPIC)
        query.processAllAvailable()
    finally:
        query.stop()
    assert tuple(store.read("churn_counts").first()) == (1, 3)


def test_shares_keep_their_mean_across_restarts(spark, scratch):
    landing, store = f"{scratch}/landing", _store(spark, scratch, "pinned")
    for start, mean in ((0, 20.0), (3, 1000.0)):
        _land(feed(spark, "chargedata", ["10", "20", "30"], offsets=[start, start + 1, start + 2]), landing, "chargedata")
        baseline = spark.createDataFrame([(mean,)], "avg_value double")
        jobs.charge_shares_to_table(read_feed_stream(spark, landing, "chargedata"), baseline, store, f"{scratch}/ck")
    row = store.read("percentage_data").first()
    assert (row["above_count"], row["below_count"], row["within_count"]) == (2, 2, 2)
