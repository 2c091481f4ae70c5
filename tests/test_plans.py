"""The physical plans have the shape the design promises at scale."""

import os

import pytest

from callscope.plans import calls, charges, feed_health
from callscope.sources.feeds import kafka_options
from tests.conftest import data_root
from tests.feeds import feed


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_root(), "sf0.01")


def test_scan_reads_only_the_payload(spark):
    plan = _plan(charges.charge_bands_job(spark, _folder()))
    assert "ReadSchema: struct<value:binary>" in plan
    assert "Python" not in plan


def test_baseline_is_a_constant_not_a_join(spark):
    for job in (charges.charge_shares_job, charges.charges_within_job, charges.baseline_join_job):
        plan = _plan(job(spark, _folder()))
        assert "Join" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_ordered_scans_never_sort_a_whole_partition_in_one_task(spark):
    for job in (calls.customer_ordinal_job, feed_health.offset_gaps_job, feed_health.out_of_order_timestamps_job):
        plan = _plan(job(spark, _folder()))
        for line in plan.splitlines():
            if "Window [" in line and "src_offset" in line and "windowspecdefinition(" in line:
                assert "_bucket" in line, line
        assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_kafka_options():
    opts = kafka_options("b:9092", "calls", starting_offsets="earliest", fail_on_data_loss=False,
                         max_offsets_per_trigger=1000, min_partitions=64)
    assert opts == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "calls",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
    assert kafka_options("b:9092", "churn")["failOnDataLoss"] == "true"


def test_kafka_records_get_the_feed_schema(spark):
    import datetime as dt

    from callscope.schemas import FEED_SCHEMA
    from callscope.sources.feeds import from_kafka_records

    # A record shaped like the Kafka source's output, made up for the test.
    kafka = spark.createDataFrame(
        [(b"S1", b"110;S1", "calls", 3, 42, dt.datetime(2026, 5, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    records = from_kafka_records(kafka)
    assert records.schema == FEED_SCHEMA
    assert tuple(records.first())[:5] == (b"S1", b"110;S1", "calls", 3, 42)


def test_one_stream_split_by_topic_gives_per_topic_counts(spark):
    from callscope.plans.feed_health import topic_counts
    from callscope.sources.feeds import by_topic
    from tests.feeds import feed

    mixed = feed(spark, "calls", ["1", "x"]).unionByName(feed(spark, "churn", ["True", None]))
    got = {r["topic"]: tuple(r)[1:] for r in topic_counts(by_topic(mixed)).collect()}
    assert got == {"calls": (2, 0, 1), "churn": (2, 1, 1)}


def test_a_negative_mean_is_attached_but_never_makes_bands(spark):
    baseline = spark.createDataFrame([(-2.0,)], "avg_value double")
    rows = charges.baseline_join(feed(spark, "chargedata", ["1.5", "x"]), baseline).collect()
    assert [(r.charge, r.avg_value) for r in rows] == [(1.5, -2.0), (None, -2.0)]
    with pytest.raises(ValueError, match="negative"):
        charges.charge_shares(feed(spark, "chargedata", ["1.5"]), baseline)
