"""Sink guarantees: manifests, restarts, watermarks and the quarantine split."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from callscope.operators.quarantine import read_split, split_usable
from callscope.plans import calls, charges
from callscope.schemas import CALLS_TOPIC, FEED_SCHEMA, FEED_TABLES
from callscope.sources.feeds import read_feed_stream, table_path
from callscope.streaming import jobs
from tests.feeds import T0, feed


def _land(df, folder, topic=CALLS_TOPIC):
    df.write.mode("append").parquet(table_path(folder, FEED_TABLES[topic]))


def test_feed_copy_keeps_every_row_whatever_the_batch_size(spark, scratch):
    landing = f"{scratch}/landing"
    payloads = ["1", "2", "2", None, "3;x"]
    times = [T0, T0 + dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=1), T0, T0]
    rows = feed(spark, CALLS_TOPIC, payloads, keys=["S1", None, None, "S2", "S1"], offsets=[0, 1, 1, 2, 3], times=times)
    _land(rows.limit(2), landing)
    _land(rows.exceptAll(rows.limit(2)), landing)
    for name, limit in (("all", None), ("one", 1)):
        out = f"{scratch}/out-{name}"
        stream = read_feed_stream(spark, landing, CALLS_TOPIC, max_files_per_trigger=limit)
        jobs.feed_copy(stream, out, f"{scratch}/ck-{name}")
        got = collections.Counter(tuple(r) for r in spark.read.schema(FEED_SCHEMA).parquet(out).collect())
        assert got == collections.Counter(tuple(r) for r in rows.collect())


def test_quarantine_split_covers_every_record_once(spark, scratch):
    payloads = ["100", None, "", "Total day calls", "2147483648", "abc", " 7 ", "12.5;x"]
    df = feed(spark, CALLS_TOPIC, payloads)
    out = f"{scratch}/split"
    split_usable(calls.classify_calls(df), out)
    usable = read_split(spark, out, calls.CLASSIFIED_CALLS_SCHEMA, "usable",
                        ["src_partition", "src_offset", "total_day_calls", "remaining_calls"])
    bad = read_split(spark, out, calls.CLASSIFIED_CALLS_SCHEMA, "quarantined", ["src_offset", "reason"])
    assert sorted(tuple(r) for r in usable.collect()) == sorted(
        tuple(r) for r in calls.remaining_calls(df).where(F.col("total_day_calls").isNotNull()).collect()
    )
    assert usable.count() + bad.count() == len(payloads)
    charge_df = feed(spark, "chargedata", ["1.5", "abc", None])
    out2 = f"{scratch}/split2"
    split_usable(charges.classify_charges(charge_df), out2)
    assert read_split(spark, out2, charges.CLASSIFIED_CHARGES_SCHEMA, "quarantined", ["reason"]).count() == 2


def test_replace_keeps_the_table_definition(spark, scratch):
    from callscope.schemas import BAND_COUNTS_SCHEMA
    from callscope.sinks.tables import CatalogTables

    store = CatalogTables(spark, f"defs_{os.path.basename(scratch).replace('-', '_')}", f"{scratch}/tables")
    first = spark.createDataFrame([("in avg", 3)], "band string, customers bigint")
    store.replace(first, "bands", BAND_COUNTS_SCHEMA)
    # Same columns in another order and with a narrower type: the declared definition wins.
    second = spark.createDataFrame([(7, "Above avg"), (1, "Under avg")], "customers int, band string")
    store.replace(second, "bands")
    store.replace(second, "bands")
    table = store.read("bands")
    declared = [(f.name, f.dataType.simpleString()) for f in table.schema.fields]
    assert declared == [("band", "string"), ("customers", "bigint")]
    assert sorted(tuple(r) for r in table.collect()) == [("Above avg", 7), ("Under avg", 1)]


def test_partition_replace_leaves_other_partitions(spark, scratch):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    from callscope.sinks.tables import CatalogTables

    schema = StructType(
        [StructField("k", StringType()), StructField("v", IntegerType()), StructField("bucket", IntegerType())]
    )
    store = CatalogTables(spark, f"parts_{os.path.basename(scratch).replace('-', '_')}", f"{scratch}/tables")
    store.replace_partitions(spark.createDataFrame([("a", 1, 0), ("b", 2, 1)], schema), "t", schema, ["bucket"])
    store.replace_partitions(spark.createDataFrame([("c", 3, 1)], schema), "t", schema, ["bucket"])
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("a", 1, 0), ("c", 3, 1)]


def _store(spark, scratch):
    from callscope.sinks.tables import CatalogTables

    return CatalogTables(spark, f"t_{os.path.basename(scratch).replace('-', '_')}", f"{scratch}/tables")


def test_a_write_that_fails_halfway_leaves_the_old_rows(spark, scratch):
    store = _store(spark, scratch)
    store.replace(spark.range(100), "numbers")
    store.append(spark.range(100, 120), "numbers")
    reader = store.read("numbers")
    failing = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") == 999, F.raise_error(F.lit("disk full"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="disk full"):
        store.replace(failing, "numbers")
    assert store.read("numbers").count() == 120
    # A table can be replaced by what is read from it; a reader that began before keeps the old rows.
    store.replace(store.read("numbers").where("id % 2 = 0"), "numbers")
    assert (store.read("numbers").count(), reader.count()) == (60, 120)
    for _ in range(3):
        store.replace(spark.range(5), "numbers")
    assert len(os.listdir(f"{scratch}/tables/numbers.versions")) == 3  # Two of this process, and what the failed write left.


def test_a_new_catalogue_finds_the_current_rows(spark, scratch):
    store = _store(spark, scratch)
    store.replace(spark.range(3), "numbers")
    store.replace(spark.range(7), "numbers")
    spark.sql(f"DROP TABLE {store.qualified('numbers')}")
    again = _store(spark, scratch)
    again.create("numbers", spark.range(1).schema)
    assert again.read("numbers").count() == 7


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_split_reads_return_every_row_once(spark, scratch, parts):
    store = _store(spark, scratch)
    rows = spark.range(-30, 200).withColumn("at", F.when(F.col("id") % 7 != 0, F.col("id")))
    store.append(rows, "numbers")
    back = store.read("numbers", "at", 0, 120, parts)
    assert sorted(r["id"] for r in back.collect()) == list(range(-30, 200))


def test_reading_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        _store(spark, scratch).read("nowhere", "id", 0, 10, 3)


def test_database_reads_can_be_split():
    from unittest.mock import MagicMock

    from callscope.sinks.tables import JdbcTables

    # A stand-in for the session: only the options that reach Spark's reader are checked.
    session = MagicMock()
    JdbcTables(session, "jdbc:made-up", {"user": "u"}).read("calls", "src_offset", 0, 900, 3)
    conditions = ["(src_offset < 300 OR src_offset IS NULL)", "src_offset >= 300 AND src_offset < 600", "src_offset >= 600"]
    session.read.jdbc.assert_called_once_with("jdbc:made-up", "calls", predicates=conditions, properties={"user": "u"})
