"""Running totals survive a restart in a new driver process."""

import json
import os
import subprocess
import sys

from callscope.schemas import CHURN_TOPIC, FEED_TABLES
from callscope.sources.feeds import table_path
from tests.feeds import feed

RUN = """
import json, sys
from pyspark.sql import SparkSession
from callscope.sinks.tables import CatalogTables
from callscope.sources.feeds import read_feed_stream
from callscope.streaming.jobs import churn_totals_to_table
work = sys.argv[1]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
store = CatalogTables(spark, "usage", work + "/tables")
churn_totals_to_table(read_feed_stream(spark, work + "/landing", "churn"), store, work + "/ck")
print("TOTALS", json.dumps(list(store.read("churn_counts").first())))
"""


def _run(work):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run([sys.executable, "-c", RUN, work], capture_output=True, text=True, env=env, timeout=600)
    lines = [line for line in done.stdout.splitlines() if line.startswith("TOTALS ")]
    assert lines, done.stderr[-2000:]
    return json.loads(lines[-1][len("TOTALS "):])


def test_totals_continue_in_a_new_process(spark, scratch):
    landing = table_path(f"{scratch}/landing", FEED_TABLES[CHURN_TOPIC])
    feed(spark, CHURN_TOPIC, ["True", "False", "x"]).write.mode("append").parquet(landing)
    assert _run(scratch) == [1, 1]
    feed(spark, CHURN_TOPIC, ["False", "True", "True"], offsets=[3, 4, 5]).write.mode("append").parquet(landing)
    assert _run(scratch) == [3, 2]
    assert _run(scratch) == [3, 2]
