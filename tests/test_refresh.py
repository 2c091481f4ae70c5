"""Result tables that continue from run to run, also in new processes, and the history of churn."""

import csv
import datetime as dt
import glob
import os
import random
import subprocess
import sys

import pytest

from callscope.schemas import  CHURN_TOPIC, FEED_TABLES
from callscope.sinks.tables import CatalogTables
from callscope.sources.feeds import table_path
from callscope.streaming import churn_history
from tests.feeds import T0, feed


def _land(df, folder, topic):
    df.write.mode("append").parquet(table_path(folder, FEED_TABLES[topic]))


def _refresh(work, run):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    command = [sys.executable, "-m", "callscope", "streaming.refresh.results_refresh_job", f"{work}/landing", "--space", f"{work}/space"]
    done = subprocess.run([*command, "--out", f"{work}/{run}", "--format", "csv"], capture_output=True, text=True, env=env, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    rows = [row for path in glob.glob(f"{work}/{run}/*.csv") for row in csv.DictReader(open(path))]
    assert len(rows) == 1
    return {name: float(value) for name, value in rows[0].items()}


@pytest.fixture(scope="module")
def churn_records():
    """Made-up flags of three subscribers, one of them busy, with equal times, copies and unusable payloads."""
    draw = random.Random(4)
    rows = []
    for offset in range(160):
        key = draw.choice(["S1", "S1", "S1", "S2", "S3", None])
        payload = draw.choice(["True", "False", "False", "true", None])
        rows.append((key, payload, offset, T0 + dt.timedelta(minutes=draw.randrange(90))))
    return rows + rows[:20]


def _feed(spark, rows):
    keys, payloads, offsets, times = zip(*rows)
    return feed(spark, CHURN_TOPIC, payloads, keys=keys, offsets=offsets, times=times)


def _expected(rows):
    latest = {}
    for key, payload, offset, at in sorted(rows, key=lambda r: r[2]):
        if key and payload in ("True", "False"):
            latest[key, at] = payload == "True"
    out = []
    for (key, at), churned in sorted(latest.items()):
        if out and out[-1][0] == key:
            if out[-1][3] == churned:
                continue
            out[-1][2] = at
        out.append([key, at, None, churned])
    return [tuple(r) for r in out]


@pytest.mark.parametrize("seed, slice_rows", [(1, None), (2, 5)])
def test_periods_depend_on_the_records_only(spark, scratch, churn_records, seed, slice_rows):
    store = CatalogTables(spark, f"h_{os.path.basename(scratch).replace('-', '_')}", f"{scratch}/tables")
    store.create("periods", churn_history.PERIODS_SCHEMA)
    rows = list(churn_records)
    random.Random(seed).shuffle(rows)
    batches = [rows[:70], rows[70:75], rows[75:]]
    for batch in [*batches, batches[1]]:
        churn_history.correct_periods(store, "periods", _feed(spark, batch), slice_rows)
    assert sorted(tuple(r) for r in store.read("periods").collect()) == _expected(churn_records)


def test_a_crash_between_flags_and_periods_loses_nothing(spark, scratch, churn_records, monkeypatch):
    store = CatalogTables(spark, f"h_{os.path.basename(scratch).replace('-', '_')}", f"{scratch}/tables")
    store.create("periods", churn_history.PERIODS_SCHEMA)
    churn_history.correct_periods(store, "periods", _feed(spark, churn_records[:60]))
    with monkeypatch.context() as broken:
        broken.setattr(store, "replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            churn_history.correct_periods(store, "periods", _feed(spark, churn_records[60:]))
    assert sorted(tuple(r) for r in store.read("periods").collect()) == _expected(churn_records[:60])
    churn_history.correct_periods(store, "periods", _feed(spark, churn_records[60:]))
    assert sorted(tuple(r) for r in store.read("periods").collect()) == _expected(churn_records)
