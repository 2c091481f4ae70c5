"""Slices of time change no result, and no window holds all records of a bulk line."""

import os

import pytest

from callscope.plans import histories
from callscope.schemas import CALLS_TOPIC, CHARGE_TOPIC, CHURN_TOPIC
from callscope.sources.feeds import read_baseline_history, read_feed
from tests.conftest import data_root

QUERIES = {
    "charge_jumps": lambda read, means, **k: histories.charge_jumps(read(CHARGE_TOPIC), **k),
    "quota_run_out": lambda read, means, **k: histories.quota_run_out(read(CALLS_TOPIC), **k),
    "billed_calls": lambda read, means, **k: histories.billed_calls(read(CALLS_TOPIC), read(CHARGE_TOPIC), **k),
    "charge_shares_over_time": lambda read, means, **k: histories.charge_shares_over_time(read(CHARGE_TOPIC), means, **k),
    "retention_curve": lambda read, means, **k: histories.retention_curve(read(CHARGE_TOPIC), read(CHURN_TOPIC), **k),
}


def _rounded(df):
    return sorted((tuple(round(x, 7) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder, slice_rows", [("sf0.001", 3), ("odd", 11)])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_short_slices_give_the_same_result(spark, name, folder, slice_rows):
    path = os.path.join(data_root(), folder)

    def query(**options):
        return QUERIES[name](lambda topic: read_feed(spark, path, topic), read_baseline_history(spark, path), **options)

    whole = _rounded(query())
    assert whole
    assert _rounded(query(slice_rows=slice_rows)) == whole


def test_record_windows_are_cut_by_slice(spark):
    path = os.path.join(data_root(), "sf0.001")
    jumps = histories.charge_jumps(read_feed(spark, path, CHARGE_TOPIC))
    plan = jumps._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # Only sums of slices are ordered over a whole key.
    assert windows and all("_slice" in line for line in windows)
