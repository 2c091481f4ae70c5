"""The command-line runner resolves job paths and writes results."""

import os

import pytest

from callscope.__main__ import main, resolve
from tests.conftest import data_root


def test_resolve_accepts_only_job_paths():
    from callscope.plans import churn

    assert resolve("plans.churn.churn_counts_job") is churn.churn_counts_job
    for bad in ("nope", "plans.churn.churn_counts", "plans.churn"):
        with pytest.raises(SystemExit):
            resolve(bad)


def test_writes_the_whole_result(spark, scratch):
    out = os.path.join(scratch, "bands")
    main(["plans.charges.charge_bands_job", os.path.join(data_root(), "sf0.01"), "--out", out, "--format", "csv"])
    rows = spark.read.option("header", True).csv(out).collect()
    assert sorted(r["band"] for r in rows) == ["Above avg", "Under avg", "in avg"]
