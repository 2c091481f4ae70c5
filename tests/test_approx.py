"""Sketch-based queries stay within their stated error of the exact answer."""

import os

import duckdb

from callscope.plans import charges
from callscope.plans.sql_parts import CHARGE
from tests.conftest import data_root


def _duck(folder):
    con = duckdb.connect()
    for t in ("call_msgs", "charge_msgs", "churn_msgs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_charge_quartiles_within_rank_error(spark):
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root(), sf)
        row = charges.charge_quantiles_approx_job(spark, folder).first()
        values = sorted(
            v for (v,) in _duck(folder).execute(f"SELECT {CHARGE} FROM charge_msgs").fetchall()
            if v is not None and v == v
        )
        n = len(values)
        assert row["p25"] <= row["p50"] <= row["p75"]
        for q, got in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert got in values
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
