"""Each query against the DuckDB statement of its result, at sf0.01 and on the odd-rows copy."""

import collections
import glob
import math
import os

import duckdb
import pytest

from callscope.plans import charges, records
from callscope.streaming import jobs
from tests.conftest import data_root

# Queries that read the stored baseline; the odd-rows copy stores a NULL there, so they must fail.
BASELINE_CASES = {
    "baseline_lookup": (charges.baseline_lookup_job, charges.BASELINE_VALUE_SQL),
    "baseline_join": (charges.baseline_join_job, charges.CHARGES_WITH_BASELINE_SQL),
    "charges_above": (charges.charges_above_job, charges.CHARGES_ABOVE_SQL),
    "charges_below": (charges.charges_below_job, charges.CHARGES_BELOW_SQL),
    "charges_within": (charges.charges_within_job, charges.CHARGES_WITHIN_SQL),
    "charge_shares": (charges.charge_shares_job, charges.CHARGE_SHARES_SQL),
    "charge_shares_vs_stored_mean": (jobs.charge_shares_vs_stored_mean_job, charges.CHARGE_SHARES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 7)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def _same(spark, folder, job, sql):
    got = collections.Counter(tuple(_norm(x) for x in r) for r in job(spark, folder).collect())
    want = collections.Counter(tuple(_norm(x) for x in r) for r in _duck(folder).execute(sql).fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.mark.parametrize("name", sorted(BASELINE_CASES))
def test_baseline_query_matches_sql(spark, name):
    job, sql = BASELINE_CASES[name]
    _same(spark, os.path.join(data_root(), "sf0.01"), job, sql)


@pytest.mark.parametrize("name", sorted(BASELINE_CASES))
def test_null_baseline_fails(spark, name):
    job, _ = BASELINE_CASES[name]
    with pytest.raises(ValueError, match="NULL"):
        job(spark, os.path.join(data_root(), "odd")).collect()


def test_sorted_band_output(spark):
    rows = charges.charge_bands_job(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert [r["band"] for r in rows] == sorted(r["band"] for r in rows)
