"""The column parsers against a plain-Python statement of the same rules, on generated text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from callscope.plans import calls, charges, records
from tests.feeds import feed

EDGE = " \t\n\x0b\f\r"


def expected_calls(payload):
    if payload is None:
        return None
    t = payload.split(";", 1)[0].strip(EDGE)
    m = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", t)
    if not m or (m.group(2) == "" and m.group(3) is None):
        return None
    value = int(m.group(1) + "0" + m.group(2))
    return value if -(2**31) <= value < 2**31 else None


def expected_charge(payload):
    if payload is None:
        return None
    t = payload.split(";", 1)[0].strip(EDGE)
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    low = t.lower()
    if low in ("nan", "+nan", "-nan"):
        return math.nan
    if low in ("inf", "+inf", "infinity", "+infinity"):
        return math.inf
    if low in ("-inf", "-infinity"):
        return -math.inf
    return None


PIECES = st.sampled_from(
    ["", "0", "7", "12", "999", "2147483647", "2147483648", "-", "+", ".", "5", "e", "E", "3", ";", " ", "\r",
     "\t", ",", "x", "nan", "Inf", "1_0", "00", "-2147483648", "d"]
)
PAYLOADS = st.lists(st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join)), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None)
@given(payloads=PAYLOADS)
def test_lenient_int_matches_rule(spark, payloads):
    rows = records.lenient_int(feed(spark, "calls", payloads)).orderBy("src_offset").collect()
    assert [r["total_day_calls"] for r in rows] == [expected_calls(p) for p in payloads]


@settings(max_examples=25, deadline=None)
@given(payloads=PAYLOADS)
def test_lenient_double_matches_rule(spark, payloads):
    rows = records.lenient_double(feed(spark, "chargedata", payloads)).orderBy("src_offset").collect()
    for r, p in zip(rows, payloads):
        want, got = expected_charge(p), r["total_day_charge"]
        assert (got is None and want is None) or (math.isnan(want) and math.isnan(got)) or got == want, p


@settings(max_examples=15, deadline=None)
@given(payloads=PAYLOADS)
def test_counts_add_up(spark, payloads):
    call_feed = feed(spark, "calls", payloads)
    for r in calls.remaining_calls(call_feed).collect():
        if r["total_day_calls"] is not None and r["remaining_calls"] is not None:
            assert r["total_day_calls"] + r["remaining_calls"] == 1000
    charge_feed = feed(spark, "chargedata", payloads)
    assert sum(r["customers"] for r in charges.charge_bands(charge_feed).collect()) == len(payloads)
    base = spark.createDataFrame([(30.0,)], "avg_value double")
    row = charges.charge_shares(charge_feed, base).first()
    # NaN sorts above every number, so a NaN charge counts as above the band.
    readable = [v for v in (expected_charge(p) for p in payloads) if v is not None]
    assert row["above_count"] + row["below_count"] + row["within_count"] == len(readable)
