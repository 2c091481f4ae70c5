"""Edge cases of payload decoding and lenient parsing, in both error modes."""

import math

from pyspark.sql import functions as F

from callscope.functions import numbers
from callscope.functions.measures import charge_rejection
from callscope.plans import calls, charges, churn, records
from tests.feeds import feed

CALLS_CASES = [
    ("Total day calls", None, None),
    ("110", 110, 890),
    ("0", 0, 1000),
    ("1000", 1000, 0),
    ("1200", 1200, -200),
    (" 98 ", 98, 902),
    ("71;x;y", 71, 929),
    ("12.7", 12, 988),
    ("-12.7", -12, 1012),
    (".5", 0, 1000),
    ("+7", 7, 993),
    ("12\r", 12, 988),
    ("", None, None),
    (";5", None, None),
    (None, None, None),
    ("2147483648", None, None),
    ("-2147483648", -2147483648, None),
    ("1e2", None, None),
    ("0x10", None, None),
    ("1_000", None, None),
    ("30,5", None, None),
    ("n/a", None, None),
    ("1d", None, None),
]


def test_lenient_calls_and_remaining(spark, ansi):
    df = feed(spark, "calls", [c[0] for c in CALLS_CASES])
    got = {r["src_offset"]: (r["total_day_calls"], r["remaining_calls"]) for r in calls.remaining_calls(df).collect()}
    for i, (_, want_calls, want_left) in enumerate(CALLS_CASES):
        assert got[i] == (want_calls, want_left), CALLS_CASES[i]


CHARGE_CASES = [
    ("39.75", 39.75, "Under avg"),
    ("40", 40.0, "in avg"),
    ("50;a", 50.0, "in avg"),
    ("60", 60.0, "in avg"),
    ("60.25", 60.25, "Above avg"),
    ("3.040e+01", 30.4, "Under avg"),
    ("-12.30", -12.3, "Under avg"),
    (" 45.5\r", 45.5, "in avg"),
    ("Total day charge", None, "Under avg"),
    ("", None, "Under avg"),
    ("30,5", None, "Under avg"),
    ("--", None, "Under avg"),
    ("0x1p3", None, "Under avg"),
    ("1d", None, "Under avg"),
    (None, None, "Under avg"),
]


def test_lenient_charges_and_labels(spark, ansi):
    df = feed(spark, "chargedata", [c[0] for c in CHARGE_CASES])
    got = {r["src_offset"]: (r["charge"], r["band"]) for r in charges.charge_band_labels(df, 50.0).collect()}
    for i, (_, want_charge, want_band) in enumerate(CHARGE_CASES):
        assert got[i] == (want_charge, want_band), CHARGE_CASES[i]


def test_special_doubles(spark, ansi):
    df = feed(spark, "chargedata", ["NaN", "Infinity", "-Infinity", "inf", "nan;x"])
    got = [r["total_day_charge"] for r in records.lenient_double(df).orderBy("src_offset").collect()]
    assert math.isnan(got[0]) and math.isnan(got[4])
    assert got[1:4] == [math.inf, -math.inf, math.inf]
    labels = [r["band"] for r in charges.charge_band_labels(df, 50.0).orderBy("src_offset").collect()]
    assert labels[0] == "Above avg"


def test_fixed_mean_edges_and_counts(spark):
    df = feed(spark, "chargedata", [c[0] for c in CHARGE_CASES[:5]] + ["Total day charge", "", "30,5"])
    bands = [tuple(r) for r in charges.charge_bands(df, 50.0).collect()]
    assert bands == [("Above avg", 1), ("Under avg", 4), ("in avg", 3)]
    assert charges.average_charge(df).first()["avg_value"] == 50.0


def test_shares_around_baseline(spark):
    df = feed(spark, "chargedata", [c[0] for c in CHARGE_CASES[:5]] + ["Total day charge", "", "30,5"])
    base = spark.createDataFrame([(50.0,)], "avg_value double")
    row = charges.charge_shares(df, base).first()
    assert (row["above_count"], row["below_count"], row["within_count"]) == (1, 1, 3)
    assert (row["above_pct"], row["below_pct"], row["within_pct"]) == (20.0, 20.0, 60.0)


def test_churn_exact_match(spark, ansi):
    payloads = ["Churn", "True", "False", "False", "true", "True ", "True;1", "False\r", "", None, "TRUE", "1"]
    df = feed(spark, "churn", payloads)
    row = churn.churn_counts(df).first()
    assert (row["churned"], row["retained"]) == (1, 2)
    flags = churn.churn_flags(df).collect()
    assert all(r["is_true"] + r["is_false"] <= 1 for r in flags)
    assert all(r["is_true"] is not None and r["is_false"] is not None for r in flags)


def test_empty_inputs(spark):
    empty = feed(spark, "churn", [])
    assert tuple(churn.churn_counts(empty).first()) == (None, None)
    assert charges.average_charge(empty).first()["avg_value"] is None
    assert charges.charge_bands(empty).count() == 0
    base = spark.createDataFrame([(50.0,)], "avg_value double")
    row = charges.charge_shares(empty, base).first()
    assert tuple(row) == (0, 0, 0, None, None, None)


def test_decode_split_and_first_field(spark):
    # The last payload is deliberately invalid UTF-8, made up for the test.
    payloads = ["5;;", ";5", "", "a;b\r", None, b"ok\xff"]
    df = feed(spark, "calls", payloads)
    fields = [r["fields"] for r in records.split_fields(df).orderBy("src_offset").collect()]
    assert fields[:5] == [["5", "", ""], ["", "5"], [""], ["a", "b\r"], None]
    first = [r["field0"] for r in records.field_at(df).orderBy("src_offset").collect()]
    assert first[:5] == ["5", "", "", "a", None]
    text = [r["payload"] for r in records.decode_payload(df).orderBy("src_offset").collect()]
    assert text[5] == "ok�"
    for f, p in zip(fields[:4], payloads[:4]):
        assert ";".join(f) == p


def test_parse_outcomes_and_quarantine_reasons(spark):
    df = feed(spark, "calls", ["100", None, "", "Total day calls", "2147483648", "abc", " 7 "])
    reasons = [r["reason"] for r in calls.classify_calls(df).orderBy("src_offset").collect()]
    assert reasons == [None, "null_payload", "empty", "header", "out_of_range", "malformed", None]
    charge_df = feed(spark, "chargedata", ["1.5", None, " ", "Total day charge", "30,5"])
    reasons = [r["reason"] for r in charges.classify_charges(charge_df).orderBy("src_offset").collect()]
    assert reasons == [None, "null_payload", "empty", "header", "malformed"]


def test_no_python_in_parsing_plan(spark):
    df = feed(spark, "calls", ["1"])
    plan = calls.remaining_calls(df).select(F.col("remaining_calls"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_column_helpers(spark):
    from callscope.operators.columns import with_flags, with_ordinal, with_remaining

    df = feed(spark, "churn", ["True", "False", "x"], offsets=[5, 1, 3])
    flagged = with_flags(df, "value", {"is_true": "True", "is_false": "False"})
    assert [(r["is_true"], r["is_false"]) for r in flagged.orderBy("src_offset").collect()] == [(0, 1), (0, 0), (1, 0)]
    ordered = with_ordinal(df, width=2).orderBy("customer_id").collect()
    assert [(r["customer_id"], r["src_offset"]) for r in ordered] == [(1, 1), (2, 3), (3, 5)]
    numbers = spark.createDataFrame([(10,), (None,), (-2147483648,)], "c int")
    assert [r["remaining_calls"] for r in with_remaining(numbers, "c").collect()] == [990, None, None]


def test_a_line_separator_after_a_number_makes_it_malformed(spark):
    # Made up for the test: characters that a pattern's end anchor may skip.
    texts = spark.createDataFrame([(f"12{end}",) for end in ("\u0085", "\u2028", "")], "t string")
    rows = texts.select(numbers.lenient_int("t"), numbers.lenient_double("t"), charge_rejection(F.encode("t", "utf-8"))).collect()
    assert [tuple(r) for r in rows] == [(None, None, "malformed"), (None, None, "malformed"), (12, 12.0, None)]


def test_payloads_that_decode_alike_are_one_spelling(spark):
    values = spark.createDataFrame([(bytearray(b"\xff"),), (bytearray(b"\xfe"),), (bytearray(b"True"),)], "value binary")
    rows = churn.churn_payload_spellings(values).collect()
    assert sorted(r.records for r in rows) == [1, 2]
