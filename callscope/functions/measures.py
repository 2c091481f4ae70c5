"""The measure each feed carries, its parse outcome, and the labels derived from it.

calls:      field 0 is the number of daytime calls, a lenient 32-bit integer.
chargedata: field 0 is the daytime charge, a lenient double.
churn:      the whole payload is the churn flag, exactly 'True' or 'False'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.functions.numbers import has_int_form, lenient_double, lenient_int
from callscope.functions.payload import measure_text, payload_text
from callscope.schemas import CALLS_TOPIC, CHARGE_TOPIC, CHURN_TOPIC

DEFAULT_QUOTA = 1000

# Exact payloads of the churn flag.
CHURNED_PAYLOAD = "True"
RETAINED_PAYLOAD = "False"

# Header lines of the exported files, sent as messages by the producer, per topic.
HEADER_LINES = {CALLS_TOPIC: "Total day calls", CHARGE_TOPIC: "Total day charge", CHURN_TOPIC: "Churn"}

# Band labels around a baseline; they sort in this order by byte value.
ABOVE = "Above avg"
UNDER = "Under avg"
WITHIN = "in avg"

# The fixed mean daytime charge the band report compares against, and the band tolerance.
FIXED_BASELINE = 30.515905511811063
TOLERANCE = 0.2

# Parse outcomes of a record, as reported by the validation and quarantine jobs.
NULL_PAYLOAD = "null_payload"
PARSED = "parsed"
EMPTY = "empty"
HEADER = "header"
OUT_OF_RANGE = "out_of_range"
MALFORMED = "malformed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Column holding the trimmed field 0 while a feed is parsed.
MEASURE_COLUMN = "_measure"


def with_measure(feed, value: str = "value"):
    """``feed`` with the trimmed field 0 of its payload as a column of its own.

    Parsing then reads that column instead of decoding and trimming the payload again in each
    branch of the parser; Spark keeps the two projections apart because the text is reused.
    """
    return feed.withColumn(MEASURE_COLUMN, measure_text(value))


def daytime_calls(value: Column | str = "value") -> Column:
    """Daytime calls of a calls record: lenient int of the trimmed field 0."""
    return lenient_int(measure_text(value))


def daytime_charge(value: Column | str = "value") -> Column:
    """Daytime charge of a chargedata record: lenient double of the trimmed field 0."""
    return lenient_double(measure_text(value))


def remaining(calls: Column | str, quota: int = DEFAULT_QUOTA) -> Column:
    """Calls left of the quota; negative when over it, NULL on NULL or 32-bit overflow."""
    return F.try_subtract(F.lit(int(quota)), _col(calls))


def is_flag(value: Column | str, payload: str) -> Column:
    """True when the decoded payload equals ``payload`` exactly (NULL for a NULL payload)."""
    return payload_text(value) == F.lit(payload)


def flag(value: Column | str, payload: str) -> Column:
    """1 when the decoded payload equals ``payload`` exactly, otherwise 0, also for NULL."""
    return F.when(is_flag(value, payload), F.lit(1)).otherwise(F.lit(0))


def churn_flag(value: Column | str = "value") -> Column:
    """The churn flag as a boolean: true for 'True', false for 'False', NULL otherwise."""
    text = payload_text(value)
    return F.when(text == CHURNED_PAYLOAD, F.lit(True)).when(text == RETAINED_PAYLOAD, F.lit(False))


def usable(topic: str, value: Column | str = "value", field0: Column | None = None) -> Column:
    """True when a record of ``topic`` carries a measure; never NULL."""
    if field0 is None:
        field0 = measure_text(value)
    if topic == CALLS_TOPIC:
        measure = lenient_int(field0).isNotNull()
    elif topic == CHARGE_TOPIC:
        measure = lenient_double(field0).isNotNull()
    elif topic == CHURN_TOPIC:
        measure = churn_flag(value).isNotNull()
    else:
        raise ValueError(f"unknown topic {topic!r}")
    return F.coalesce(measure, F.lit(False))


def parse_outcome(topic: str, value: Column | str = "value", field0: Column | None = None) -> Column:
    """The first outcome that applies: null_payload, parsed, empty, header, else malformed."""
    v = _col(value)
    text = payload_text(v)
    if field0 is None:
        field0 = measure_text(v)
    return (
        F.when(v.isNull(), F.lit(NULL_PAYLOAD))
        .when(usable(topic, v, field0), F.lit(PARSED))
        .when(text == F.lit(""), F.lit(EMPTY))
        .when(field0 == F.lit(HEADER_LINES[topic]), F.lit(HEADER))
        .otherwise(F.lit(MALFORMED))
    )


def calls_rejection(value: Column | str = "value", field0: Column | None = None) -> Column:
    """Why a calls record is unusable, the first that applies; NULL when it is usable."""
    v = _col(value)
    if field0 is None:
        field0 = measure_text(v)
    return (
        F.when(v.isNull(), F.lit(NULL_PAYLOAD))
        .when(lenient_int(field0).isNotNull(), F.lit(None).cast("string"))
        .when(field0 == F.lit(""), F.lit(EMPTY))
        .when(field0 == F.lit(HEADER_LINES[CALLS_TOPIC]), F.lit(HEADER))
        .when(has_int_form(field0), F.lit(OUT_OF_RANGE))
        .otherwise(F.lit(MALFORMED))
    )


def charge_rejection(value: Column | str = "value", field0: Column | None = None) -> Column:
    """Why a chargedata record is unusable, the first that applies; NULL when it is usable."""
    v = _col(value)
    if field0 is None:
        field0 = measure_text(v)
    return (
        F.when(v.isNull(), F.lit(NULL_PAYLOAD))
        .when(lenient_double(field0).isNotNull(), F.lit(None).cast("string"))
        .when(field0 == F.lit(""), F.lit(EMPTY))
        .when(field0 == F.lit(HEADER_LINES[CHARGE_TOPIC]), F.lit(HEADER))
        .otherwise(F.lit(MALFORMED))
    )


def _edge(baseline: float | Column) -> float | Column:
    if isinstance(baseline, Column):
        return baseline
    return float(baseline)


def band_label(
    charge: Column | str,
    baseline: float | Column = FIXED_BASELINE,
    tolerance: float = TOLERANCE,
    null_label: str | None = UNDER,
) -> Column:
    """'Above avg' over m + m*t, 'in avg' from m - m*t to m + m*t inclusive, else 'Under avg'.

    A NULL charge gets ``null_label``; a NaN charge is 'Above avg'.
    """
    c = _col(charge)
    m = _edge(baseline)
    upper = m + m * tolerance
    lower = m - m * tolerance
    null_value = F.lit(null_label).cast("string")
    return (
        F.when(c.isNull(), null_value)
        .when(c > upper, F.lit(ABOVE))
        .when((c >= lower) & (c <= upper), F.lit(WITHIN))
        .otherwise(F.lit(UNDER))
    )


def share_edges(baseline: float | Column, low: float = 0.8, high: float = 1.2):
    """The below and above edges of the share bands: m*0.8 and m*1.2."""
    m = _edge(baseline)
    return m * low, m * high
