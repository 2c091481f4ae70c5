"""The stored baseline: validate it once and attach it as a constant.

The baseline table is meant to hold exactly one mean. It is read once, checked, and its value
enters the plan as a literal. That keeps the charge side free of any join, lets the optimizer
fold the band edges, and pins the value for the whole run of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.measures import share_edges


class BaselineError(ValueError):
    """The stored baseline is missing, ambiguous or unusable."""


def baseline_value(
    baseline: DataFrame, column: str = "avg_value", allow_negative: bool = False, allow_null: bool = False
) -> float | None:
    """The one stored mean, or an error naming what is wrong with the table.

    The table is summarised by one aggregate, so only a single row reaches the driver whatever
    the table's size.
    """
    summary = baseline.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(column)).alias("values"),
        F.max(F.col(column)).alias("value"),
    ).first()
    rows, values, value = summary["rows"], summary["values"], summary["value"]
    if rows == 0:
        raise BaselineError("the baseline table is empty; expected exactly one row")
    if rows > 1:
        raise BaselineError(f"the baseline table holds {rows} rows; expected exactly one")
    if (values == 0 or value is None) and allow_null:
        return None
    if values == 0 or value is None:
        raise BaselineError("the baseline value is NULL")
    if not allow_negative and value < 0:
        raise BaselineError(f"the baseline value {value} is negative, which would swap the band edges")
    return float(value)


def validated_baseline(baseline: DataFrame, column: str = "avg_value") -> DataFrame:
    """The baseline table itself, after the one-row check."""
    value = baseline_value(baseline, column)
    return baseline.sparkSession.range(1).select(F.lit(value).cast("double").alias(column))


def with_baseline(df: DataFrame, value: float, name: str = "avg_value") -> DataFrame:
    """Every row of ``df`` with the baseline attached as a column."""
    return df.withColumn(name, F.lit(float(value)).cast("double"))


def above(df: DataFrame, charge: str, value: float, factor: float = 1.2) -> DataFrame:
    """Rows whose charge is above ``value * factor``."""
    return df.filter(F.col(charge) > F.lit(value * factor))


def below(df: DataFrame, charge: str, value: float, factor: float = 0.8) -> DataFrame:
    """Rows whose charge is below ``value * factor``."""
    return df.filter(F.col(charge) < F.lit(value * factor))


def within(df: DataFrame, charge: str, value: float, low: float = 0.8, high: float = 1.2) -> DataFrame:
    """Rows whose charge lies from ``value * low`` to ``value * high``, both edges included."""
    lower, upper = share_edges(value, low, high)
    c = F.col(charge)
    return df.filter((c >= F.lit(lower)) & (c <= F.lit(upper)))
