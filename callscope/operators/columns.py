"""DataFrame helpers that add the derived usage columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callscope.functions.measures import DEFAULT_QUOTA, flag, remaining
from callscope.operators.ordered import DEFAULT_BUCKET_WIDTH, number_rows


def with_remaining(df: DataFrame, used: str, quota: int = DEFAULT_QUOTA, name: str = "remaining_calls") -> DataFrame:
    """Adds ``name`` = quota minus ``used``: not clamped, NULL on NULL or 32-bit overflow."""
    return df.withColumn(name, remaining(used, quota))


def with_flags(df: DataFrame, value: str, labels: dict[str, str]) -> DataFrame:
    """Adds one 0/1 column per entry of ``labels`` (column name -> exact payload)."""
    for name, payload in labels.items():
        df = df.withColumn(name, flag(value, payload))
    return df


def with_ordinal(
    df: DataFrame,
    order_by: tuple[str, str] = ("src_partition", "src_offset"),
    name: str = "customer_id",
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Adds ``name`` = 1..n in (group, position) arrival order, computed without a global sort.

    Rows with equal group and position must be identical copies, as records of a feed are.
    """
    group, position = order_by
    carry = tuple(c for c in df.columns if c not in (group, position))
    return number_rows(df, [group], position, name, width, carry=carry)
