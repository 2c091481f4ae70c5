"""Global and grouped aggregates. All are algebraic, so Spark combines them map-side
(partial aggregation) before any shuffle, and a hot key costs one partial row per task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.measures import share_edges

SHARE_COUNTS = ["above_count", "below_count", "within_count"]


def flag_totals(df: DataFrame, **flags: str) -> DataFrame:
    """One row: the sum of each flag column, named by keyword; NULL on empty input."""
    return df.agg(*[F.sum(F.col(src)).cast("bigint").alias(name) for name, src in flags.items()])


def mean_of(df: DataFrame, column: str, name: str = "avg_value") -> DataFrame:
    """One row: the mean of the non-NULL values; NULL when there are none."""
    return df.agg(F.avg(F.col(column)).alias(name))


def count_by(df: DataFrame, key: str | Column, name: str = "customers") -> DataFrame:
    """One row per distinct key, NULL included, with its row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def share_counts(charge: Column, value: float | Column, low: float = 0.8, high: float = 1.2) -> list[Column]:
    """Aggregate expressions counting charges above, below and within the share band."""
    lower, upper = share_edges(value, low, high)
    return [
        F.count_if(charge > upper).alias("above_count"),
        F.count_if(charge < lower).alias("below_count"),
        F.count_if((charge >= lower) & (charge <= upper)).alias("within_count"),
    ]


def with_percentages(counts: DataFrame, names: list[str] = SHARE_COUNTS) -> DataFrame:
    """Adds ``<band>_pct`` = 100 * count / sum of the counts, NULL when the sum is 0."""
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    pcts = [F.try_divide(F.lit(100.0) * F.col(n), total).alias(n.replace("_count", "_pct")) for n in names]
    return counts.select(*[F.col(n) for n in counts.columns], *pcts)


def band_shares(df: DataFrame, charge: str, value: float | Column) -> DataFrame:
    """One row of above/below/within counts around ``value`` and their percentages."""
    return with_percentages(df.agg(*share_counts(F.col(charge), value)))
