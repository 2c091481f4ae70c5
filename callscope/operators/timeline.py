"""Work on each key's records in order of time, without one task per key.

A window over all records of a subscriber puts a bulk line, which may send a third of a topic, into
one task. Here the records of such a key are cut into slices of time, each with its own window. What
a slice needs from the others (a sum, or the last value seen) comes from one row per slice. All other
keys are one slice, so their records are only shuffled and sorted once.

A key is cut if it has more than a hundred-thousandth of all records (and some thousands at least).
There are fewer than a hundred thousand such keys, so their list can be sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A slice holds about this share of all records, and no key with fewer than so many is cut.
SHARES, LEAST_SLICE = 100_000, 1 << 12
_SLICE, _CUT = "_slice", "_cut"


def _sliced(df: DataFrame, keys: list[str], ts: str, slice_rows: int | None, counted: DataFrame | None) -> DataFrame:
    """``df`` with the slice of each record, and whether its key has several."""
    micros = F.unix_micros(F.col(ts))
    per_key = (df if counted is None else counted).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(micros).alias("_from"), F.max(micros).alias("_to")
    )
    if slice_rows is None:
        most = F.greatest(F.lit(LEAST_SLICE), (per_key.agg(F.sum("_n")).scalar() / SHARES).cast("bigint"))
    else:
        most = F.lit(slice_rows)
    long_keys = per_key.withColumn("_most", most).where("_n > _most")
    long_keys = long_keys.select(*keys, "_from", F.expr("(_to - _from) div (_n div _most + 1) + 1").alias("_width"))
    rows = df.join(F.broadcast(long_keys), keys, "left").withColumn(_CUT, F.col("_width").isNotNull())
    return rows.withColumn(_SLICE, F.coalesce(F.expr(f"(unix_micros(`{ts}`) - _from) div _width"), F.lit(0))).drop("_from", "_width")


def with_earlier_sums(
    df: DataFrame, keys: list[str], order: list[str], sums: dict[str, str],
    slice_rows: int | None = None, counted: DataFrame | None = None,
) -> DataFrame:
    """Adds each sum (name -> column) over the key's records before this one; NULL for the first.

    ``order`` begins with a timestamp and must tell a key's records apart. ``counted`` may give the
    rows that ``df`` was distilled from, to find long keys without computing ``df`` twice.
    ``slice_rows`` sets the records above which a key is cut.
    """
    rows = _sliced(df, keys, order[0], slice_rows, counted)
    inside = Window.partitionBy(*keys, _SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.where(_CUT).groupBy(*keys, _SLICE).agg(*[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    carried = slices.select(*keys, _SLICE, *[F.sum(f"_{n}").over(earlier).alias(f"_{n}") for n in sums])
    for name, column in sums.items():
        rows = rows.withColumn(name, F.sum(column).over(inside))
    rows = rows.join(carried, [*keys, _SLICE], "left")
    for name in sums:
        both = F.col(name) + F.col(f"_{name}")
        rows = rows.withColumn(name, F.coalesce(both, F.col(name), F.col(f"_{name}"))).drop(f"_{name}")
    return rows.drop(_SLICE, _CUT)


def with_nearest(
    df: DataFrame, keys: list[str], order: list[str], value: str, name: str, following: bool = False,
    itself: bool = True, slice_rows: int | None = None, counted: DataFrame | None = None,
) -> DataFrame:
    """Adds ``name``: the nearest ``value`` that isn't NULL at or before the record, by ``order``.

    With ``following`` it is the nearest at or after the record. Without ``itself`` the record's own
    value doesn't count. NULL where there is none.
    """
    rows = _sliced(df, keys, order[0], slice_rows, counted)

    def far_to_near(column: str) -> Column:
        return F.desc(column) if following else F.asc(column)

    last_row = Window.currentRow if itself else -1
    inside = Window.partitionBy(*keys, _SLICE).orderBy(*map(far_to_near, order)).rowsBetween(Window.unboundedPreceding, last_row)
    passed = Window.partitionBy(*keys).orderBy(far_to_near(_SLICE)).rowsBetween(Window.unboundedPreceding, -1)
    nearest = F.min_by if following else F.max_by
    known = rows.where(F.col(_CUT) & F.col(value).isNotNull()).groupBy(*keys, _SLICE).agg(nearest(value, F.struct(*order)).alias("_of_slice"))
    slices = rows.where(_CUT).groupBy(*keys, _SLICE).agg(F.count(F.lit(1))).join(known, [*keys, _SLICE], "left")
    carried = slices.select(*keys, _SLICE, F.last("_of_slice", ignorenulls=True).over(passed).alias("_carried"))
    rows = rows.withColumn(name, F.last(value, ignorenulls=True).over(inside)).join(carried, [*keys, _SLICE], "left")
    return rows.withColumn(name, F.coalesce(name, "_carried")).drop("_carried", _SLICE, _CUT)
