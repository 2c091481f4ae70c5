"""The latest record per key.

``max`` over a struct compares its fields in order, so one aggregate picks, per key, the row
with the greatest ordering fields and carries its values along. It combines map-side like any
maximum: a subscriber that sends a third of all records costs one partial row per task, never
one task holding all of its rows. Struct buffers make Spark aggregate by sorting; when the
ordering fields fit one decimal, ``packed_order`` lets the same choice run as a hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str | Column, order: list[str], values: list[str], key_name: str | None = None
) -> DataFrame:
    """One row per key: the ``values`` (and ordering columns) of its greatest ``order`` row."""
    k = F.col(key) if isinstance(key, str) else key
    name = key_name or (key if isinstance(key, str) else "key")
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_latest")
    return df.groupBy(k.alias(name)).agg(latest).select(name, "_latest.*")


# Ranges within which (msg_ts, src_partition, src_offset) pack into one DECIMAL(38,0) that
# orders like the triple: |unix micros| < 10^16 (years 1653 to 2286), partitions in [0, 10^6),
# offsets in [0, 10^16).
MICROS_LIMIT = 10**16
PARTITION_LIMIT = 10**6
OFFSET_LIMIT = 10**16


def packable(df: DataFrame, ts: str = "msg_ts", partition: str = "src_partition", offset: str = "src_offset") -> bool:
    """True when every row's (ts, partition, offset) lies within the packing ranges.

    One aggregate over the three narrow columns; only a single row reaches the driver.
    """
    r = df.agg(
        F.min(F.unix_micros(F.col(ts))).alias("t0"),
        F.max(F.unix_micros(F.col(ts))).alias("t1"),
        F.min(partition).alias("p0"),
        F.max(partition).alias("p1"),
        F.min(offset).alias("o0"),
        F.max(offset).alias("o1"),
    ).first()
    if r["t0"] is None:
        return True
    return (
        -MICROS_LIMIT < r["t0"] and r["t1"] < MICROS_LIMIT
        and 0 <= r["p0"] and r["p1"] < PARTITION_LIMIT
        and 0 <= r["o0"] and r["o1"] < OFFSET_LIMIT
    )


def packed_order(ts: str = "msg_ts", partition: str = "src_partition", offset: str = "src_offset") -> Column:
    """unix_micros(ts) * 10^22 + partition * 10^16 + offset as DECIMAL(38,0).

    Within the packing ranges it is injective and orders exactly like (ts, partition, offset),
    and unlike a struct it is a fixed-width aggregation buffer, so ``max_by`` over it stays a
    hash aggregate.
    """
    return F.expr(
        f"CAST(unix_micros(`{ts}`) AS DECIMAL(38,0)) * CAST('{10**22}' AS DECIMAL(38,0)) "
        f"+ CAST(`{partition}` AS DECIMAL(38,0)) * CAST('{10**16}' AS DECIMAL(38,0)) "
        f"+ CAST(`{offset}` AS DECIMAL(38,0))"
    )


def in_packing_range(ts: str = "msg_ts", partition: str = "src_partition", offset: str = "src_offset") -> Column:
    """True when a row's (ts, partition, offset) can be packed by ``packed_order``."""
    micros = F.unix_micros(F.col(ts))
    return (
        (micros > F.lit(-MICROS_LIMIT))
        & (micros < F.lit(MICROS_LIMIT))
        & F.col(partition).between(0, PARTITION_LIMIT - 1)
        & F.col(offset).between(0, OFFSET_LIMIT - 1)
    )


def latest_per_key_packed(
    df: DataFrame, key: str, values: list[str], order: list[str] | None = None
) -> DataFrame:
    """As ``latest_per_key`` over (msg_ts, src_partition, src_offset), as a hash aggregate.

    Also returns ``_outside``: the key's rows whose positions cannot be packed. Those rows take
    no part in the choice, so the result is exact only where ``_outside`` is 0 for every key;
    callers check that and fall back to ``latest_per_key`` otherwise.
    """
    order = order or ["msg_ts", "src_partition", "src_offset"]
    inside = in_packing_range(*order)
    ranked = df.withColumn("_order", F.when(inside, packed_order(*order))).withColumn("_out", ~inside)
    picks = [F.max_by(c, F.col("_order")).alias(c) for c in [*order, *values]]
    return ranked.groupBy(key).agg(*picks, F.count_if("_out").alias("_outside"))
