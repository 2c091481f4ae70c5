"""Fixed-capacity shards by best-fit-decreasing bin packing.

Documents with equal texts are one group and stay together. Groups are packed by falling size, each
into the shard whose remaining capacity it fits most tightly.

Only large groups decide how well shards can be filled, so only they are packed one by one. Small
groups are first gathered by hash into a fixed number of bundles, which Spark sums. The packing
then handles a bounded number of items however many documents there are, and Spark sends each
document to the shard of its group or bundle.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.inputs import id_and_text, read_table

SHARDS = 24
# Bundles of small groups per shard; a group larger than a bundle's share is packed on its own.
BUNDLES_PER_SHARD = 200
# How far a shard may exceed the mean so that a large group stays whole; still larger ones are cut.
SLACK = 0.1
# How far the emptiest shard may stay below the mean before shards are packed again.
UNEVEN = 0.005
# Bytes that a document takes beside its text.
ROW_BYTES = 8
# Rows numbered by one window when documents get their places within a shard.
ROWS_PER_RUN = 100_000


class CapacityTree:
    """Bins ordered by remaining capacity in a treap, a balanced search tree."""

    def __init__(self):
        self._root = None
        self._random = random.Random(0)

    def add(self, capacity: int, bin_no: int) -> None:
        key = (capacity, bin_no)
        left, right = self._split(self._root, key)
        self._root = self._merge(self._merge(left, [key, self._random.random(), None, None]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (capacity, bin) with the least capacity that holds ``size``."""
        left, right = self._split(self._root, (size, -1))
        if right is None:
            self._root = left
            return None
        node, above = right, None
        while node[2] is not None:
            node, above = node[2], node
        if above is None:
            right = node[3]
        else:
            above[2] = node[3]
        self._root = self._merge(left, right)
        return node[0]

    def _split(self, node, key):
        """The nodes below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            node[3] = low
            return node, high
        low, high = self._split(node[2], key)
        node[2] = high
        return low, node

    def _merge(self, left, right):
        if left is None or right is None:
            return left if right is None else right
        if left[1] < right[1]:
            left[3] = self._merge(left[3], right)
            return left
        right[2] = self._merge(left, right[2])
        return right


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item. A new bin opens only when no open one has room.

    An item larger than ``capacity`` is refused. Ties go to the bin that opened first.
    """
    if sizes and max(sizes) > capacity:
        raise ValueError("an item exceeds the capacity")
    tree, bins, opened = CapacityTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[i])
        if found is None:
            found, opened = (capacity, opened), opened + 1
        bins[i] = found[1]
        tree.add(found[0] - sizes[i], found[1])
    return bins


def _pack_tightest(sizes: list[int], shards: int) -> list[int]:
    """The bins for the smallest capacity, to within 0.01%, at which the items fit into ``shards``."""
    low = max([-(-sum(sizes) // shards), *sizes])
    # Twice the lower bound always suffices: an item that no bin has room for means that all are half full.
    high = 2 * low
    best = best_fit_decreasing(sizes, high)
    while high - low > low // 10_000:
        middle = (low + high) // 2
        bins = best_fit_decreasing(sizes, middle)
        if max(bins) < shards:
            best, high = bins, middle
        else:
            low = middle + 1
    return best


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """The bin of each item, with ``shards`` bins as equal as the items allow.

    A large item can force a capacity above the mean. Filled up to it, the other bins would leave the
    last ones empty. The bin of the largest item is then settled, and the others are packed again.
    """
    bins, left = [0] * len(sizes), list(range(len(sizes)))
    for settled in range(shards):
        if not left:
            break
        packed = _pack_tightest([sizes[i] for i in left], shards - settled)
        loads = [0] * (shards - settled)
        for i, b in zip(left, packed):
            bins[i] = settled + b
            loads[b] += sizes[i]
        if min(loads) >= (1 - UNEVEN) * sum(loads) / len(loads):
            break
        # The largest item opens the first bin.
        left = [i for i, b in zip(left, packed) if b]
    return bins


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its shard and its place in the shard, the shards near equal in bytes.

    Documents with equal texts share a shard. Only a group that alone exceeds a shard's share by
    more than a tenth is cut, since no shard could hold it. A null text has no bytes and a
    checksum of the empty text. An empty table gives an empty result.

    Columns: doc_id, size (UTF-8 bytes plus 8), text_crc32, shard (from 0), slot (gapless from 0).
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col).select(
        "doc_id",
        (F.octet_length("text") + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("group"),
    )
    n_rows, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    if not n_rows:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))

    n_bundles = shards * BUNDLES_PER_SHARD
    largest = int(total / shards * (1 + SLACK)) + 1
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    # At most n_bundles groups can each have more than that share of all bytes.
    large = groups.where(F.col("size") > total // n_bundles).select(
        "group", "size", F.when(F.col("size") > largest, F.ceil(F.col("size") * shards / F.lit(total))).otherwise(1).cast("int").alias("parts")
    )
    large = spark.createDataFrame(large.collect(), large.schema)
    bundle = F.pmod("group", F.lit(n_bundles))
    in_large = F.broadcast(large.select("group", "parts"))
    # A piece is a bundle of small groups, a large group, or a part of one too large for a shard.
    part = F.pmod(F.hash("doc_id"), F.col("parts"))
    pieces = rows.join(in_large, "group", "left").select(
        "doc_id", "size", "text_crc32",
        F.when(F.col("parts").isNull(), bundle).otherwise(F.col("group")).alias("piece"),
        F.when(F.col("parts").isNull(), -1).otherwise(part).alias("part"),
    )
    sums = pieces.groupBy("piece", "part").agg(F.sum("size").alias("size")).orderBy("piece", "part").collect()
    bins = pack_into([int(x["size"]) for x in sums], shards)
    where = spark.createDataFrame(
        [(x["piece"], x["part"], b) for x, b in zip(sums, bins)], "piece bigint, part int, shard int"
    )
    placed = pieces.join(F.broadcast(where), ["piece", "part"]).drop("piece", "part")

    # Places: runs of rows are numbered apart, each starting where the runs before it end.
    run = F.pmod(F.xxhash64("doc_id"), F.lit(n_rows // ROWS_PER_RUN + 1))
    placed = placed.withColumn("run", run)
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")
    return placed.join(starts, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.row_number().over(inside) - 1).alias("slot")
    )


def shard_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, equal texts together."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
