"""How document filters interact: what each removes, depending on the filters before it.

Every document gets a mask of the filters that it fails. Masks are counted for each part of the
corpus, and all orders of the filters follow from these counts alone.

One filter drops texts that an earlier document holds already. To find them, every task first
collects its texts in a compressed trie, which leaves one row of each text. The rows go to ranges of
texts, cut at prefixes as long as the texts' neighbours require, and a trie of each range finds the
document with the smallest identifier.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.inputs import read_table, shuffle_width, text_or_empty
from callscope.llm.text_trie import TextTrie

FILTERS = "ABCDE"
SHORT, LOW_VARIETY, CAPITALS, SYMBOLS, REPEATED = (1 << i for i in range(5))

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"

# Characters that a trie holds before it is emptied.
TRIE_CHARACTERS = 8_000_000
# Characters of a text that decide its range, and texts drawn to cut each range.
PREFIX, DRAWN = 512, 32


def failed_filters(text: str) -> int:
    """The mask of the filters that a text fails by itself."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return (
        SHORT * (len(words) < MIN_WORDS)
        | LOW_VARIETY * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
        | CAPITALS * (100 * capitals > MAX_CAPITAL_PERCENT * len(text))
        | SYMBOLS * (len(data.translate(None, _SYMBOLS)) < len(data))
    )


def _masks(texts: pd.Series) -> pd.Series:
    return texts.map(failed_filters).astype("int32")


def cut_ranges(drawn: list[tuple[str, int, int]], ranges: int) -> list[tuple[str, int]]:
    """Where to cut the order of texts into ranges of like size, from drawn (start, digest, length).

    A cut is the shortest prefix that tells two neighbours apart; where their starts agree, the
    digest decides.
    """
    drawn = sorted(set(drawn))
    share, sum_so_far, cuts = sum(length for *_, length in drawn) / ranges, 0, []
    for (before, _, length), (start, digest, _) in zip(drawn, drawn[1:]):
        sum_so_far += length
        if sum_so_far < share * (len(cuts) + 1):
            continue
        if before == start:
            cuts.append((start, digest))
        else:
            n = next(i for i in range(1, len(start) + 1) if before[:i] != start[:i])
            cuts.append((start[:n], -(1 << 63)))
    return cuts


def first_holders(texts: DataFrame) -> DataFrame:
    """For each different text the row with the smallest identifier, as (doc_id, digest).

    ``texts`` has doc_id, text and a digest of the text. Rows without an identifier don't count.
    """
    ranges = shuffle_width(texts.sparkSession)
    texts = texts.where(F.col("doc_id").isNotNull()).select("doc_id", "text", "digest")
    fraction = min(1.0, DRAWN * ranges / max(1, texts.count()))
    drawn = texts.select(F.substring("text", 1, PREFIX), "digest", F.length("text")).sample(fraction, seed=1)
    cuts = cut_ranges([tuple(r) for r in drawn.collect()], ranges)

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, last = TextTrie(), None
        for batch in batches:
            for doc_id, text, digest in zip(batch["doc_id"], batch["text"], batch["digest"]):
                # Sorted input has equal texts side by side, so they never lie in two tries.
                if trie.characters > TRIE_CHARACTERS and text != last:
                    yield _smallest(trie, cuts)
                    trie = TextTrie()
                trie.insert(text, doc_id, digest)
                last = text
        yield _smallest(trie, cuts)

    fields = "doc_id bigint, text string, digest bigint, range_id int"
    of_tasks = texts.mapInPandas(distinct, fields)
    by_range = of_tasks.repartitionById(ranges, "range_id").sortWithinPartitions("text")
    return by_range.drop("range_id").mapInPandas(distinct, fields).select("doc_id", "digest")


def _smallest(trie: TextTrie, cuts: list[tuple[str, int]]) -> pd.DataFrame:
    rows = [(i, text, digest, bisect_right(cuts, (text[:PREFIX], digest))) for text, i, digest in trie.terminals()]
    return pd.DataFrame(rows, columns=["doc_id", "text", "digest", "range_id"])


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's part, failed filters, and whether it is labelled good or toxic.

    Parts are the values of ``source``; null is the empty string. A null text counts as empty. A row
    fails the last filter if a row with a smaller doc_id has the same text; rows without a doc_id
    neither fail it nor make others fail. Rows that repeat a doc_id are rows of their own. Of
    several labels for one doc_id a 1 counts.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        text_or_empty(F.col("text")).alias("text"),
    ).withColumn("digest", F.xxhash64("text"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    alone = rows.select("doc_id", "part", "digest", F.pandas_udf(_masks, "int")("text").alias("mask"))
    first = first_holders(rows).withColumn("first", F.lit(True))
    repeated = F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(), REPEATED).otherwise(0)
    judged = alone.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    return judged.select("part", F.col("mask").bitwiseOR(repeated).alias("mask"), "good", "toxic")


def audit(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each place of each order, for every part.

    ``judged`` has a row per document: part, mask (bit i: it fails the i-th of ``filters``), good and
    toxic (null counts as false). An empty table gives no rows.

    Columns: part, filter_order, step (from 1), kept, removed, redundant (failing, but gone before),
    unique_fails (failing nothing else), good_lost, toxic_lost, and shapley: what the filter removes,
    summed over all orders.
    """
    counts = judged.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    # What a filter does depends on which filters came before it, not on their order.
    places = counts.withColumn("own", F.explode(F.array(*[F.lit(1 << i) for i in range(len(filters))])))
    places = places.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))))
    places = places.where(F.col("before").bitwiseAND(F.col("own")) == 0)
    fails = F.col("mask").bitwiseAND(F.col("own")) != 0
    gone = F.col("mask").bitwiseAND(F.col("before")) != 0

    def total(condition, column: str = "docs"):
        return F.sum(F.when(condition, F.col(column)).otherwise(F.lit(0)))

    effects = places.groupBy("part", "own", "before").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    earlier = F.bit_count("before")
    orders_alike = F.element_at(F.array(*[F.lit(factorial(n) * factorial(len(filters) - 1 - n)) for n in range(len(filters))]), earlier + 1)
    effects = effects.withColumn("shapley", F.sum(F.col("removed") * orders_alike).over(Window.partitionBy("part", "own")))

    steps = [
        ("".join(order), step + 1, 1 << filters.index(letter), sum(1 << filters.index(x) for x in order[:step]))
        for order in permutations(filters) for step, letter in enumerate(order)
    ]
    orders = judged.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    return effects.join(F.broadcast(orders), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of the five document filters, for every source."""
    return audit(judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
