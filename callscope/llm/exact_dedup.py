"""Exact duplicates by sorting content.

Spark samples the rows for splitters, range-partitions by them and sorts each range, spilling to
disk when it must. Equal texts end up next to each other, where they are compared in full. Rows are
ordered by the start of the text, then its digest, then the whole text: splitters stay short, and
texts that start alike can still be dealt over several ranges.

A text copied so often that its run would fill a range is cut: its copies are dealt over several
pieces by identifier. Such texts are found by counting digests, combined before the shuffle, and
there are at most twice as many of them as shuffle partitions, so their totals can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.inputs import id_and_text, read_table, shuffle_width, text_or_empty

# A run of copies shorter than this is never cut.
SHORT_RUN = 1000
# Characters of the text that the splitters hold.
START = 32

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[Column], Column] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document with the document that stands for its group of equal texts.

    ``keep`` is "smallest" or "largest": which identifier of a group stays. ``normalise`` maps the
    text column before texts are compared; without it they must be identical. A null text counts
    as empty, and all empty texts are one group. Rows that repeat an identifier with the same text
    are copies like any others. An empty table gives an empty result.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised text).
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    chosen = F.min if keep == "smallest" else F.max
    rows = id_and_text(docs, id_col, text_col)
    if normalise is not None:
        rows = rows.withColumn("text", normalise(F.col("text")))
    rows = rows.withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256))

    pieces = 2 * shuffle_width(docs.sparkSession)
    long_run = max(SHORT_RUN, docs.count() // pieces)
    long_runs = (
        rows.groupBy("text_sha256")
        .agg(F.count(F.lit(1)).alias("all_copies"), chosen("doc_id").alias("all_keep"))
        .where(F.col("all_copies") > long_run)
    )
    rows = rows.join(F.broadcast(long_runs), "text_sha256", "left")
    rows = rows.withColumn("piece", F.when(F.col("all_copies").isNotNull(), F.pmod(F.hash("doc_id"), F.lit(pieces))).otherwise(0))

    rows = rows.withColumn("start", F.substring("text", 1, START))
    same = Window.partitionBy("start", "text_sha256", "piece", "text")
    found = rows.repartitionByRange("start", "text_sha256", "piece").select(
        "doc_id",
        F.coalesce("all_keep", chosen("doc_id").over(same)).alias("keep_id"),
        F.coalesce("all_copies", F.count(F.lit(1)).over(same)).alias("group_size"),
        "text_sha256",
    )
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical documents; the largest doc_id of each stays."""
    return exact_copies(read_table(spark, data_dir, "documents"), keep="largest")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts, the row with the largest doc_id stays.

    Rows are told apart by doc_id and text, so a different text that shares a dropped row's doc_id stays.
    """
    dropped = exact_copies(docs, keep="largest").where(~F.col("kept")).select(
        F.col("doc_id").alias("_dropped_id"), F.col("text_sha256").alias("_dropped_text")
    )
    digest = F.sha2(text_or_empty(docs["text"]).cast("binary"), 256)
    return docs.join(dropped, (docs["doc_id"] == F.col("_dropped_id")) & (digest == F.col("_dropped_text")), "left_anti")
