"""Hard negatives: rows of other labels that score just below an anchor's own kind.

Each anchor has its nearest rows of the same label as positives. Its negatives for a positive are the
nearest rows of other labels whose scores lie within a window below the positive's. Rows are dealt
into blocks, every block meets blocks of anchors, and each meeting is a threshold join
(``norm_index``). A meeting passes on only the best few rows of each anchor, so what Spark merges
afterwards stays small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.inputs import read_table, shuffle_width
from callscope.llm.norm_index import NormIndex, best_in_windows

POSITIVES = 5
NEGATIVES = 3
# A negative scores from 50% to 95% of the positive.
LOW_PERCENT, HIGH_PERCENT = 50, 95
# Components are scaled by this and rounded down, so that scores are whole numbers.
SCALE = 256
ANCHOR_EVERY = 50
# Rows and anchors that meet in one group, and rows below which a block isn't worth a task of its own.
BLOCK_ROWS, BLOCK_ANCHORS, SMALL_BLOCK = 1 << 16, 1 << 14, 1 << 10
# Sums of products are exact in a double up to here.
EXACT = 2.0**53

_FOUND = "anchor_id bigint, place int, found_id bigint, score bigint"


def whole_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The usable rows with whole-number components: no null label, vector or component, and none that isn't finite."""
    rows = embeddings.select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable)
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))


def _one_for_each_id(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows by vec_id; of rows that repeat one, the smallest by label and vector stays."""
    if rows["vec_id"].duplicated().any():
        rows = rows.assign(key=rows["vector"].map(tuple)).sort_values(["vec_id", "label", "key"]).drop_duplicates("vec_id")
    return rows.sort_values("vec_id", ignore_index=True)


def _stack(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _meet(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool, wanted: int) -> pd.DataFrame:
    """The best rows of one block for each anchor and window."""
    empty = pd.DataFrame({"anchor_id": [], "place": [], "found_id": [], "score": []}).astype("int64")
    if anchors.empty or rows.empty:
        return empty
    anchors, rows = _one_for_each_id(anchors), _one_for_each_id(rows)
    width = max(anchors["vector"].map(len).max(), rows["vector"].map(len).max())
    queries, vectors = _stack(anchors["vector"], width), _stack(rows["vector"], width)
    if np.sqrt(np.square(queries).sum(axis=1).max(initial=0)) * np.sqrt(np.square(vectors).sum(axis=1).max(initial=0)) >= EXACT:
        raise ValueError("components are too large for exact scores")
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    low, high = (np.stack([np.asarray(x, np.float64) for x in anchors[c]]) for c in ("low", "high"))
    parts = []
    # Positives are only looked for among the rows of their label.
    for label in np.unique(anchor_labels) if same_label else [None]:
        asked = np.flatnonzero(anchor_labels == label) if same_label else np.arange(len(anchors))
        offered = np.flatnonzero(labels == label) if same_label else np.arange(len(rows))

        def excluded(some, asked=asked, offered=offered):
            own = anchor_ids[asked[some]][:, None] == ids[offered]
            return own if same_label else own | (anchor_labels[asked[some]][:, None] == labels[offered])

        for q, w, at, scores in best_in_windows(NormIndex(vectors[offered]), queries[asked], low[asked], high[asked], wanted, excluded):
            parts.append((anchor_ids[asked[q]], w, ids[offered[at]], scores.astype(np.int64)))
    if not parts:
        return empty
    return pd.DataFrame(dict(zip(("anchor_id", "place", "found_id", "score"), map(np.concatenate, zip(*parts)))))


def _every(blocks: int) -> Column:
    """A copy of the row for each block."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _dealt(blocks: int) -> Column:
    """The block of the row."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")


def _window_edges(percent: int, places: int, missing: float) -> Column:
    """This percentage of each positive's score, filled up to ``places`` entries."""
    edges = F.transform("p", lambda x: x["positive_score"] * percent / 100)
    return F.slice(F.concat(edges, F.array_repeat(F.lit(missing), places)), 1, places)


def _nearest(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], same_label: bool, wanted: int) -> DataFrame:
    """For each anchor and each of its windows (arrays ``low`` and ``high``) the best rows, ranked from 1."""
    row_blocks, anchor_blocks = blocks
    asked = anchors.select("*", _every(row_blocks).alias("rows_of"), _dealt(anchor_blocks).alias("anchors_of"))
    offered = rows.select("*", _dealt(row_blocks).alias("rows_of"), _every(anchor_blocks).alias("anchors_of"))
    # Anchors are rows of the same table, so their columns need an identity of their own.
    asked = asked.toDF(*asked.columns)
    pair = ["rows_of", "anchors_of"]
    found = asked.groupBy(*pair).cogroup(offered.groupBy(*pair)).applyInPandas(
        lambda a, r: _meet(a, r, same_label, wanted), _FOUND
    )
    best_first = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= wanted)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    percent: tuple[int, int] = (LOW_PERCENT, HIGH_PERCENT),
) -> DataFrame:
    """For each anchor and each of its positives the hardest negatives.

    ``vectors`` has vec_id, label and a vector of whole numbers (see ``whole_vectors``); ``is_anchor``
    picks the anchors. A score is the inner product; a shorter vector counts as ending in zeros. Higher
    scores come first, ties by smaller vec_id. Positives are the first ``positives`` other rows with the
    anchor's label, or all if there are fewer. Negatives are the first ``negatives`` rows with another
    label whose scores lie within ``percent`` of the positive's, both ends included; a negative positive
    score has none. An anchor without such rows has no output, nor has an empty table. Of rows that
    repeat a vec_id only the one with the smallest label, then vector, counts.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    vectors = vectors.select("vec_id", "label", "vector")
    total = vectors.count()
    row_blocks = max(-(-total // BLOCK_ROWS), min(shuffle_width(vectors.sparkSession), -(-total // SMALL_BLOCK)), 1)
    anchors = vectors.where(is_anchor)
    blocks = row_blocks, max(1, -(-anchors.count() // BLOCK_ANCHORS))

    anywhere = anchors.select("*", F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    near = _nearest(anywhere, vectors, blocks, True, positives).select(
        F.col("anchor_id"), F.col("rank").alias("positive_rank"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # The windows of an anchor in the order of its positives; the search counts their places from 0.
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("positive_rank", "positive_score"))).alias("p"))
    # Places without a positive get a window whose low end lies above the high one.
    low, high = _window_edges(percent[0], positives, 1.0), _window_edges(percent[1], positives, 0.0)
    searched = anchors.join(windows, "vec_id").select("vec_id", "label", "vector", low.alias("low"), high.alias("high"))
    hard = _nearest(searched, vectors, blocks, False, negatives)
    hard = hard.select("anchor_id", (F.col("place") + 1).alias("positive_rank"), "rank", F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return hard.join(near, ["anchor_id", "positive_rank"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def hard_negative_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh has its label moved on by one."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % ANCHOR_EVERY == 0)
