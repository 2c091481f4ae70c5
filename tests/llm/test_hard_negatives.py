"""Hard negatives against a plain statement over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.llm import hard_negatives
from callscope.llm.norm_index import NormIndex
from tests.conftest import data_root

SCHEMA = "vec_id bigint, label int, embedding array<double>, score string"


def by_all_pairs(rows, every):
    """The expected rows from (id, label, vector) tuples with usable values."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    out = []
    for anchor, own, q in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, label) for i, label, v in rows if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == own][:5]:
            fits = [x for x in scored if x[2] != own and 50 * -s <= 100 * -x[0] <= 95 * -s][:3]
            out += [(anchor, positive, rank + 1, i, -s, -n) for rank, (n, i, _) in enumerate(fits)]
    return sorted(out)


def mined(df, every):
    found = hard_negatives.mine_hard_negatives(hard_negatives.whole_vectors(df), F.col("vec_id") % every == 0)
    return sorted(tuple(r) for r in found.collect())


def test_odd_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SMALL_BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20))
    # A third of the rows share one vector; some are zero, negative or shorter than the rest.
    rows = []
    for i in range(240):
        v = centres[0] if i % 3 == 0 else centres[i % 4] + rng.normal(size=20) * 0.6
        v = [v * 0, -v, v[:7]][i % 5 - 2] if i % 11 == 0 and i % 5 >= 2 else v
        rows.append((i, int(rng.integers(0, 4)), [float(x) for x in v]))
    unusable = [
        (300, None, [1.0] * 20, "x"), (305, 1, None, "x"), (310, 1, [1.0, None], "x"), (315, 1, [float("nan")], "x"),
        (320, 1, [float("-inf")], "x"), (None, 1, [1.0] * 20, None),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows] + unusable + [(*rows[5], "again")], SCHEMA)
    expected = by_all_pairs(rows, 5)
    assert len(expected) > 300
    assert mined(df, 5) == expected
    assert mined(df.limit(0), 5) == []


def test_landed_vectors_equal_all_pairs(spark):
    path = f"{data_root()}/sf0.001"
    rows = spark.read.parquet(f"{path}/embeddings.parquet").collect()
    moved = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.embedding) for r in rows if r.label is not None and r.embedding is not None]
    assert sorted(tuple(r) for r in hard_negatives.hard_negative_query(spark, path).collect()) == by_all_pairs(moved, 50)


def test_index_leaves_rows_out_but_none_that_reach_the_threshold():
    rng = np.random.default_rng(5)
    rows = np.floor(rng.normal(size=(500, 40)) * np.linspace(60, 1, 40))
    queries = rows[:6]
    exact = queries @ rows.T
    thresholds = np.sort(exact, axis=1)[:, -4]
    at, scores = NormIndex(rows).scores(queries, thresholds)
    assert len(at) < 300
    assert np.array_equal(scores, exact[:, at])
    assert {int(j) for j in np.nonzero(exact >= thresholds[:, None])[1]} <= set(at.tolist())


def test_components_beyond_exact_scores_are_refused(spark):
    df = spark.createDataFrame([(0, 1, [1e12], "x"), (1, 1, [1e12], "x")], SCHEMA)
    with pytest.raises(Exception, match="too large"):
        mined(df, 1)
