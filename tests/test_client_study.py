"""The churn model against a solver of its own, and segments against many restarts."""

import math
import os

import numpy as np
import pytest

from callscope.plans import client_study
from callscope.schemas import CALLS_TOPIC, CHARGE_TOPIC, CHURN_TOPIC
from callscope.workspace import JobSpace
from tests.conftest import data_root
from tests.feeds import feed


def _feeds(spark, rows):
    """Feeds from (calls, charge, flag) per subscriber; values are made up for the test."""
    keys = [f"S{i}" for i in range(len(rows))]
    columns = zip((CALLS_TOPIC, CHARGE_TOPIC, CHURN_TOPIC), zip(*rows))
    return {topic: feed(spark, topic, [None if v is None else str(v) for v in values], keys=keys) for topic, values in columns}


def _likeliest(x, y):
    """Plain gradient ascent on scaled columns, as an independent solver."""
    z = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
    w = np.zeros(3)
    for _ in range(200_000):
        w += 2 * z.T @ (y - 1 / (1 + np.exp(-z @ w))) / len(y)
    return 1 / (1 + np.exp(-z @ w))


def test_probabilities_equal_another_solver(spark):
    rng = np.random.default_rng(1)
    calls, charge = rng.integers(50, 150, 300), np.round(rng.uniform(10, 50, 300), 2)
    churned = rng.random(300) < 1 / (1 + np.exp(-(charge - 30) / 5 + (calls - 100) / 40))
    rows = [(int(c), float(m), bool(f)) for c, m, f in zip(calls, charge, churned)] + [(100, 30.0, None), ("x", 20.0, True), (-5, 20.0, True)]
    got = {r.subscriber: r for r in client_study.churn_prediction(_feeds(spark, rows)).collect()}
    expected = _likeliest(np.column_stack([calls, charge]).astype(float), churned.astype(float))
    assert len(got) == 301 and got["S300"].churned is None and 0 < got["S300"].churn_probability < 1
    assert np.allclose([got[f"S{i}"].churn_probability for i in range(300)], expected, atol=1e-7)


@pytest.mark.parametrize("flag, expected", [(True, 1.0), (False, 0.0), ("maybe", None)])
def test_flags_that_are_alike_or_unknown(spark, flag, expected):
    rows = client_study.churn_prediction(_feeds(spark, [(100, 20.0, flag), (90, 30.0, "?"), (80, 10.0, flag)])).collect()
    assert [r.churn_probability for r in rows] == [expected] * 3


def test_separated_flags_and_a_constant_column(spark):
    rows = client_study.churn_prediction(_feeds(spark, [(100, float(i), i > 4) for i in range(10)])).collect()
    assert all(math.isclose(r.churn_probability, r.churned, abs_tol=1e-3) for r in rows)


def _spread(x, segment):
    return sum(((x[segment == s] - x[segment == s].mean(0)) ** 2).sum() for s in set(segment))


def test_segments_come_close_to_the_best_of_many_restarts(spark):
    feeds = {t: client_study.all_feeds(spark, os.path.join(data_root(), "sf0.001"))[t] for t in (CALLS_TOPIC, CHARGE_TOPIC, CHURN_TOPIC)}
    space = JobSpace.create(spark, "segments")
    rows = client_study.customer_segments(feeds, space.store).collect()
    x = np.array([[r.total_day_calls, r.total_day_charge] for r in rows], float)
    segment = np.array([r.segment for r in rows])
    x /= x.std(0)
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(200):
        centres = x[rng.choice(len(x), 3, replace=False)]
        for _ in range(60):
            near = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([x[near == k].mean(0) if (near == k).any() else centres[k] for k in range(3)])
        best = min(best, _spread(x, near))
    assert set(segment) == {1, 2, 3}
    assert _spread(x, segment) <= 1.1 * best
    table = space.store.read("segments").orderBy("segment").collect()
    assert sum(r.subscribers for r in table) == len(rows)
    assert [r.mean_charge for r in table] == sorted(r.mean_charge for r in table)


@pytest.mark.parametrize("values, segments", [([], 0), ([(10, 5.0)] * 3, 1), ([(10, 5.0), (10, 7.0), (2000000000, 7.0), (10, 5.0)], 3)])
def test_few_different_subscribers(spark, values, segments):
    feeds = _feeds(spark, [(*v, None) for v in values] or [("x", "x", None)])
    rows = client_study.customer_segments(feeds, JobSpace.create(spark, "segments").store).collect()
    assert len(rows) == len(values) and len({r.segment for r in rows}) == segments
