"""The client study: how likely subscribers are to churn, and which groups they form.

Both models look at each subscriber's latest daytime calls and charge. Subscribers with the same
values are counted together first, so every pass of a model reads one row per distinct pair of values
and returns a handful of sums.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.measures import churn_flag
from callscope.plans.feed_health import all_feeds
from callscope.plans.histories import TIME_ORDER, keyed_calls, keyed_charges
from callscope.plans.subscribers import latest_measures, subscriber
from callscope.schemas import CALLS_TOPIC, CHARGE_TOPIC, CHURN_TOPIC
from callscope.sinks.tables import TableStore
from callscope.workspace import JobSpace

MEASURES = ["total_day_calls", "total_day_charge"]

# Newton steps stop once the log-likelihood per subscriber moves by less than this.
SETTLED = 1e-13
NEWTON_STEPS = 60

SEGMENTS = 3
# Starts of the segment search, the rounds after which the best one goes on, and the most rounds in all.
STARTS, TRIAL_ROUNDS, MOST_ROUNDS = 8, 6, 100


def study_base(feeds: dict[str, DataFrame]) -> DataFrame:
    """Subscribers with usable calls and charge (numbers of at least 0), and their churn flag if known."""
    measures = {"total_day_calls": "int", "total_day_charge": "double", "churned": "boolean"}
    flags = feeds[CHURN_TOPIC].where(F.col("msg_key").isNotNull()).select("msg_key", *TIME_ORDER, churn_flag("value").alias("churned"))
    parts = [
        keyed_calls(feeds[CALLS_TOPIC]).withColumnRenamed("calls", "total_day_calls"),
        keyed_charges(feeds[CHARGE_TOPIC]).where("charge >= 0").withColumnRenamed("charge", "total_day_charge"),
        flags.where(F.col("churned").isNotNull()),
    ]
    full = [
        p.select("msg_key", *TIME_ORDER, *[F.col(m) if m in p.columns else F.lit(None).cast(t).alias(m) for m, t in measures.items()])
        for p in parts
    ]
    positions = reduce(DataFrame.unionAll, [feed.select(*TIME_ORDER) for feed in feeds.values()])
    latest = latest_measures(reduce(DataFrame.unionAll, full), positions)
    return latest.where(F.col("total_day_calls").isNotNull() & F.col("total_day_charge").isNotNull())


def fit_churn(base: DataFrame) -> np.ndarray | float | None:
    """Coefficients (constant, calls, charge) under which the known flags are likeliest, without a penalty.

    If all known flags are alike it is their value, 1.0 or 0.0; if none is known, None. Each Newton step
    is one aggregate. Where calls and charges separate the flags entirely, no finite coefficients are the
    likeliest; the steps then end close to probabilities of 0 and 1.
    """
    points = base.where(F.col("churned").isNotNull()).groupBy(*MEASURES).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.count_if("churned").cast("double").alias("k")
    )
    points = points.checkpoint()
    x = [F.lit(1.0), *[F.col(m).cast("double") for m in MEASURES]]
    row = points.agg(F.sum("n"), F.sum("k"), *[F.sum(F.col("n") * c) for c in x[1:]], *[F.max(F.abs(c)) for c in x[1:]]).first()
    if row[0] is None:
        return None
    if row[1] in (0, row[0]):
        return float(row[1] > 0)
    total = row[0]
    means, spans = np.array([0, *row[2:4]]) / total, np.array([1, *[max(s, 1.0) for s in row[4:6]]])
    # Centred and scaled, the sums of a step keep their precision.
    z = [(c - float(m)) / float(s) for c, m, s in zip(x, means, spans)]
    weights, best, step = np.zeros(3), -np.inf, np.zeros(3)
    for _ in range(NEWTON_STEPS):
        score = reduce(Column.__add__, [F.lit(float(w)) * c for w, c in zip(weights, z)])
        p = 1 / (1 + F.exp(-score))
        fit = F.col("k") * score - F.col("n") * (F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score))))
        pairs = [(i, j) for i in range(3) for j in range(i, 3)]
        sums = points.agg(
            F.sum(fit), *[F.sum((F.col("k") - F.col("n") * p) * c) for c in z], *[F.sum(F.col("n") * p * (1 - p) * z[i] * z[j]) for i, j in pairs]
        ).first()
        if sums[0] < best - SETTLED * total:
            # The step went too far.
            step = step / 2
            weights = weights - step
            continue
        if sums[0] - best < SETTLED * total:
            break
        curve = np.zeros((3, 3))
        for (i, j), value in zip(pairs, sums[4:]):
            curve[i, j] = curve[j, i] = value
        # The smallest step is taken where a column doesn't vary, or the two go together.
        best, step = sums[0], np.linalg.lstsq(curve, np.array(sums[1:4]), rcond=1e-12)[0]
        weights = weights + step
    raw = weights / spans
    return np.array([raw[0] - float(raw[1:] @ means[1:]), *raw[1:]])


def churn_prediction(feeds: dict[str, DataFrame]) -> DataFrame:
    """Each subscriber's probability of churning, learned from those whose flag is known."""
    base = study_base(feeds)
    model = fit_churn(base)
    if model is None or isinstance(model, float):
        probability = F.lit(model).cast("double")
    else:
        probability = 1 / (1 + F.exp(-reduce(Column.__add__, [F.lit(float(model[0])), *[F.lit(float(w)) * F.col(m) for w, m in zip(model[1:], MEASURES)]])))
    return base.select(subscriber().alias("subscriber"), *MEASURES, "churned", probability.alias("churn_probability"))


def _nearest(centres: np.ndarray, scales: list[float]) -> Column:
    """A struct of the squared distance to the nearest centre, and its number."""
    def distance(centre) -> Column:
        return reduce(Column.__add__, [F.pow((F.col(m) - F.lit(float(c))) * F.lit(s), F.lit(2.0)) for m, c, s in zip(MEASURES, centre, scales)])

    return F.array_min(F.array(*[F.struct(distance(c).alias("far"), F.lit(i).alias("centre")) for i, c in enumerate(centres)]))


def _first_centres(points: DataFrame, scales: list[float], count: int) -> list[np.ndarray]:
    """Centres for every start: each further one is drawn with a chance that grows with its distance."""
    starts = [np.zeros((0, 2))] * STARTS
    for _ in range(count):
        draws = []
        for s, centres in enumerate(starts):
            weight = F.col("n") * (_nearest(centres, scales)["far"] if len(centres) else F.lit(1.0))
            # The smallest of exponential waiting times picks a row by its weight.
            luck = (F.pmod(F.xxhash64(*MEASURES, F.lit(s)), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
            draws.append(F.min_by(F.array(*[F.col(m).cast("double") for m in MEASURES]), F.when(weight > 0, -F.ln(luck) / weight)))
        starts = [np.vstack([c, drawn]) for c, drawn in zip(starts, points.agg(*draws).first())]
    return starts


def _one_round(points: DataFrame, starts: list[np.ndarray], scales: list[float]) -> tuple[list[np.ndarray], list[float]]:
    """The means of the rows nearest to each centre, and the sum of squared distances, for every start."""
    assigned = points.select("n", *MEASURES, F.posexplode(F.array(*[_nearest(c, scales) for c in starts])).alias("start", "near"))
    sums = assigned.groupBy("start", "near.centre").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(m)).alias(m) for m in MEASURES], F.sum(F.col("n") * F.col("near.far")).alias("far")
    )
    moved, spread = [c.copy() for c in starts], [0.0] * len(starts)
    for r in sums.collect():
        moved[r["start"]][r["centre"]] = [r[m] / r["n"] for m in MEASURES]
        spread[r["start"]] += r["far"]
    return moved, spread


def segment_centres(base: DataFrame, segments: int = SEGMENTS) -> tuple[np.ndarray, list[float]]:
    """The mean calls and charge of each segment, by rising charge, and the scale of each column.

    Columns are divided by their standard deviation; one without spread doesn't count. The search runs from
    several starts at once, always the same ones. With fewer different subscribers than segments each
    is a segment.
    """
    points = base.groupBy(*MEASURES).agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint()
    row = base.agg(*[F.stddev_pop(m) for m in MEASURES]).first()
    scales = [1 / s if s else 0.0 for s in row]
    count = min(segments, points.limit(segments).count())
    if count == 0:
        return np.zeros((0, 2)), scales
    starts, best = _first_centres(points, scales, count), 0
    for turn in range(MOST_ROUNDS):
        moved, spread = _one_round(points, starts, scales)
        if len(starts) > 1 and turn == TRIAL_ROUNDS:
            best = int(np.argmin(spread))
            starts, moved = [starts[best]], [moved[best]]
        if all(np.allclose(a, b, rtol=1e-12, atol=0) for a, b in zip(starts, moved)):
            if len(starts) > 1:
                starts = [starts[int(np.argmin(spread))]]
            break
        starts = moved
    centres = starts[0]
    return centres[np.lexsort((centres[:, 0], centres[:, 1]))], scales


def customer_segments(feeds: dict[str, DataFrame], store: TableStore, table: str = "segments") -> DataFrame:
    """Each subscriber's segment, from 1 by rising mean charge; ``table`` gets the size and means of each."""
    base = study_base(feeds)
    centres, scales = segment_centres(base)
    segment = _nearest(centres, scales)["centre"] + 1 if len(centres) else F.lit(None).cast("int")
    rows = base.select(subscriber().alias("subscriber"), *MEASURES, segment.cast("int").alias("segment"))
    sizes = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("subscribers"), F.avg("total_day_calls").alias("mean_calls"), F.avg("total_day_charge").alias("mean_charge")
    )
    store.replace(sizes, table)
    return rows


def churn_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_prediction(all_feeds(spark, data_dir))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_segments(all_feeds(spark, data_dir), JobSpace.create(spark, "customer_segments").store)
