"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links that one task joins by itself, about: 2 MB of them.
TASK_LINKS = 1 << 17


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest neighbour of ``a``, itself included, as ``low``."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(lowest, "a")


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every node (a) of a task's links with the smallest one (b) that they connect it to, itself included."""
    links = [batch[["a", "b"]].to_numpy() for batch in batches]
    if not links:
        return
    nodes, ends = np.unique(np.concatenate(links), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    low = np.arange(len(nodes))
    while (low[a] != low[b]).any():
        lower = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], lower)
        np.minimum.at(low, low[b], lower)
        low = low[low]
    yield pd.DataFrame({"a": nodes, "b": nodes[low]})


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node that ``links`` (columns a, b) name in a link to another: node, component.

    A component's name is its smallest node. First each task joins the links that it holds, as long as
    that leaves few enough for fewer tasks. If more than one task is left, alternating star contractions
    bring every node's edge to the smallest node in a number of steps that grows with the logarithm of the
    graph's size. Edges are aggregated before each shuffle, and each step is cut off from the ones before
    by a checkpoint.
    """
    edges = links.where("a <> b").select("a", "b").checkpoint()
    left = edges.count()
    while True:
        tasks, before = left // TASK_LINKS + 1, left
        edges = edges.coalesce(tasks).mapInPandas(_contract, "a bigint, b bigint").checkpoint()
        if tasks == 1:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = edges.where("a <> b")
        left = edges.count()
        if left > before // 2:
            return _by_stars(edges.distinct().checkpoint())


def _by_stars(edges: DataFrame) -> DataFrame:
    """The components of a graph whose edges lead from larger to smaller nodes."""
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        before = state
        # Larger neighbours move to the smallest neighbour, then the others do.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(edges)
        edges = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b")))
        edges = edges.where("a <> b").distinct().checkpoint()
