"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefspark.session import checkpointed


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (two long columns); component: its smallest node.

    Each round turns the links into stars around smaller nodes and stores them
    in the shared checkpoint folder; the rounds end when nothing changes, after
    about the logarithm of the longest path. Links to itself or to null are
    ignored, and no links give no rows.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"),
                         (F.col(a).isNull() | F.col(b).isNull()).alias("gap"))
    edges = checkpointed(edges.where("not gap and a != b").select("a", "b").distinct())
    mark = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == mark or not state[0]:
            break
        mark = state
        edges = checkpointed(_to_smaller(_to_smallest(edges).distinct()).distinct())
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select(F.col("b"), F.col("b")).distinct())


def spanning_links(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what a matrix of links between nodes a (rows) and b (columns) connects."""
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    linked, a, b = linked[np.ix_(rows, columns)], a[rows], b[columns]
    if not len(a):
        return a, b
    most = np.iinfo(np.int64).max
    la, lb = a, b
    while True:
        new_a = np.minimum(la, np.where(linked, lb, most).min(axis=1))
        new_b = np.minimum(lb, np.where(linked, new_a[:, None], most).min(axis=0))
        if (new_a == la).all() and (new_b == lb).all():
            return np.concatenate([a, b]), np.concatenate([la, lb])
        la, lb = new_a, new_b
