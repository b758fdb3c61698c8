"""Connected components of a link table by alternating large-star and small-star steps.

Each step is an aggregate and a join on the node, so no task ever holds all
neighbours of a node; adaptive execution splits a node with very many. Between
steps, every task contracts the links that it has anyway. The links that are
left go to as many tasks as their number needs: a small table costs no
shuffles over many partitions, however many the session has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import freeze

TASK_LINKS = 100_000  # a step has a task for each so many links
HELD_LINKS = 1_000_000  # links that a task contracts at once


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links (a, b) that reaches a smaller one, and the smallest that it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer links that connect the same nodes."""

    def settle(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = (np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in smallest_reachable(a, b)], ["a", "b"])

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= HELD_LINKS:
            yield settle(held)
            held, n = [], 0
    if n:
        yield settle(held)


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _unsettled(links: DataFrame) -> tuple[int, int]:
    """Number of links, and of nodes with several smaller neighbours or with one that isn't the smallest itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    found = nodes.agg(F.sum("up").alias("links"), F.count_if(F.expr("up > 1 or up > 0 and n > up")).alias("unsettled")).first()
    return found["links"] or 0, found["unsettled"]


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for every node of ``links`` (a, b: long) but the smallest.

    A node that is the smallest of its component has no row; it is its own
    component. Links to itself and repeated links are ignored.
    """
    links = freeze(links.where("a != b").select("a", "b").mapInArrow(_contract, "a long, b long"))
    while True:
        n, unsettled = _unsettled(links)
        tasks = n // TASK_LINKS + 1
        if not unsettled:
            return links.coalesce(tasks).select(F.col("a").alias("node"), F.col("b").alias("component"))
        stars = _small_star(_large_star(links.coalesce(tasks))).coalesce(tasks)
        links = freeze(stars.mapInArrow(_contract, "a long, b long"))
