"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketbars.llm.frames import kept


LINKS_A_TASK = 1 << 18


def _large_star(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours move to its smallest neighbour."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, component) for all links of one task, whose smallest nodes are the roots of trees."""
    up: dict[int, int] = {}

    def root(node: int) -> int:
        while up.setdefault(node, node) != node:
            up[node] = node = up[up[node]]
        return node

    for batch in batches:
        for high, low in zip(*(c.to_pylist() for c in batch.columns)):
            a, b = root(high), root(low)
            up[max(a, b)] = min(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(list(up), pa.int64()), pa.array([root(n) for n in up], pa.int64())], names=["node", "component"])


def components(links: DataFrame, links_a_task: int = LINKS_A_TASK) -> DataFrame:
    """(node, component) for every node of `links` (a long, b long); component is its smallest reachable node.

    Alternating large-star and small-star steps turn every component into a star
    around its smallest node.  Links never multiply, and each step aggregates
    before it shuffles, so a node with very many links stays cheap.  A graph of
    no more than `links_a_task` links is joined in one task instead, without any shuffle.
    Null ends and links of a node to itself are ignored.
    """
    a, b = links.columns[:2]
    now = kept(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen[0] <= links_a_task:
            return now.coalesce(1).mapInArrow(_joined, "node long, component long")
        if seen == mark:
            break
        mark = seen
        now = kept(_small_star(_large_star(now)))
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
