"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.store import stored

PART_LINKS = 1_000_000


def _totals(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links, and the smallest node that these links connect it to."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    return nodes, nodes[root]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [(batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches]
    if links:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in smallest_linked(*map(np.concatenate, zip(*links)))], ["a", "b"])


def connected_components(links: DataFrame, part_links: int = PART_LINKS) -> DataFrame:
    """node and component (its smallest node) for all nodes of the links `a`, `b`.

    The links are dealt into parts of about `part_links`, and each part is
    replaced by links from its nodes to the smallest node that they reach
    there. With more than one part, two steps then bring parts together
    (Kiveris et al., 2014): link all larger neighbours of a node to its smallest
    one, then all smaller ones. This repeats until nothing changes. Minima are
    found by partial aggregation, so a node with very many links is no burden to
    one task.
    """
    links = stored(links.where("a != b").select("a", "b"), "graph")
    before = None
    while True:
        parts = -(-links.count() // part_links)
        # One part is complete only if a single task has all of it, whatever number of partitions a shuffle gets.
        dealt = links.repartition(parts, "a", "b") if parts > 1 else links.coalesce(1)
        stars = stored(dealt.mapInArrow(_stars, "a long, b long"), "graph")
        if parts <= 1:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = stars.where("a != b").distinct()
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        large = stored(large, "graph")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        links = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "graph")
        after = _totals(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
