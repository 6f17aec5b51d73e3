"""Order of a corpus in which each source keeps its target share throughout.

Each source is cut into blocks of shuffled documents. A block's release time
and deadline follow from its source's target weight, and the earliest deadline
goes first (proportionate-fair scheduling; Baruah et al., 1996). At any point,
a source is less than one block from its share. When a source runs out, the
others share its weight, so all documents appear exactly once.

A null source is a source of its own. Sources without a target weight, or with
one of 0, follow when all others have run out. Rows that repeat a doc_id, or have none, are
placed like any others.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.store import table
from tickcast.operators.ranking import global_rank
from tickcast.session import ensure_checkpoint_dir

MOST_BLOCKS = 1 << 16
FLATTENING = 0.7


def block_order(blocks: list[int], weights: list[float]) -> list[int]:
    """Source of each slot, for sources of so many blocks and such weights."""
    left, now = np.array(blocks, float), 0.0
    weights = np.array(weights, float)
    done, times = np.zeros(len(blocks)), [[(0.0, 0.0)] for _ in blocks]
    while (left > 1e-9).any():
        rate = np.where(left > 1e-9, weights, 0)
        rate = rate if rate.sum() > 0 else np.where(left > 1e-9, left, 0)
        rate = rate / rate.sum()
        step = (left[rate > 0] / rate[rate > 0]).min()
        now, done, left = now + step, done + rate * step, left - rate * step
        for source in np.flatnonzero(rate > 0):
            times[source].append((done[source], now))
        for source in np.flatnonzero((rate == 0) & (done == 0)):
            times[source] = [(0.0, now)]
    windows = []
    for n, points in zip(blocks, times):
        amount, when = zip(*points)
        edge = np.interp(np.arange(n + 1), amount, when)
        windows.append((np.floor(edge[:-1] + 1e-6), np.ceil(edge[1:] - 1e-6)))
    waiting = [(windows[s][0][0], s, 0) for s in range(len(blocks)) if blocks[s]]
    heapq.heapify(waiting)
    ready: list[tuple[float, int, int]] = []
    order: list[int] = []
    while waiting or ready:
        while waiting and (waiting[0][0] <= len(order) or not ready):
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (windows[source][1][block], source, block))
        _, source, block = heapq.heappop(ready)
        order.append(source)
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, (windows[source][0][block + 1], source, block + 1))
    return order


def mixed_positions(documents: DataFrame, weights: Mapping[str | None, float] | None = None, block_rows: int = 16) -> DataFrame:
    """doc_id, source, block (within its source) and position (0-based, in the whole mix) of every row.

    Without weights, a source's target is its size to the power `FLATTENING`,
    which favours small sources. Blocks grow beyond `block_rows` where there
    would be more than `MOST_BLOCKS`, so the order of blocks stays small.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    rows = documents.select("doc_id", F.col("source").cast("string").alias("source"), F.xxhash64("doc_id").alias("shuffled"))
    sizes = {r.source: r["count"] for r in rows.groupBy("source").count().collect()}
    sources = sorted(sizes, key=lambda s: (s is not None, s))
    block_rows = max(block_rows, -(-sum(sizes.values()) // MOST_BLOCKS))
    target = weights if weights is not None else {s: n**FLATTENING for s, n in sizes.items()}
    order = block_order([-(-sizes[s] // block_rows) for s in sources], [max(0.0, target.get(s, 0.0)) for s in sources])

    firsts, total = {}, 0
    for source in sources:
        firsts[source], total = total, total + sizes[source]
    starts, used, position = [], dict.fromkeys(sources, 0), 0
    for source in (sources[s] for s in order):
        starts.append((firsts[source] + used[source] * block_rows, source, used[source], position))
        position += min(block_rows, sizes[source] - used[source] * block_rows)
        used[source] += 1
    plan = spark.createDataFrame([(s, b, first, at) for first, s, b, at in starts], "of string, block long, first long, at long")
    source_starts = spark.createDataFrame(list(firsts.items()), "of string, source_first long")
    ranked = global_rank(rows, ["source", "shuffled", "doc_id"])
    ranked = ranked.join(F.broadcast(source_starts), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    ranked = ranked.withColumn("first", F.col("rank") - (F.col("rank") - F.col("source_first")) % block_rows)
    return ranked.join(F.broadcast(plan.drop("of")), "first").select("doc_id", "source", "block", (F.col("at") + F.col("rank") - F.col("first")).alias("position"))


def mix(documents: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The rows, with all their columns, sorted into the mix; rows that repeat a doc_id stay together."""
    places = mixed_positions(documents, weights).groupBy(F.col("doc_id").alias("placed_id")).agg(F.min("position").alias("place_in_mix"))
    return documents.join(places, F.col("doc_id") == F.col("placed_id"), "left").orderBy("place_in_mix").select(*[documents[c] for c in documents.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in the training order."""
    return mixed_positions(table(spark, data_dir, "documents"))
