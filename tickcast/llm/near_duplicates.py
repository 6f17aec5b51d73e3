"""Near-duplicate texts by SetSketch registers, confirmed on full shingle sets.

A text is the set of its 4-word shingles (all words as one shingle if there
are fewer), A-Z lower-cased. Each of the 200 registers of its sketch (Ertl,
2021) holds the smallest of exponential variates drawn for the shingles, on an
exponentially spaced scale. Equal registers are as frequent as shared
shingles, so texts that agree in a band of registers become candidates. Within
a band, texts are sorted by further registers and paired with their
neighbours: a group of any size gives as many pairs as it has texts. A joint
likelihood estimate drops poor candidates, and the full sets confirm the rest.
Groups too large for their neighbours to cover, which these links have not
joined, are then compared in full, each text with every other, in blocks.
Every link reported is exact. Two texts that share four fifths of their
shingles agree in no band, and can be missed, about once in eight million.

Null, empty and blank texts have an empty set and are linked with nothing.
Texts with equal sets are one text to all steps but the last. Rows with a null
doc_id get a result of their own, with a null component. Rows that repeat a
doc_id are linked like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.components import connected_components
from tickcast.llm.store import stored, table
from tickcast.llm.text import FOLDED_CODE, Rolling, Text, mix, pieces, sequence_hashes, words

SHINGLE = 4
BANDS, ROWS = 40, 5
REGISTERS = BANDS * ROWS
SPACING = 1.001
TOP = 40_000  # register value of variates near zero
LEAST_ESTIMATE = 0.65  # five standard errors below the threshold of 0.8
BLOCK_TEXTS, BLOCK_SHINGLES = 500, 500_000  # of either half of a block of texts compared in full
COMMON = 32  # shingles in more texts of a block are counted by matrix products


def shingle_sets(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text of a piece, and the text each belongs to."""
    found = words(text)
    hashes = Rolling(text.data, FOLDED_CODE).of(found.start, found.end)
    shingles, rows = [], []
    runs = sequence_hashes(hashes, SHINGLE)
    inside = np.flatnonzero(found.row[: len(runs)] == found.row[SHINGLE - 1 :][: len(runs)])
    shingles.append(runs[inside])
    rows.append(found.row[inside])
    firsts = np.cumsum(found.count) - found.count
    for length in range(1, SHINGLE):
        short = np.flatnonzero(found.count == length)
        if len(short):
            shingles.append(sequence_hashes(hashes, length)[firsts[short]])
            rows.append(short)
    shingle, row = np.concatenate(shingles), np.concatenate(rows)
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    return shingle[new], row[new]


def sketches(shingle: np.ndarray, row: np.ndarray, texts: int) -> np.ndarray:
    """Registers of each text.

    A shingle's variates are the points of a Poisson process dealt out to the
    registers at random. They come in ascending order, so a shingle is done
    once its next point exceeds all registers of its text.
    """
    least = np.full((texts, REGISTERS), np.inf)
    point, active, state = np.zeros(len(shingle)), np.arange(len(shingle)), shingle.copy()
    while len(active):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        point = point - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / REGISTERS
        register = (mix(state) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(least.reshape(-1), row[active] * REGISTERS + register, point)
        alive = point < least.max(axis=1)[row[active]]
        active, point, state = active[alive], point[alive], state[alive]
    with np.errstate(divide="ignore"):
        scaled = np.floor(1 - np.log(least) / np.log(SPACING)) + TOP / 2
    return np.clip(np.nan_to_num(scaled, neginf=0), 0, TOP).astype(np.uint16)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in pieces(batch["text"]):
            shingle, row = shingle_sets(text)
            texts = text.end - text.first
            size = np.bincount(row, minlength=texts)
            ends = np.concatenate(([0], np.cumsum(size)))
            digest = [np.concatenate(([np.uint64(0)], np.cumsum(mix(shingle ^ np.uint64(salt)), dtype=np.uint64))) for salt in (11, 29)]
            digest = [(x[ends[1:]] - x[ends[:-1]]).view(np.int64) for x in digest]
            registers = sketches(shingle, row, texts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][text.first : text.end], pa.array(size), *map(pa.array, digest), pa.array([x.tobytes() for x in registers], pa.binary())],
                ["doc_id", "n_shingles", "digest", "digest2", "sketch"],
            )


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text and band: hash of the band's registers, the next four registers, and the other columns."""
    for batch in batches:
        others = [name for name in batch.schema.names if name != "sketch"]
        registers = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS).astype(np.uint64)
        for band in range(BANDS):
            turned = np.roll(registers, -band * ROWS, axis=1)
            key = np.full(len(turned), band, np.uint64)
            for i in range(ROWS):
                key = mix(key * np.uint64(65_537) + turned[:, i])
            rest = sum(turned[:, ROWS + i] << np.uint64(48 - 16 * i) for i in range(4))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(rest.view(np.int64)), *[batch[x] for x in others]], ["key", "rest", *others])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs `a`, `b` of neighbours, and as `a` without `b` the keys of groups that have other pairs.

    Those are groups of more than three texts, and any that may go on in the
    partition before or after.
    """
    last = [np.zeros(0, np.int64)] * 2
    for batch in batches:
        key, doc = (np.concatenate((old, batch[name].to_numpy())) for old, name in zip(last, ("key", "doc_id")))
        if not len(key):
            continue
        wide = np.unique(key[3:][key[3:] == key[:-3]])
        if not len(last[0]):
            wide = np.append(wide, key[0])
        yield pa.RecordBatch.from_arrays([pa.array(wide), pa.nulls(len(wide), pa.int64())], ["a", "b"])
        last = [key[-3:], doc[-3:]]
        for step in (1, 2):
            same = np.flatnonzero(key[step:] == key[:-step])
            a, b = doc[same], doc[same + step]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
    yield pa.RecordBatch.from_arrays([pa.array(last[0][-1:]), pa.nulls(len(last[0][-1:]), pa.int64())], ["a", "b"])


def estimate(first: np.ndarray, second: np.ndarray, n_first: np.ndarray, n_second: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity, given which of two texts' registers is larger and the set sizes.

    With u and v the sets' shares of the summed sizes, the first's register is
    larger with chance u - vJ, the second's with v - uJ, and both are equal
    with chance (1 + J)(u + v) - 1, in the limit of fine spacing.
    """
    u = (n_first / (n_first + n_second))[:, None]
    larger, smaller = ((first > second).sum(axis=1)[:, None], (first < second).sum(axis=1)[:, None])
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)
    chances = np.maximum(u - (1 - u) * j, 1e-9), np.maximum(1 - u - u * j, 1e-9), np.maximum(j, 1e-9)
    likelihood = larger * np.log(chances[0]) + smaller * np.log(chances[1]) + (first.shape[1] - larger - smaller) * np.log(chances[2])
    return np.take_along_axis(j, likelihood.argmax(axis=1)[:, None], 1)[:, 0]


def _estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), 2_000):
            part = batch.slice(i, 2_000)
            a, b = (np.frombuffer(b"".join(part[x].to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in ("sketch_a", "sketch_b"))
            near = estimate(a, b, part["n_a"].to_numpy().astype(float), part["n_b"].to_numpy().astype(float))
            yield pa.RecordBatch.from_arrays([part["a"], part["b"], pa.array(near)], ["a", "b", "near"]).filter(pa.array(near >= LEAST_ESTIMATE))


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                part, linked = batch.slice(i, 200), []
                sets = []
                for side in ("text_a", "text_b"):
                    own = []
                    for text in pieces(part[side]):
                        shingle, row = shingle_sets(text)
                        own += np.split(shingle, np.searchsorted(row, np.arange(1, text.end - text.first)))
                    sets.append(own)
                for a, b in zip(*sets):
                    both = np.sort(np.concatenate((a, b)), kind="stable")
                    shared = int((both[1:] == both[:-1]).sum())
                    linked.append(100 * shared >= percent * (len(both) - shared))
                yield pa.RecordBatch.from_arrays([part["a"], part["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def shared_shingles(shingle: np.ndarray, row: np.ndarray, texts: int) -> np.ndarray:
    """Number of shingles that each two of a few texts share, in the upper triangle."""
    order = np.lexsort((row, shingle))
    row = row[order]
    _, term, count = np.unique(shingle[order], return_inverse=True, return_counts=True)
    shared = np.zeros(texts * texts, np.int64)
    rare = count[term] <= COMMON
    rare_row, rare_term = row[rare], term[rare]
    for step in range(1, COMMON):
        same = np.flatnonzero(rare_term[step:] == rare_term[:-step])
        if not len(same):
            break
        pair, n = np.unique(rare_row[same] * texts + rare_row[same + step], return_counts=True)
        shared[pair] += n
    shared = shared.reshape(texts, texts)
    row, term = row[~rare], np.unique(term[~rare], return_inverse=True)[1]
    for first in range(0, int(term.max(initial=-1)) + 1, 4_096):
        own = slice(*np.searchsorted(term, (first, first + 4_096)))
        holds = np.zeros((texts, 4_096), np.float32)
        holds[row[own], term[own] - first] = 1
        shared += (holds @ holds.T).astype(np.int64)
    return np.triu(shared, 1)


def _links_between(percent: int):
    """A link for each two components of a block that have one."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        doc, component = block["doc_id"].to_numpy(), np.unique(block["component"].to_numpy(), return_inverse=True)[1]
        a = b = np.zeros(0, np.int64)
        if component.any():
            found = [(shingle, row + text.first) for column in block["text"].chunks for text in pieces(column) for shingle, row in [shingle_sets(text)]]
            shingle, row = (np.concatenate(x) for x in zip(*found))
            size, shared = np.bincount(row, minlength=len(doc)), shared_shingles(shingle, row, len(doc))
            linked = (shared > 0) & (100 * shared >= percent * (size[:, None] + size - shared)) & (component[:, None] != component)
            a, b = np.nonzero(linked)
            low, high = np.minimum(component[a], component[b]), np.maximum(component[a], component[b])
            first = np.unique(low * len(doc) + high, return_index=True)[1]
            a, b = doc[a[first]], doc[b[first]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return run


def _links_in_wide_groups(texts: DataFrame, keys: DataFrame, members: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each group of a key.

    A group is dealt into parts, and every two parts are a block.
    """
    placed = texts.join(members.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"), "sketch")
    bands = placed.mapInArrow(_band_keys, "key long, rest long, doc_id long, n_shingles long, component long").drop("rest")
    wide = stored(bands.join(keys, "key"), "wide-groups")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES))
    split = wide.groupBy("key").agg(parts.alias("parts"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key", "parts")
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.col("part")))
    rows = wide.join(split, "key").withColumn("part", part).withColumn("other", F.explode(others))
    rows = rows.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "doc_id", "component")
    return rows.join(documents.select("doc_id", "text"), "doc_id").groupBy("key", "low", "high").applyInArrow(_links_between(percent), "a long, b long")


def _confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    texts = documents.select("doc_id", "text")
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.mapInArrow(_links(percent), "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id linked directly or through others) and kept."""
    signed = stored(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_signatures, "doc_id long, n_shingles long, digest long, digest2 long, sketch binary"),
        "signatures",
    )
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "digest", "digest2"]
    distinct = stored(usable.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.min("sketch").alias("sketch")), "distinct-sets")
    texts = distinct.select(F.col("first_id").alias("doc_id"), "n_shingles", "sketch")
    bands = texts.select("doc_id", "sketch").mapInArrow(_band_keys, "key long, rest long, doc_id long")
    neighbours = bands.repartitionByRange("key", "rest", "doc_id").sortWithinPartitions("key", "rest", "doc_id").mapInArrow(_neighbours, "a long, b long")
    neighbours = stored(neighbours.where("b is null or a < b").distinct(), "neighbours")
    pairs, wide = neighbours.where("b is not null"), neighbours.where("b is null").select(F.col("a").alias("key"))
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    pairs = stored(pairs.mapInArrow(_estimates, "a long, b long, near double"), "candidates")

    # The likeliest partner of each text first: pairs that this already connects need no confirmation.
    best = pairs.groupBy("b").agg(F.max_by("a", "near").alias("a")).select("a", "b")
    links = stored(_confirmed(best, documents, percent), "links")
    members = connected_components(links)
    known = pairs
    for side in ("a", "b"):
        known = known.join(members.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
    open_pairs = known.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b").join(best, ["a", "b"], "left_anti")
    links = stored(links.unionByName(_confirmed(open_pairs, documents, percent)), "links")
    members = connected_components(links)
    others = stored(_links_in_wide_groups(texts, wide, members, documents, percent), "links")
    if not others.isEmpty():
        members = connected_components(links.unionByName(others))

    classes = distinct.join(members, distinct.first_id == members.node, "left").select(*same, F.coalesce("component", "first_id").alias("component"))
    return signed.join(classes, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document, and whether it is the one that stays."""
    return near_duplicates(table(spark, data_dir, "documents"))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows, with all their columns, that are the first of their group of near copies."""
    dropped = near_duplicates(documents).where("not kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
