"""Removal of long byte strings that already occur earlier in a corpus.

A byte goes if a string of `LENGTH` bytes covers it that also starts earlier:
in a document with a smaller doc_id, or earlier in the same one. Occurrences
may overlap, and are judged on the input.

Every such string holds a minimizer, the `GRAM`-byte string with the smallest
hash. Strings that share one lie together in a context, some 35 bytes further
than the last. Contexts are sorted by minimizer, so one pass finds those seen
before, which go as a whole, and those that differ around a known minimizer,
as at the ends of a repeated passage. Only the latter's strings are compared
one by one. Sorted ranges split anywhere, so a passage with very many copies
is no hot group.

Null texts are empty. Texts shorter than `LENGTH` lose nothing. Rows that
repeat a doc_id and its text count as one document; a row with a null doc_id
loses nothing and is compared with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.llm.store import stored, table
from tickcast.llm.text import Rolling, mix, pieces

LENGTH, GRAM = 100, 32
WINDOW = LENGTH - GRAM + 1
PLACE_BITS = 28  # positions of a piece; the other bits order the hashes
COUNT_BITS = 7  # a span is one number: where its first string starts, then how many strings it has
ONE_STRING = 1


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in pieces(batch["text"]):
            if len(text.data) < LENGTH:
                continue
            rolling = Rolling(text.data)
            place = np.arange(len(text.data) - GRAM + 1)
            gram = mix(rolling.of(place, place + GRAM) + np.uint64(7))
            low = np.uint64((1 << PLACE_BITS) - 1)
            chosen = (_window_minima((gram & ~low) | place.astype(np.uint64), WINDOW) & low).astype(np.int64)
            start = np.arange(len(chosen))
            row = np.searchsorted(text.offsets, start, "right") - 1
            inside = start + LENGTH <= text.offsets[row + 1]
            start, row, chosen = start[inside], row[inside], chosen[inside]
            if not len(start):
                continue
            first = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]))))
            count = np.diff(np.append(first, len(start)))
            begin, row = start[first], row[first]
            context = rolling.of(begin, begin + count - 1 + LENGTH) + mix(count.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"][text.first : text.end].take(pa.array(row)),
                    pa.array(((begin - text.offsets[row]) << COUNT_BITS) | count),
                    pa.array(gram[chosen[first]].view(np.int64)),
                    pa.array(context.view(np.int64)),
                ],
                ["doc_id", "span", "gram", "context"],
            )


def _unpacked(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of strings of each span."""
    spans = spans.to_numpy()
    return spans >> COUNT_BITS, spans & ((1 << COUNT_BITS) - 1)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that repeat an earlier one of their key, and rows that are open.

    Rows come sorted by group, key, doc_id and span. The first row of a key is
    open if its group has other keys, or if it is at an edge of the partition,
    beyond which the group may go on.
    """
    names = ["group", "key", "doc_id", "span"]
    held, held_open = [np.zeros(0, np.int64)] * 4, True
    for batch in batches:
        if not len(batch):
            continue
        rows = [np.concatenate((old, batch[name].to_numpy())) for old, name in zip(held, names)]
        group, key, doc, span = rows
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        firsts = np.flatnonzero(new)
        first = firsts[np.cumsum(new) - 1]
        repeat = (doc != doc[first]) | (span != span[first])
        shared = np.append(group[firsts[1:]] == group[firsts[:-1]], False)
        shared[1:] |= shared[:-1].copy()
        shared[0] |= held_open
        held, held_open = [x[firsts[-1:]] for x in rows], bool(shared[-1])
        chosen = np.concatenate((np.flatnonzero(repeat), firsts[:-1][shared[:-1]]))
        yield pa.RecordBatch.from_arrays([*[pa.array(x[chosen]) for x in rows[1:]], pa.array(repeat[chosen])], [*names[1:], "repeat"])
    yield pa.RecordBatch.from_arrays([*map(pa.array, held[1:]), pa.array(np.zeros(len(held[0]), bool))], [*names[1:], "repeat"])


def _sorted_repeats(rows: DataFrame, group: str, key: str) -> DataFrame:
    by = [*dict.fromkeys([group, key]), "doc_id", "span"]
    rows = rows.repartitionByRange(*by).sortWithinPartitions(*by).select(F.col(group).alias("group"), F.col(key).alias("key"), "doc_id", "span")
    return stored(rows.mapInArrow(_repeats, "key long, doc_id long, span long, repeat boolean"), "repeats")


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of each string that starts in a context listed for its document."""
    for batch in batches:
        for i in range(len(batch)):
            for text in pieces(batch["text"].slice(i, 1)):
                begin, n = _unpacked(batch["contexts"][i].values)
                start = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
                hashes = Rolling(text.data).of(start, start + LENGTH)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.repeat(batch["doc_id"][i], len(start)), pa.array((start << COUNT_BITS) | ONE_STRING)], ["string", "doc_id", "span"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if spans.is_valid:
                start, n = _unpacked(spans.values)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + n - 1 + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans_gone = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            kept = data[~gone].tobytes()
            rows.append((doc.as_py(), len(data), int(gone.sum()), spans_gone, hashlib.sha256(kept).hexdigest(), kept))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 6, types)], names)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (runs removed), kept (bytes that stay) and their SHA-256."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(texts.where("doc_id is not null").mapInArrow(_contexts, "doc_id long, span long, gram long, context long"), "contexts")
    contexts = _sorted_repeats(found, "gram", "context")
    unclear = contexts.where("not repeat").groupBy("doc_id").agg(F.collect_list("span").alias("contexts"))
    strings = _sorted_repeats(stored(texts.join(unclear, "doc_id").mapInArrow(_strings, "string long, doc_id long, span long"), "strings"), "string", "string")

    place = F.struct("doc_id", "span")
    edges = strings.where("not repeat").withColumn("first", F.min(place).over(Window.partitionBy("key")))  # two rows a partition
    spans = contexts.where("repeat").select("doc_id", "span").unionByName(strings.where("repeat").select("doc_id", "span"))
    spans = spans.unionByName(edges.where(place != F.col("first")).select("doc_id", "span")).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(_removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what stays."""
    return remove_repeats(table(spark, data_dir, "documents")).drop("kept")
