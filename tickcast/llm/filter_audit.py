"""What each of five text filters removes, alone and in any order, kept current as files land.

The filters reject a text that
  A  has under 200 words,
  B  has fewer distinct words than half its words,
  C  has more than 2 % of its characters in A-Z,
  D  holds any of `#$%&*|`,
  E  equals the text of a document with a smaller id.

Files are read as a stream in available-now micro-batches. What A to D say of a
text is known at once. For E, keyed state remembers the smallest id seen with
each text; a key stands for about a thousand texts, since a call for each text
would cost more than all the rest. A document with a smaller id takes that place: the counters then lose
what they counted for the earlier one, and count it again as a copy. All that a
micro-batch adds to the counters is kept as a table of its own, so a batch that
is repeated after a failure replaces its own rows.

Copies of a text in one batch of rows are counted before they are sent to its
state, so a text that makes up much of the corpus is no burden to one task.

A null text is empty; a null source is the empty string. Rows without a doc_id
are never copies, and no other row is a copy of theirs. Rows that repeat a
doc_id and its text are judged alike. Documents without labels count as neither
good nor toxic; of several labels of a document, the higher ones count.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickcast.llm.store import table
from tickcast.llm.text import Rolling, Text, pieces, words
from tickcast.session import new_work_dir
from tickcast.sources.files import exists

FILTERS = "ABCDE"
COPY, GOOD, TOXIC = 1 << 4, 1 << 5, 1 << 6  # bits of a cell, after those of A to D
CELLS = 1 << 7
FILES_PER_BATCH = 1_000
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
CHARACTER = (np.arange(256) & 0xC0) != 0x80  # first bytes of characters

JUDGED = "doc_id long, part string, failed int, text_key binary"
CONDENSED = "text_key binary, doc_id long, settled boolean, part string, cell int, n long"
CHANGES = "part string, cell int, n long"
TEXTS_PER_KEY = 1_000


def failures(text: Text) -> np.ndarray:
    """Bits of the filters A to D that reject each text of a piece."""
    found = words(text)
    hashes = Rolling(text.data).of(found.start, found.end)
    order = np.lexsort((hashes, found.row))
    row, hashes = found.row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    distinct = np.bincount(row[new], minlength=len(found.count))
    capitals, characters, symbols = (np.diff(np.concatenate(([0], np.cumsum(kind[text.data])))[text.offsets]) for kind in (CAPITALS, CHARACTER, SYMBOLS))
    rejected = found.count < 200, 100 * distinct < 50 * found.count, 100 * capitals > 2 * characters, symbols > 0
    return sum(x.astype(np.int32) << i for i, x in enumerate(rejected))


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in pieces(batch["text"]):
            n, data = text.end - text.first, text.data.tobytes()
            keys = [hashlib.blake2b(data[i:j], digest_size=16).digest() for i, j in zip(text.offsets[:-1].tolist(), text.offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(text.first, n), batch["part"].slice(text.first, n), pa.array(failures(text), pa.int32()), pa.array(keys, pa.binary())], ["doc_id", "part", "failed", "text_key"])


def _condensed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that may come first with their text, as counts by text; and all others as counts that are settled."""
    for batch in batches:
        rows = list(zip(*[batch[c].to_pylist() for c in ("text_key", "doc_id", "part", "cell")]))
        least: dict[bytes, int] = {}
        for key, doc, _, _ in rows:
            if doc is not None:
                least[key] = min(doc, least.get(key, doc))
        firsts, settled = Counter(), Counter()
        for key, doc, part, cell in rows:
            if doc is not None and doc == least[key]:
                firsts[key, doc, part, cell] += 1
            else:
                settled[part, cell if doc is None else cell | COPY] += 1
        counts = [(key, doc, False, *x, n) for (key, doc, *x), n in firsts.items()] + [(rows[0][0], 0, True, *x, n) for x, n in settled.items()]
        columns = zip(*counts) if counts else [[]] * 6
        types = pa.binary(), pa.int64(), pa.bool_(), pa.string(), pa.int32(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["text_key", "doc_id", "settled", "part", "cell", "n"])


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new rows of some texts add to the counters, and take back from them.

    State: the smallest id of each text, and the counts of the rows that have it.
    """
    texts: dict[bytes, tuple[int, dict]] = pickle.loads(state.get[0]) if state.exists else {}
    changes = Counter()
    for frame in frames:
        for text, doc, settled, part, cell, n in zip(*[frame[c].tolist() for c in ("text_key", "doc_id", "settled", "part", "cell", "n")]):
            if settled:
                changes[part, cell] += n
                continue
            least, firsts = texts.get(text, (doc, {}))
            if doc > least:
                changes[part, cell | COPY] += n
                continue
            if doc < least:
                for (own, earlier), m in firsts.items():
                    changes[own, earlier] -= m
                    changes[own, earlier | COPY] += m
                firsts = {}
            changes[part, cell] += n
            texts[text] = doc, firsts | {(part, cell): n + firsts.get((part, cell), 0)}
    state.update((pickle.dumps(texts),))
    yield pd.DataFrame([(*x, n) for x, n in changes.items() if n], columns=["part", "cell", "n"])


def _keys(spark: SparkSession, path: str, folder: str) -> int:
    """Number of keys for the state in `folder`, which stays as it was at first."""
    if not exists(spark, f"{folder}/keys"):
        spark.createDataFrame([(1 + spark.read.parquet(path).count() // TEXTS_PER_KEY,)], "n long").write.parquet(f"{folder}/keys")
    return spark.read.parquet(f"{folder}/keys").first().n


def count_failures(spark: SparkSession, path: str, labels: DataFrame, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """part, cell (bits of what rejects a text and of its labels) and n, after all files that match `path`.

    `folder` keeps the state and the counters. With the same folder, a later run
    reads only files that are new.
    """
    schema = spark.read.parquet(path).schema
    documents = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text")
    flag = lambda name, bit: F.when(F.max(name) == 1, bit).otherwise(0)
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((flag("quality", GOOD) + flag("toxic", TOXIC)).alias("labels"))
    judged = documents.mapInArrow(_judged, JUDGED).join(known, "doc_id", "left")
    cells = judged.select("text_key", "doc_id", "part", (F.col("failed") + F.coalesce("labels", F.lit(0))).alias("cell"))
    keyed = cells.mapInArrow(_condensed, CONDENSED).withColumn("key", F.pmod(F.xxhash64("text_key"), F.lit(_keys(spark, path, folder))))
    changes = keyed.groupBy("key").applyInPandasWithState(_changes, CHANGES, "texts binary", "append", GroupStateTimeout.NoTimeout)

    def keep(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "cell").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/counters/batch={number}")

    changes.writeStream.foreachBatch(keep).option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start().awaitTermination()
    counters = spark.read.schema(CHANGES).parquet(f"{folder}/counters/batch=*")
    return counters.groupBy("part", "cell").agg(F.sum("n").alias("n")).where("n != 0")


MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in MEASURES)


def measures() -> tuple[list[tuple[str, int]], np.ndarray]:
    """Order and step of each row of a part, and the share of each cell in each measure of that row."""
    rows = [("".join(order), step) for order in permutations(FILTERS) for step in range(1, len(FILTERS) + 1)]
    cell = np.arange(CELLS)
    failed = cell & (GOOD - 1)
    shares = np.zeros((len(rows), len(MEASURES), CELLS), np.int64)
    for own, (order, step) in zip(shares, rows):
        bit = 1 << FILTERS.index(order[step - 1])
        earlier = sum(1 << FILTERS.index(x) for x in order[: step - 1])
        fails, gone = failed & bit > 0, failed & earlier > 0
        removed = fails & ~gone
        turns = 120 // np.maximum(np.bitwise_count(failed), 1)  # orders in which a failed filter comes first
        own[:] = ~fails & ~gone, removed, fails & gone, failed == bit, removed & (cell & GOOD > 0), removed & (cell & TOXIC > 0), fails * turns
    return rows, shares


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, shares = measures()
    orders, steps = zip(*rows)
    for batch in batches:
        for part, cells in zip(batch["part"], batch["cells"]):
            counts = np.zeros(CELLS, np.int64)
            for x in cells.as_py():
                counts[x["cell"]] = x["n"]
            values = shares @ counts
            columns = [pa.repeat(part, len(rows)), pa.array(orders), pa.array(steps, pa.int32()), *[pa.array(v) for v in values.T]]
            yield pa.RecordBatch.from_arrays(columns, ["part", "filter_order", "step", *MEASURES])


def interactions(counts: DataFrame) -> DataFrame:
    """A row for each part, order of the filters and step, from the counters of `count_failures`.

    `kept` remain after the step, `removed` go in it, `redundant` fail its
    filter but went before, `unique_fails` fail no other filter. `good_lost` and
    `toxic_lost` are among the removed. `shapley` adds up what the filter
    removes over all 120 orders.
    """
    return counts.groupBy("part").agg(F.collect_list(F.struct("cell", "n")).alias("cells")).mapInArrow(_report, REPORT)  # at most 128 cells a part


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter removes from every source, in each order of the filters."""
    counts = count_failures(spark, f"{data_dir}/documents.parque[t]", table(spark, data_dir, "labels"), new_work_dir(spark, "filter-audit"))
    return interactions(counts)
