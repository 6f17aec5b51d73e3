"""Document lengths from flat token files that have no index.

A file is a run of ids cut into blocks anywhere, also within a document; each
document ends with a separator id. Each block is read and searched once, on its
own. Running totals over the separators' places, first within stretches of
blocks and then over the stretches, tell where the document that is open at a
block's start began. So even a single huge file is spread over many tasks.

Ids after a file's last separator are no document. Blocks with null or empty
ids hold nothing. A block that is there twice counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.llm.store import LARGE_ROWS, stored

STRETCH_BLOCKS = 1_024


def _ends(separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for value in batch["ids"]:
                ids = np.frombuffer(value.as_py() or b"", "<u4")
                sizes.append(len(ids))
                ends.append(np.flatnonzero(ids == separator) + 1)
            columns = [pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["file"], batch["block"], *columns], ["file", "block", "n_ids", "ends"])

    return run


def _or_zero(*columns: Column) -> Column:
    return F.coalesce(*columns, F.lit(0).cast("long"))


def count_tokens(blocks: DataFrame, separator: int, stretch_blocks: int = STRETCH_BLOCKS) -> DataFrame:
    """file, document (0-based, in its file), start and n_tokens (with the separator) of every document.

    `blocks` has file, block (ascending within a file) and ids (little-endian
    unsigned 32-bit integers).
    """
    blocks = blocks.select(F.col("file").cast("long").alias("file"), F.col("block").cast("long").alias("block"), "ids")
    found = blocks.mapInArrow(_ends(separator), "file long, block long, n_ids long, ends array<long>")
    found = stored(found, "separators", LARGE_ROWS).dropDuplicates(["file", "block"]).withColumn("stretch", F.floor(F.col("block") / stretch_blocks))

    earlier = Window.partitionBy("file", "stretch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumns({"ids_in": _or_zero(F.sum("n_ids").over(earlier)), "documents_in": _or_zero(F.sum(F.size("ends")).over(earlier))})
    found = found.withColumn("last_end", F.col("ids_in") + F.array_max("ends"))
    found = found.withColumn("opened_in", F.max("last_end").over(earlier))

    stretches = found.groupBy("file", "stretch").agg(F.sum("n_ids").alias("n_ids"), F.sum(F.size("ends")).alias("n_documents"), F.max("last_end").alias("last_end"))
    earlier = Window.partitionBy("file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumns({"ids_to": _or_zero(F.sum("n_ids").over(earlier)), "documents_to": _or_zero(F.sum("n_documents").over(earlier))})
    stretches = stretches.withColumn("opened_to", F.max(F.col("ids_to") + F.col("last_end")).over(earlier))

    found = found.join(stretches.select("file", "stretch", "ids_to", "documents_to", "opened_to"), ["file", "stretch"]).select(
        "file",
        "ends",
        (F.col("ids_to") + F.col("ids_in")).alias("ids_before"),
        (F.col("documents_to") + F.col("documents_in")).alias("documents_before"),
        _or_zero(F.col("ids_to") + F.col("opened_in"), F.col("opened_to")).alias("opened"),
    )

    def document(end: Column, i: Column) -> Column:
        start = F.when(i == 0, F.col("opened")).otherwise(F.col("ids_before") + F.get("ends", i - 1))
        return F.struct((F.col("documents_before") + i).alias("document"), start.alias("start"), (F.col("ids_before") + end - start).alias("n_tokens"))

    return found.select("file", F.inline(F.transform("ends", document)))
