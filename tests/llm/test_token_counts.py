import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickcast.llm.store import LARGE_ROWS, stored
from tickcast.llm.token_counts import count_tokens


def test_documents_across_blocks(spark):
    ids = np.random.default_rng(5).integers(0, 9, 5_000).astype("<u4")
    ids[100:900] = 8
    rows = [(f, i // 70, ids[i : i + 70].tobytes()) for f in (0, 1) for i in range(0, len(ids), 70)]
    blocks = spark.createDataFrame([*rows, rows[3], (2, 0, None), (3, 0, b"")], "file long, block long, ids binary")
    ends = np.flatnonzero(ids == 0) + 1
    expected = [(f, i, int(s), int(e - s)) for f in (0, 1) for i, (s, e) in enumerate(zip([0, *ends], ends))]
    for stretch_blocks in (1_024, 3):
        assert sorted(tuple(r) for r in count_tokens(blocks, 0, stretch_blocks).collect()) == expected
    assert count_tokens(blocks.limit(0), 0).count() == 0


def test_rows_of_file_blocks_reach_python_a_few_megabytes_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    blocks = stored(spark.range(24).select(F.repeat(F.lit("x"), 1 << 20).cast("binary").alias("ids")).coalesce(1), "blocks")
    found = stored(blocks.mapInArrow(sizes, "size long"), "sizes", LARGE_ROWS)
    assert max(r.size for r in found.collect()) < 8 << 20
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "4096"
