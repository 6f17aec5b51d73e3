import numpy as np
from pyspark.sql import functions as F

from tickcast.llm import mixing


def test_sources_stay_within_a_block_of_their_share():
    blocks, weights = [500, 300, 200], [0.5, 0.3, 0.2]
    order = np.array(mixing.block_order(blocks, weights))
    for source, weight in enumerate(weights):
        placed = np.cumsum(order == source)
        assert np.abs(placed - weight * np.arange(1, len(order) + 1)).max() < 1
        assert placed[-1] == blocks[source]


def test_every_row_has_one_place(spark, odd_documents, no_documents):
    rows = spark.range(1_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "large").alias("source"))
    for weights in (None, {"large": 0.9, None: 0.1}, {"large": 1.0}, {}):
        places = mixing.mixed_positions(rows, weights, block_rows=7).toPandas()
        assert sorted(places.position) == list(range(1_000))
        assert sorted(places.doc_id) == list(range(1_000))
    mixed = mixing.mix(odd_documents)
    assert mixed.columns == odd_documents.columns and mixed.count() == odd_documents.count()
    assert mixing.mixed_positions(no_documents).count() == 0
