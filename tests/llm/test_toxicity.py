import os

from tickcast.llm import toxicity
from tickcast.llm.store import table
from tests.conftest import data_root


def test_tells_held_out_toxic_texts(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = toxicity.toxicity_scores(spark, folder).where("held_out").join(table(spark, folder, "labels"), "doc_id").where("toxic is not null").toPandas()
    toxic, clean = (rows.score[rows.toxic == t].to_numpy() for t in (1, 0))
    assert (toxic[:, None] > clean[None, :]).mean() > 0.9
    assert (clean < 0.5).mean() > 0.95 and (toxic >= 0.5).mean() > 0.7


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(6, 1), (7, None), (None, 1), (3, 0)], "doc_id long, toxic int")
    model = toxicity.train(odd_documents, labels)
    assert toxicity.score(odd_documents, model).where("score between 0 and 1").count() == odd_documents.count()
    assert toxicity.keep_clean(odd_documents, model).columns == odd_documents.columns
    assert toxicity.score(no_documents, toxicity.train(no_documents, labels.limit(0))).count() == 0
