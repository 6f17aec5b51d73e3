from pyspark.sql import functions as F

from tickcast.llm import secrets


def test_learns_from_labelled_findings(spark, odd_documents, no_documents):
    # Made-up strings in the shape of credentials, and harmless identifiers of the same length.
    text = F.when(F.col("id") % 2 == 0, F.concat(F.lit("use password="), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 20), F.lit(" here")))
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("src/a.py").alias("path"), text.alias("text"))
    rows = rows.fillna("see documentation_of_the_module here")
    found = secrets.findings(rows).withColumn("secret", (F.col("doc_id") % 2 == 0).cast("int"))
    words = secrets.dictionary(found)
    model = secrets.train(found.where("doc_id < 300"), words)
    verdicts = secrets.judge(secrets.findings(rows.where("doc_id >= 300")), model, words).collect()
    assert len(verdicts) == 100 and all(r.is_secret == (r.doc_id % 2 == 0) for r in verdicts)
    for frame, runs in ((odd_documents, 1), (no_documents, 0)):
        found = secrets.findings(frame.withColumn("path", F.lit(None).cast("string")))
        assert secrets.judge(found, model, words).count() == secrets.judge(found, None, []).count() == runs


def test_every_run_of_a_word_is_a_finding(spark):
    # Made-up credentials.
    text = 'open https://host/long-path-of-a-page?token=9f8e7d6c5b4a39281706 {"id":"abcdefghijklmnopqrst","key":"QRSTUVWXYZ0123456789"}'
    found = secrets.findings(spark.createDataFrame([(1, None, text)], "doc_id long, path string, text string")).orderBy("place", "run").collect()
    assert [(r.place, r.run, r.key, r.value) for r in found] == [
        (1, 0, "https:", "//host/long-path-of-a-page"),
        (1, 1, "?token=", "9f8e7d6c5b4a39281706"),
        (2, 0, '{"id":"', "abcdefghijklmnopqrst"),
        (2, 1, '","key":"', "QRSTUVWXYZ0123456789"),
    ]
