"""Secrets in texts, told from harmless strings by a random forest.

A finding is a run of at least 16 letters, digits and `+/_-` in a word; a word
may hold several. A finding's key is the text between it and the run before. The
forest learns from findings labelled true or false. It sees a finding's length, changes between
kinds of character, how much of it dictionary words cover, its folder and the
neighbouring words.

Texts that are null, empty or without such runs give no findings. Repeated
rows give findings of their own. Without findings of both labels all stay.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.store import sample_by_key

RUN = "[A-Za-z0-9+/_-]{16,}"
NUMBERS = ["length", "changes", "covered", "digits"]
WORDS = ["folder", "key", "before", "before2", "after"]


def findings(documents: DataFrame) -> DataFrame:
    """doc_id, path, place (number of the word), run (its number within the word), value and its surroundings."""
    words = documents.select("doc_id", "path", F.split("text", r"\s+").alias("words"))
    word = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    places = F.filter(F.transform("words", lambda w, i: F.when(w.rlike(RUN), i)), lambda i: i.isNotNull())
    rows = words.withColumn("places", places).where(F.size("places") > 0)
    near = F.transform("places", lambda i: F.struct(i.alias("place"), word(i).alias("word"), word(i - 1).alias("before"), word(i - 2).alias("before2"), word(i + 1).alias("after")))
    rows = rows.select("doc_id", "path", F.explode(near).alias("near")).select("doc_id", "path", "near.*")
    values, keys = (F.regexp_extract_all("word", F.lit(f"(.*?)({RUN})"), F.lit(group)) for group in (2, 1))
    runs = rows.select("*", F.posexplode(F.arrays_zip(values.alias("value"), keys.alias("key"))).alias("run", "found"))
    return runs.select(*rows.columns, "run", "found.value", "found.key")


def dictionary(found: DataFrame, size: int = 300) -> list[str]:
    """The words of four letters or more that most often stand next to findings."""
    near = found.select(F.lower("before").alias("w")).unionByName(found.select(F.lower("after").alias("w")))
    return [r.w for r in near.where(F.col("w").rlike("^[a-z]{4,15}$")).groupBy("w").count().orderBy(F.desc("count"), "w").limit(size).collect()]


def features(found: DataFrame, known_words: list[str]) -> DataFrame:
    kinds: Column = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    rest = F.regexp_replace(F.lower("value"), "|".join(known_words) or "^$", "")
    return found.withColumns(
        {
            "length": F.length("value").cast("double"),
            "changes": (F.length(kinds) - 1).cast("double"),
            "covered": 1 - F.length(rest) / F.length("value"),
            "digits": F.length(F.regexp_replace("value", "[^0-9]", "")) / F.length("value"),
            "folder": F.coalesce(F.regexp_extract("path", "^(.*)/", 1), F.lit("")),
        }
    )


def train(labelled: DataFrame, known_words: list[str], rows: int = 20_000) -> PipelineModel | None:
    """Fit on about `rows` findings at most; `secret` (0/1) is their label."""
    labelled = labelled.where("secret is not null")
    totals = {r.secret: r["count"] for r in labelled.groupBy("secret").count().collect()}
    if len(totals) < 2:
        return None
    parts = [sample_by_key(labelled.where(F.col("secret") == label), "value", rows // 2, n) for label, n in totals.items()]
    hashed = FeatureHasher(inputCols=NUMBERS + WORDS, outputCol="features", numFeatures=512)
    forest = RandomForestClassifier(labelCol="secret", numTrees=30, maxDepth=8, seed=7, featureSubsetStrategy="0.3")
    return Pipeline(stages=[hashed, forest]).fit(features(parts[0].unionByName(parts[1]), known_words))


def judge(found: DataFrame, model: PipelineModel | None, known_words: list[str]) -> DataFrame:
    """doc_id, place, run, SHA-256 of the value, chance that it is a secret, and the verdict."""
    rows = model.transform(features(found, known_words)).withColumn("chance", vector_to_array("probability")[1]) if model else found.withColumn("chance", F.lit(1.0))
    return rows.select("doc_id", "place", "run", F.sha2("value", 256).alias("value_sha256"), "chance", (F.col("chance") >= 0.5).alias("is_secret"))
