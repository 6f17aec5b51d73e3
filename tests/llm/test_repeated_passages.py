import hashlib
import os

from tickcast.llm.repeated_passages import LENGTH, remove_repeats
from tickcast.llm.store import table
from tests.conftest import data_root


def brute_force(rows):
    seen, result = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            piece = hash(data[i : i + LENGTH])
            if piece in seen:
                gone[i : i + LENGTH] = b"\1" * LENGTH
            seen.add(piece)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        result[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return result


def result(frame):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(frame).collect()}


def test_equals_a_search_for_every_string(spark, odd_documents, no_documents):
    documents = table(spark, os.path.join(data_root(), "sf0.01"), "documents")
    for frame in (documents, odd_documents, no_documents):
        assert result(frame) == brute_force([(r.doc_id, r.text) for r in frame.collect()])


def test_a_passage_whose_copies_fill_several_partitions(spark):
    passage = " ".join(f"copied{i}" for i in range(18))
    rows = [(i, f"{i} {passage} {i % 7}") for i in range(400)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        assert result(spark.createDataFrame(rows, "doc_id long, text string")) == brute_force(rows)
    finally:
        spark.conf.set(setting, before)
