import os
import re
from collections import Counter

from tickcast.llm import quality
from tickcast.llm.store import table
from tests.conftest import data_root


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered.update(range(i, i + 8))
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_counts_equal_a_plain_count(spark, odd_documents, no_documents):
    for frame in (table(spark, os.path.join(data_root(), "sf0.01"), "documents"), odd_documents, no_documents):
        found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in quality.judge(frame, None).collect()}
        assert found == {r.doc_id: expected(r.text) for r in frame.collect()}


def test_tells_held_out_good_texts_from_bad_ones(spark):
    folder = os.path.join(data_root(), "sf0.1")
    held = table(spark, folder, "labels").where(quality.fold("doc_id") == 0)
    rows = quality.quality_verdicts(spark, folder).join(held, "doc_id").where("quality is not null and not base_failed").select("good_chance", "quality").toPandas()
    good, bad = (rows.good_chance[rows.quality == q].to_numpy() for q in (1, 0))
    assert (good >= 0.5).mean() > 0.95
    assert (good[:, None] > bad[None, :]).mean() > 0.8
