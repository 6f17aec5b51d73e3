import os
import re
from itertools import combinations

import numpy as np

from tickcast.llm import near_duplicates as nd
from tickcast.llm.store import table
from tests.conftest import data_root


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sets, 2):
        if min(len(sets[a]), len(sets[b])) >= 0.8 * max(len(sets[a]), len(sets[b])) > 0:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {doc: (len(sets[doc]), find(doc), find(doc) == doc) for doc in sets}


def result(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(frame).collect()}


def test_groups_equal_those_of_all_pairs(spark):
    documents = table(spark, os.path.join(data_root(), "sf0.01"), "documents")
    assert result(documents) == brute_force(documents.select("doc_id", "text").collect())


def test_odd_rows(odd_documents, no_documents):
    assert result(odd_documents) == brute_force(odd_documents.select("doc_id", "text").collect())
    assert result(no_documents) == {}
    kept = nd.keep_one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 5, 6, 10, 11, 13}


def test_estimate_is_near_the_true_similarity():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 63, 1_100).astype(np.uint64)
    sets = words[:1_000], words[100:]
    both = nd.sketches(np.concatenate(sets), np.repeat([0, 1], 1_000), 2)
    near = nd.estimate(both[:1], both[1:], np.array([1_000.0]), np.array([1_000.0]))
    assert abs(near[0] - 900 / 1_100) < 0.1


def test_shared_shingles_of_all_pairs():
    rng = np.random.default_rng(3)
    sets = [set(rng.choice(200 if i < 70 else 100_000, 60, replace=False).tolist()) for i in range(140)]
    shingle = np.array([x for s in sets for x in sorted(s)], np.uint64)
    shared = nd.shared_shingles(shingle, np.repeat(np.arange(140), 60), 140)
    assert all(shared[i, j] == len(sets[i] & sets[j]) for i, j in combinations(range(140), 2))


def test_partners_in_a_large_group_of_shared_passages(spark):
    # Made-up texts: each leaves out 64 of the same 400 passages, its partner 34 others. Each passage makes four shingles of its own.
    rng, rows = np.random.default_rng(5), []
    for i in range(250):
        order = rng.permutation(400)
        for j, gone in enumerate((order[:64], np.append(order[:30], order[64:98]))):
            rows.append((2 * i + j, "a b c " + " ".join(f"{p} a b c" for p in np.setdiff1d(np.arange(400), gone))))
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert {r.doc_id: r.component_id for r in found.collect()} == {doc: doc - doc % 2 for doc, _ in rows}
