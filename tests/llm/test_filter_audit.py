import os
import re
from collections import Counter
from itertools import permutations

import pytest

from tests.conftest import data_root
from tickcast.llm import filter_audit
from tickcast.session import new_work_dir

LABELS = "doc_id long, quality int, toxic int"


def expected(rows, labels):
    """The report by plain loops over all rows."""
    first = {}
    for doc, text, _ in rows:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    judged = []
    for doc, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc is not None and first[text] < doc,
        }
        judged.append((source or "", {f for f, x in failed.items() if x}, *labels.get(doc, (None, None))))
    orders = ["".join(o) for o in permutations("ABCDE")]
    shapley, result = Counter(), []
    kinds = Counter((part, frozenset(failed), good == 1, toxic == 1) for part, failed, good, toxic in judged)
    for (part, failed, _, _), n in kinds.items():
        for order in orders:
            if gone := next((f for f in order if f in failed), None):
                shapley[part, gone] += n
    for part in {part for part, *_ in kinds}:
        own = [(failed, good, toxic, n) for (p, failed, good, toxic), n in kinds.items() if p == part]
        for order in orders:
            for step in range(1, 6):
                f, earlier = order[step - 1], set(order[: step - 1])
                removed = [x for x in own if f in x[0] and not x[0] & earlier]
                result.append(
                    (part, order, step)
                    + tuple(sum(x[3] for x in some) for some in (
                        [x for x in own if not x[0] & (earlier | {f})],
                        removed,
                        [x for x in own if f in x[0] and x[0] & earlier],
                        [x for x in own if x[0] == {f}],
                        [x for x in removed if x[1]],
                        [x for x in removed if x[2]],
                    ))
                    + (shapley[part, f],)
                )
    return sorted(result)


def labels_of(frame):
    return {r.doc_id: (r.quality, r.toxic) for r in frame.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_plain_loops(spark, folder):
    folder = os.path.join(data_root(), folder)
    rows = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in filter_audit.filter_interactions(spark, folder).collect())
    assert got == expected(rows, labels_of(spark.read.parquet(f"{folder}/labels.parquet")))


def test_smaller_ids_take_back_earlier_counts(spark, tmp_path):
    """Made-up files that land one after the other, later ones with smaller ids of the same texts."""
    long, dull = " ".join(f"word{i}" for i in range(250)), "x " * 300
    files = [
        [(50, long, "a"), (51, long, "b"), (60, None, None), (61, "", "a")],
        [(40, long, "b"), (40, long, "b"), (None, long, "a"), (62, dull, "a")],
        [(10, long, "a"), (70, long, "a"), (9, dull, "c"), (5, "", "")],
    ]
    labels = spark.createDataFrame([(50, 1, 0), (40, 1, 1), (9, 0, 1), (9, None, None), (None, 1, 1)], LABELS)
    known = {50: (1, 0), 40: (1, 1), 9: (0, 1)}
    landing, work, rows = str(tmp_path / "landing"), new_work_dir(spark, "audit"), []
    for file in files:
        spark.createDataFrame([(*row, 1) for row in file], "doc_id long, text string, source string, n int").coalesce(1).write.mode("append").parquet(landing)
        rows += file
        counts = filter_audit.count_failures(spark, landing, labels, work, files_per_batch=1)
        assert sorted(tuple(r) for r in filter_audit.interactions(counts).collect()) == expected(rows, known)
    again = filter_audit.count_failures(spark, landing, labels, new_work_dir(spark, "audit"), files_per_batch=1)
    assert sorted(tuple(r) for r in filter_audit.interactions(again).collect()) == expected(rows, known)


def test_no_documents(spark, tmp_path, no_documents):
    no_documents.write.parquet(str(tmp_path / "none"))
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit.interactions(filter_audit.count_failures(spark, str(tmp_path / "none"), labels, new_work_dir(spark, "audit"))).count() == 0
