from pathlib import Path

from tickcast.llm import licenses
from tickcast.llm.licenses import NOTICES, licences


def test_own_notice_then_nearest_folder(spark, no_documents):
    rows = [(0, "a/LICENSE", NOTICES["MIT"]), (1, "a/b/c/x.py", "print"), (2, "a/b/LICENSE.txt", "text\n" + NOTICES["GPL-3.0"]), (3, "a/y.py", None), (4, "z/y.py", "")]
    rows += [(5, "a/b/own.py", f"words of a text\n{NOTICES['Apache-2.0']}\n" + "more " * 50_000), (6, None, "the license of this text is unknown"), (7, "ab/z.py", "")]
    found = {r.doc_id: (r.licence, r.inherited_from) for r in licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {0: ("MIT", None), 1: ("GPL-3.0", "a/b"), 2: ("GPL-3.0", None), 3: ("MIT", "a"), 4: (None, None), 5: ("Apache-2.0", None), 6: (None, None), 7: (None, None)}
    assert licences(no_documents.withColumnRenamed("source", "path")).count() == 0


def test_licence_in_the_root_folder_reaches_all_below(spark):
    rows = [(0, "LICENSE", NOTICES["MIT"]), (1, "src/x.py", "print"), (2, "src/a/b/y.py", ""), (3, "z.py", "")]
    found = {r.doc_id: (r.licence, r.inherited_from) for r in licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {0: ("MIT", None), 1: ("MIT", ""), 2: ("MIT", ""), 3: ("MIT", "")}


def test_wrapped_headers_and_full_texts(spark):
    rows, expected = [], []
    for file in sorted(Path(licenses.__file__).with_name("licence_texts").glob("*/*.txt")):
        words = file.read_text().split()
        lines = [" ".join(words[i : i + 7]) for i in range(0, len(words), 7)]
        rows += [(len(rows), None, "\n".join(lines)), (len(rows) + 1, None, "#!/bin/sh\n# Copyright 2020 A. Writer\n# " + "\n# ".join(lines) + "\necho some other words\n" * 300)]
        expected += [file.stem] * 2
    rows.append((len(rows), None, "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"))
    rows.append((len(rows), None, "GNU General Public License version 2"))
    found = licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).orderBy("doc_id").collect()
    assert [r.own_licence for r in found[:-2]] == expected
    assert found[-2].own_licence != "GPL-3.0" and found[-1].own_licence == "GPL-2.0"
