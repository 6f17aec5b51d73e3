"""Licence of every file, from its own notice or the nearest folder above.

Each line is compared with notice templates by the cosine of their sparse
TF-IDF vectors. So are passages with standard headers and full licence texts,
however their lines are wrapped: a passage starts where most of the word runs
that it shares with a template say, and is as long as the template. The best
line or passage decides. A file without a notice takes the licence of the
nearest folder, its own or one above it up to the root, that has a licence
file.

Null and empty texts have no notice. A null path has no folder. Of equally
near templates or licence files, the first by name counts. Repeated rows get
equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.text import FOLDED_CODE, Rolling, Text, pieces, sequence_hashes, words

LEAST_COSINE = 0.6
RUN = 5  # words of a run that places a passage
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
# Short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
}
_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _hashed(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place and text of each word."""
    found = words(text, _GAP)
    return Rolling(text.data, FOLDED_CODE).of(found.start, found.end), found.start, found.row


class Templates(NamedTuple):
    names: list[str]
    terms: np.ndarray
    counts: np.ndarray  # template x term


def templates(notices: dict[str, str]) -> Templates:
    names = sorted(notices)
    hashes, _, row = _hashed(next(pieces(pa.array([notices[n] for n in names]))))
    terms, term = np.unique(hashes, return_inverse=True)
    counts = np.zeros((len(names), len(terms)))
    np.add.at(counts, (row, term), 1)
    return Templates(names, terms, counts)


class Passage(NamedTuple):
    """A header or full text: its words, and its runs in order of their hashes with the place of each."""

    name: str
    hashes: np.ndarray
    runs: np.ndarray
    places: np.ndarray


def passages() -> list[Passage]:
    """The standard headers and full texts that come with this module."""
    known = []
    for file in sorted(Path(__file__).with_name("licence_texts").glob("*/*.txt"), key=lambda f: (f.stem, f.parent.name)):
        hashes, _, _ = _hashed(next(pieces(pa.array([file.read_text(encoding="utf-8")]), 1 << 30)))
        runs, places = np.unique(sequence_hashes(hashes, RUN), return_index=True)
        known.append(Passage(file.stem, hashes, runs, places))
    return known


class Passages:
    """Finds the passages of licences in texts."""

    def __init__(self, known: list[Passage], terms: np.ndarray, weight: np.ndarray, unknown: float):
        self._known, self._terms, self._weight, self._unknown = known, terms, weight, unknown
        self._runs = np.unique(np.concatenate([p.runs for p in known]))
        self._vectors = [self._vector(p.hashes)[0] for p in known]

    def _vector(self, hashes: np.ndarray) -> tuple[np.ndarray, float]:
        """Weights of the known terms, and the norm with all others."""
        term = np.searchsorted(self._terms, hashes).clip(max=len(self._terms) - 1)
        hit = self._terms[term] == hashes
        counts = np.bincount(term[hit], minlength=len(self._terms)) * self._weight
        return counts, float(np.sqrt((counts**2).sum() + (~hit).sum() * self._unknown**2))

    def best(self, hashes: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, float, str]]:
        """Row, cosine and licence of each passage found."""
        runs = sequence_hashes(hashes, RUN)
        at = np.flatnonzero(self._runs[np.searchsorted(self._runs, runs).clip(max=len(self._runs) - 1)] == runs)
        at = at[row[at] == row[at + RUN - 1]]
        for own in np.split(at, np.flatnonzero(np.diff(row[at])) + 1) if len(at) else []:
            first, end = np.searchsorted(row, (row[own[0]], row[own[0]] + 1))
            for passage, vector in zip(self._known, self._vectors):
                place = np.searchsorted(passage.runs, runs[own]).clip(max=len(passage.runs) - 1)
                hit = passage.runs[place] == runs[own]
                if hit.any():
                    starts, votes = np.unique(own[hit] - passage.places[place[hit]], return_counts=True)
                    start = int(starts[votes.argmax()])
                    counts, norm = self._vector(hashes[max(first, start) : min(end, start + len(passage.hashes))])
                    yield int(row[own[0]]), float(vector @ counts / (np.linalg.norm(vector) * norm)), passage.name


def _document_counts(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(terms) + 1, np.int64), np.arange(len(terms) + 1)
        for batch in batches:
            for text in pieces(batch["text"]):
                hashes, _, row = _hashed(text)
                term = np.searchsorted(terms, hashes).clip(max=len(terms) - 1)
                hit = terms[term] == hashes
                total[:-1] += np.bincount(np.unique(row[hit] * len(terms) + term[hit]) % len(terms), minlength=len(terms))
                total[-1] += text.end - text.first
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(total)], ["term", "n"])

    return run


def _notices(known: Templates, weight: np.ndarray, unknown: float, longer: Passages):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = known.counts * weight
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        for batch in batches:
            names, cosines = [], []
            for text in pieces(batch["text"]):
                hashes, start, row = _hashed(text)
                line = np.searchsorted(np.flatnonzero(text.data == 10), start) + row  # ascends with lines and texts
                term = np.searchsorted(known.terms, hashes).clip(max=len(known.terms) - 1)
                hit = known.terms[term] == hashes
                best = [(0.0, None)] * (text.end - text.first)
                lines, first, sizes = np.unique(line, return_index=True, return_counts=True)
                hits = np.add.reduceat(hit, first) if len(first) else first
                for i in np.flatnonzero(2 * hits >= np.minimum(sizes, 4)):  # others cannot reach the least cosine
                    own = slice(first[i], first[i] + sizes[i])
                    counts = np.bincount(term[own][hit[own]], minlength=len(known.terms)) * weight
                    cosine = vectors @ counts / np.sqrt((counts**2).sum() + (~hit[own]).sum() * unknown**2)
                    k = int(cosine.argmax())
                    if cosine[k] >= LEAST_COSINE and cosine[k] > best[row[first[i]]][0]:
                        best[row[first[i]]] = (float(cosine[k]), known.names[k])
                for i, cosine, name in longer.best(hashes, row):
                    if cosine >= LEAST_COSINE and cosine > best[i][0]:
                        best[i] = (cosine, name)
                cosines += [c for c, _ in best]
                names += [n for _, n in best]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["path"], pa.array(names, pa.string()), pa.array(cosines, pa.float64())], ["doc_id", "path", "own_licence", "cosine"])

    return run


def licences(files: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """doc_id, path, own_licence, cosine, licence and the folder it comes from (null: the file itself)."""
    known, longer = templates(notices), passages()
    terms = np.unique(np.concatenate([known.terms, *[p.hashes for p in longer]]))
    texts = files.select(F.col("doc_id").cast("long").alias("doc_id"), "path", "text")
    totals = {r.term: r.n for r in texts.select("text").mapInArrow(_document_counts(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n = totals.get(len(terms), 0)
    weight = np.array([np.log((n + 1) / (totals.get(i, 0) + 1)) + 1 for i in range(len(terms))])
    unknown = float(np.log(n + 1) + 1)
    found = texts.mapInArrow(_notices(known, weight[np.searchsorted(terms, known.terms)], unknown, Passages(longer, terms, weight, unknown)), "doc_id long, path string, own_licence string, cosine double")
    found = found.withColumn("folder", F.regexp_extract("path", "^(.*)/", 1))

    given = found.where(F.col("path").rlike(LICENCE_FILE) & F.col("own_licence").isNotNull()).groupBy(F.col("folder").alias("above")).agg(F.min("own_licence").alias("inherited"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    above = F.array_union(F.array(F.lit("")), above)  # the root folder is ""
    folders = found.where("folder is not null").select("folder").distinct().select("folder", F.explode(above).alias("above"))
    nearest = folders.join(given, "above").groupBy("folder").agg(F.max_by(F.struct("inherited", "above"), F.length("above")).alias("nearest"))
    own = F.col("own_licence").isNotNull()
    return found.join(nearest, "folder", "left").select(
        "doc_id", "path", "own_licence", "cosine", F.coalesce("own_licence", "nearest.inherited").alias("licence"), F.when(~own, F.col("nearest.above")).alias("inherited_from")
    )
