"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers see the same bytes: a space and the text. Every token's start
finds, with `pandas.merge_asof` keyed by document, the other side's token that
covers it; both directions together give all tokens that overlap. Where two
overlapping tokens end at the same byte, a group ends, so a group is the
smallest stretch of bytes that both sides cut out whole. Tokens of one group
are linked.

How many documents link two ids says how firmly they belong together. Documents
are worked on in chunks, which count each pair of ids once a document before
anything is shuffled, so that neither a frequent pair nor a long text is a
burden to one task.

Null and empty texts have no tokens, nor have texts that a tokenizer can't give
back byte by byte. Strings of special tokens are plain text. Rows that repeat a
doc_id, or have none, count as documents of their own.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.store import stored, table
from tickcast.llm.text import pieces

PIECE_BYTES = 1 << 19
CHUNK_ENTRIES = 3_000_000
# Split pattern of the byte-level tokenizer.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_character() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for: printable ones themselves, the others from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Side:
    """A tokenizer as ids of a text, and the bytes and length of each id."""

    def __init__(self, encode, entries: list[bytes]):
        self._encode, self._entries = encode, entries
        self.size = np.array([len(x) for x in entries], np.int64)

    def ids(self, text: str, raw: bytes) -> np.ndarray | None:
        """Ids of a text, or none if their bytes aren't `raw`."""
        ids = self._encode(text)
        return np.asarray(ids, np.int64) if b"".join([self._entries[i] for i in ids]) == raw else None


@lru_cache(maxsize=2)
def byte_level(vocabulary: str) -> Side:
    """Byte-level BPE from the text of its JSON file; it gets a space before each text."""
    import tiktoken

    byte_of, own = byte_of_character(), json.loads(vocabulary)
    special = {x["content"] for x in own["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in entry): i for entry, i in own["model"]["vocab"].items() if entry not in special}
    entries = [b""] * (max(ranks.values()) + 1)
    for entry, i in ranks.items():
        entries[i] = entry
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda text: encoding.encode_ordinary(" " + text), entries)


@lru_cache(maxsize=2)
def word_pieces(model: bytes) -> Side:
    """SentencePiece BPE from its model file; it puts a space before each text itself."""
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    entries = []
    for i in range(own.get_piece_size()):
        piece = own.id_to_piece(i)
        entries.append(bytes([int(piece[3:5], 16)]) if own.is_byte(i) else piece.replace("▁", " ").encode())
    return Side(lambda text: own.encode(text, num_threads=1), entries)


class Tokens(NamedTuple):
    """Tokens of some documents in order: document, id, and end in the joined bytes."""

    doc: np.ndarray
    id: np.ndarray
    end: np.ndarray

    def frame(self, side: str) -> pd.DataFrame:
        start = np.concatenate(([0], self.end[:-1])) if len(self.end) else self.end
        return pd.DataFrame({"doc": self.doc, "start": start, f"start_{side}": start, f"end_{side}": self.end, f"token_{side}": np.arange(len(self.end))})


def overlaps(a: Tokens, b: Tokens) -> pd.DataFrame:
    """Places of all overlapping tokens, `token_a` and `token_b`, with their ends."""
    left, right = a.frame("a"), b.frame("b")
    covered_a = pd.merge_asof(left, right, on="start", by="doc")
    covered_b = pd.merge_asof(right, left, on="start", by="doc")
    return pd.concat([covered_a, covered_b[covered_b.start_a != covered_b.start_b]])[["token_a", "token_b", "end_a", "end_b"]]


def groups(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ends of all groups, and the group of each token of either side."""
    found = overlaps(a, b)
    ends = np.sort(found.end_a[found.end_a == found.end_b].to_numpy())
    return ends, np.searchsorted(ends, a.end), np.searchsorted(ends, b.end)


def tokens(sides: tuple[Side, Side], texts: list[str | None]) -> tuple[Tokens, Tokens]:
    """Both sides' tokens of those texts that have any."""
    found: tuple[list, list] = ([], [])
    docs = []
    for doc, text in enumerate(texts):
        if text:
            raw = (" " + text).encode()
            ids = [side.ids(text, raw) for side in sides]
            if ids[0] is not None and ids[1] is not None:
                docs.append(doc)
                found[0].append(ids[0])
                found[1].append(ids[1])
    none = [np.zeros(0, np.int64)]
    joined = [np.concatenate(x or none) for x in found]
    a, b = (Tokens(np.repeat(np.array(docs, np.int64), [len(i) for i in own]), ids, np.cumsum(side.size[ids])) for own, ids, side in zip(found, joined, sides))
    return a, b


WIDE = 64  # links in a group from which on its equal ids are counted instead of listed
ID_BITS = 20


def _condensed(own: Tokens, group: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of tokens, with equal ids of a wide group as one."""
    several = wide[group]
    key, times = np.unique(group[several] << ID_BITS | own.id[several], return_counts=True)
    group = np.concatenate((group[~several], key >> ID_BITS))
    order = np.argsort(group, kind="stable")
    return group[order], np.concatenate((own.id[~several], key & ((1 << ID_BITS) - 1)))[order], np.concatenate((np.ones((~several).sum(), np.int64), times))[order]


class Aligned(NamedTuple):
    """Tokens of some documents, the group of each, and how many of either side each group has."""

    a: Tokens
    b: Tokens
    group_a: np.ndarray
    group_b: np.ndarray
    in_a: np.ndarray
    in_b: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, pair of ids (a before b) and number of links, in ascending order without repeats."""
        wide = self.in_a * self.in_b > WIDE
        (group_a, id_a, times_a), (group_b, id_b, times_b) = _condensed(self.a, self.group_a, wide), _condensed(self.b, self.group_b, wide)
        partners = np.bincount(group_b, minlength=len(wide))
        first = np.cumsum(partners) - partners
        left = np.repeat(np.arange(len(group_a)), partners[group_a])
        own_first = np.cumsum(partners[group_a]) - partners[group_a]
        right = np.arange(len(left)) - own_first[left] + first[group_a[left]]
        doc = self.a.doc[np.cumsum(self.in_a) - 1] if len(self.in_a) else self.a.doc
        pair, times, doc = id_a[left] << ID_BITS | id_b[right], times_a[left] * times_b[right], doc[group_a[left]]
        order = np.lexsort((pair, doc))
        pair, times, doc = pair[order], times[order], doc[order]
        new = np.flatnonzero(np.concatenate(([True], (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1]))) if len(pair) else pair)
        return doc[new], pair[new], np.add.reduceat(times, new) if len(new) else times

    def written(self) -> tuple[np.ndarray, np.ndarray]:
        """All groups as bytes like `a1,a2|b1;a3|b2;`, and the document of each byte."""
        n = len(self.a.id) + len(self.b.id)
        ids, doc, mark = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, ord(","), np.uint8)
        before_a, before_b = np.cumsum(self.in_a), np.cumsum(self.in_b)
        place_a = np.arange(len(self.a.id)) + (before_b - self.in_b)[self.group_a]
        place_b = np.arange(len(self.b.id)) + before_a[self.group_b]
        ids[place_a], ids[place_b], doc[place_a], doc[place_b] = self.a.id, self.b.id, self.a.doc, self.b.doc
        mark[place_a[before_a - 1]], mark[place_b[before_b - 1]] = ord("|"), ord(";")
        digits = np.arange(int(ids.max(initial=0)) + 1).astype("S7").view(np.uint8).reshape(-1, 7)
        text = np.concatenate((digits[ids], mark[:, None]), axis=1)
        used = text != 0
        return text[used], np.repeat(doc, used.sum(axis=1))


def align(sides: tuple[Side, Side], texts: list[str | None]) -> Aligned:
    a, b = tokens(sides, texts)
    ends, group_a, group_b = groups(a, b)
    return Aligned(a, b, group_a, group_b, np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends)))


def _pieces(sides: tuple[Side, Side], batch: pa.RecordBatch) -> Iterator[tuple[int, int, Aligned]]:
    for text in pieces(batch["text"], PIECE_BYTES):
        yield text.first, text.end, align(sides, batch["text"].slice(text.first, text.end - text.first).to_pylist())


class Files(NamedTuple):
    """Contents of the two tokenizers' files."""

    byte_level: str
    word_pieces: bytes

    def sides(self) -> tuple[Side, Side]:
        return byte_level(self.byte_level), word_pieces(self.word_pieces)


def tokenizer_files(folder: str | None = None) -> Files:
    """Files `byte_bpe_50k.json` and `piece_bpe_32k.model` of a folder, by default that named by TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as vocabulary, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return Files(vocabulary.read(), model.read())


def aligned_tokens(documents: DataFrame, files: Files | None = None) -> DataFrame:
    """doc_id and groups (the ids of either side, `a` and `b`, in order) of every document."""
    files = files or tokenizer_files()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, own in _pieces(files.sides(), batch):
                ids = [pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(n))).astype(np.int32), pa.array(side.id.astype(np.int32))) for n, side in ((own.in_a, own.a), (own.in_b, own.b))]
                doc = own.a.doc[np.cumsum(own.in_a) - 1] if len(own.in_a) else own.a.doc
                ends = np.searchsorted(doc, np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(ids, ["a", "b"]))], ["doc_id", "groups"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, groups array<struct<a: array<int>, b: array<int>>>")


CHUNK = "chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, entries array<long>, places binary, times binary, pairs binary, documents binary"
PER_DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "entries"]


def _packed(values: np.ndarray) -> bytes:
    """Compressed 64-bit integers, all lowest bytes first."""
    return pa.compress(np.diff(values, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8")[:, 0])


class _Chunk:
    """Documents whose distinct pairs of ids are counted together."""

    def __init__(self):
        self.rows: dict[str, list] = {name: [] for name in PER_DOCUMENT}
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.size = 0

    def add(self, ids: list[int | None], own: Aligned) -> None:
        n = len(ids)
        doc, pair, times = own.links()
        text, at = own.written()
        ends, data = np.searchsorted(at, np.arange(n + 1)), text.tobytes()
        of_group = own.a.doc[np.cumsum(own.in_a) - 1] if len(own.in_a) else own.a.doc
        links = np.concatenate(([0], np.cumsum(own.in_a * own.in_b)))[np.searchsorted(of_group, np.arange(n + 1))]
        values = [
            ids,
            *[np.bincount(x, minlength=n).tolist() for x in (own.a.doc, own.b.doc, of_group)],
            np.diff(links).tolist(),
            [hashlib.sha256(data[i : j - 1]).hexdigest() if i < j else "" for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())],
            np.bincount(doc, minlength=n).tolist(),
        ]
        for name, value in zip(PER_DOCUMENT, values):
            self.rows[name] += value
        self.pairs.append(pair)
        self.times.append(times)
        self.size += len(pair)

    def row(self, number: int) -> pa.RecordBatch:
        pairs, places, documents = np.unique(np.concatenate(self.pairs), return_inverse=True, return_counts=True)
        binary = [_packed(places), _packed(np.concatenate(self.times)), pairs.astype("<i8").tobytes(), documents.astype("<i8").tobytes()]
        types = [pa.list_(pa.string() if name == "groups_sha256" else pa.int64()) for name in PER_DOCUMENT]
        columns = [pa.array([number], pa.int64()), *[pa.array([self.rows[name]], kind) for name, kind in zip(PER_DOCUMENT, types)], *[pa.array([x], pa.binary()) for x in binary]]
        return pa.RecordBatch.from_arrays(columns, ["chunk", *PER_DOCUMENT, "places", "times", "pairs", "documents"])


def _chunks(files: Files):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, chunk = TaskContext.get().partitionId() << 32, _Chunk()
        for batch in batches:
            for first, end, own in _pieces(files.sides(), batch):
                chunk.add(batch["doc_id"].slice(first, end - first).to_pylist(), own)
                if chunk.size >= CHUNK_ENTRIES:
                    yield chunk.row(number)
                    number, chunk = number + 1, _Chunk()
        if chunk.pairs:
            yield chunk.row(number)

    return run


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, pairs, documents in zip(*[batch[c] for c in ("chunk", "pairs", "documents")]):
            pair = np.frombuffer(pairs.as_py(), "<i8")
            columns = [pa.repeat(chunk, len(pair)), pa.array(np.arange(len(pair))), pa.array(pair), pa.array(np.frombuffer(documents.as_py(), "<i8"))]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "place", "pair", "documents"])


RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _totals(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    row = chunk.to_pylist()[0]
    entries = np.array(row["entries"], np.int64)
    ends, n = np.concatenate(([0], np.cumsum(entries))), int(entries.sum())
    known, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    known[counts["place"].to_numpy()], best[counts["place"].to_numpy()] = counts["count"].to_numpy(), counts["best"].to_numpy()
    places, times = _unpacked(row["places"], n), _unpacked(row["times"], n)
    row["n_best"], row["count_sum"] = (np.diff(np.concatenate(([0], np.cumsum(values[places] * times)))[ends]) for values in (best, known))
    names = [x.split()[0] for x in RESULT.split(", ")]
    return pa.table({name: pa.array(row[name], pa.string() if name == "groups_sha256" else pa.int64()) for name in names})


def alignment_summary(documents: DataFrame, files: Files | None = None) -> DataFrame:
    """Per document: tokens, groups and links, and how common its links are in all documents.

    A pair's count is the number of documents that hold it linked. `count_sum`
    adds up the counts of a document's links; `n_best` tells how many of them
    have the highest count that their `a` id has with any `b` id.
    `groups_sha256` is the digest of the groups, written `a1,a2|b1;a3|b2`.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = stored(documents.mapInArrow(_chunks(files or tokenizer_files()), CHUNK), "aligned")
    pairs = chunks.select("chunk", "pairs", "documents").mapInArrow(_pairs, "chunk long, place long, pair long, documents long")
    counts = pairs.groupBy("pair").agg(F.sum("documents").alias("count"))
    highest = counts.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("count").alias("highest"))  # a row for each id of the vocabulary
    counts = counts.withColumn("a", F.shiftright("pair", ID_BITS)).join(F.broadcast(highest), "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    known = pairs.join(counts, "pair").select("chunk", "place", "count", "best")
    return chunks.drop("pairs", "documents").groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(_totals, RESULT)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return alignment_summary(table(spark, data_dir, "documents"))
