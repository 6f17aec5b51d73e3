"""Token ids of documents in shards, with a minimal perfect hash index.

A shard is a row of a Parquet table: the ids of consecutive documents as
little-endian unsigned 32-bit integers without any framing, the keys in order,
and an index. The index maps the n distinct keys to the slots 0 to n - 1. A
slot holds a fingerprint of its key and where the document lies in the ids, so
a lookup takes constant time and rejects nearly all foreign keys.

Null texts are empty: their only id is the end id. Documents without a key can
be read in order but not looked up; of several with one key, a lookup finds
the first.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.llm.store import table
from tickcast.llm.text import mix
from tickcast.session import new_work_dir

SHARD_IDS = 1 << 19
SHARD = "part int, shard int, first_id long, ids binary, keys array<long>, lengths array<long>, seeds binary, fingerprints binary, places binary"
_ONE = np.uint64(1)


def _hash(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    return mix(mix(keys.view(np.uint64) + _ONE) ^ (np.asarray(seed).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """A seed for each bucket of about four keys, so that all distinct keys get slots of their own."""
    n = len(keys)
    seeds, taken = np.zeros(max(1, -(-n // 4)), np.uint32), np.zeros(n, bool)
    bucket = (_hash(keys, 0) % np.uint64(len(seeds))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    groups = np.split(keys[order], np.cumsum(np.bincount(bucket, minlength=len(seeds)))[:-1])
    tries = np.arange(1, 257)[:, None]
    for b in sorted(range(len(groups)), key=lambda b: -len(groups[b])):
        base = 0
        while len(groups[b]):
            slots = np.sort((_hash(groups[b][None, :], tries + base) % np.uint64(n)).astype(np.int64), axis=1)
            good = np.flatnonzero(~taken[slots].any(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1))
            if len(good):
                seeds[b], taken[slots[good[0]]] = base + good[0] + 1, True
                break
            base += len(tries)
    return seeds


def slots(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    bucket = (_hash(keys, 0) % np.uint64(len(seeds))).astype(np.int64)
    return (_hash(keys, seeds[bucket]) % np.uint64(n)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 1 << 40) >> np.uint64(32)).astype(np.uint32)


SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN = "À-ÖØ-öø-ÿ"  # letters that composition leaves alone
LATIN_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[a-z{LATIN}]+|[0-9]|[^a-z0-9{LATIN}]+")


def cuts_into_parts(tokenizer: str) -> bool:
    """Whether the tokenizer lower-cases Latin words, cuts them as `LATIN_PARTS` does and encodes each part alone."""
    settings = json.loads(tokenizer)
    before, cut = settings["normalizer"] or {}, settings["pre_tokenizer"] or {}
    return (
        [x["type"] for x in before.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        and before["normalizers"][1]["pattern"] == {"Regex": r"\s+"}
        and [x["type"] for x in cut.get("pretokenizers", [])] == ["Split", "ByteLevel"]
        and cut["pretokenizers"][0]["pattern"] == {"Regex": SPLIT}
        and not cut["pretokenizers"][1]["add_prefix_space"]
        and not cut["pretokenizers"][1]["use_regex"]
    )


class WordIds(dict):
    """Ids of words as bytes, encoded when first met; the tokenizer never joins words across a space.

    Many words differ only in capitals and punctuation. So Latin words are put
    together from the ids of their parts, if the tokenizer allows it.
    """

    def __init__(self, tokenizer: str, most: int = 500_000):
        from tokenizers import Tokenizer

        super().__init__()
        own = Tokenizer.from_str(tokenizer)
        self._most, self._encode, self._tokenize = most, own.encode, own.model.tokenize
        added = "|".join(re.escape(token.content) for token in own.get_added_tokens_decoder().values())
        self._has_parts, self._letters = re.compile("(?!)").fullmatch, {}
        if cuts_into_parts(tokenizer):
            self._has_parts = re.compile((f"(?!.*(?:{added}))" if added else "") + f"[!-~{LATIN}]*").fullmatch
            self._letters = {i: own.pre_tokenizer.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x100)}

    def _ids(self, word: str) -> bytes:
        if not self._has_parts(word):
            return np.array(self._encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        parts = LATIN_PARTS.findall(word.lower())
        if parts != [word]:
            return b"".join([self[part] for part in parts])
        return b"".join([token.id.to_bytes(4, "little") for token in self._tokenize(word if word.isascii() else word.translate(self._letters))])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._most:
            self.clear()
        ids = self._ids(word)
        if len(word) < 100:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """One store of words for all tasks that a Python worker runs."""
    return WordIds(tokenizer)


def _shard(part: int, number: int, first: int, keys: list, ids: list[bytes]) -> pa.RecordBatch:
    lengths = np.array([len(x) // 4 for x in ids], np.int64)
    begins = np.cumsum(lengths) - lengths
    known = np.array([i for i, key in enumerate(keys) if key is not None], np.int64)
    distinct, at = np.unique(np.array([keys[i] for i in known], np.int64), return_index=True)
    seeds, marks, places = perfect_hash(distinct), np.zeros(len(distinct), "<u4"), np.zeros((len(distinct), 2), "<i8")
    if len(distinct):
        slot = slots(distinct, seeds, len(distinct))
        marks[slot] = fingerprints(distinct)
        places[slot] = np.stack([begins[known[at]], lengths[known[at]]], axis=1)
    values = [part, number, first, b"".join(ids), keys, lengths, seeds.tobytes(), marks.tobytes(), places.tobytes()]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], [x.split()[0] for x in SHARD.split(", ")])


def _shards(tokenizer: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, number, first, size, keys, ids = word_ids(tokenizer), 0, 0, 0, 0, [], []
        for batch in batches:
            for own, key, text in zip(batch["part"], batch["doc_id"], batch["text"]):
                part = own.as_py()
                keys.append(key.as_py())
                ids.append(words.of(text.as_py() or "") + end)
                size += len(ids[-1]) // 4
                if size >= SHARD_IDS:
                    yield _shard(part, number, first, keys, ids)
                    number, first, size, keys, ids = number + 1, first + size, 0, [], []
        if ids:
            yield _shard(part, number, first, keys, ids)

    return run


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, order: tuple[str, ...] = ("doc_id",)) -> None:
    """Write the ids of all documents, in the order of the given columns, as shards below `path`."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)])
    by = [f"order_{i}" for i in range(len(order))]
    rows = rows.repartitionByRange(*by).sortWithinPartitions(*by).select(F.spark_partition_id().alias("part"), "doc_id", "text")
    rows.mapInArrow(_shards(tokenizer, end_id), SHARD).write.parquet(path)


def lookup(shard: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each key's ids within a shard; -1 and 0 for keys it doesn't hold."""
    marks, places = np.frombuffer(shard["fingerprints"], "<u4"), np.frombuffer(shard["places"], "<i8").reshape(-1, 2)
    if not len(marks):
        return np.full(len(keys), -1), np.zeros(len(keys), np.int64)
    slot = slots(keys, np.frombuffer(shard["seeds"], np.uint32), len(marks))
    found = marks[slot] == fingerprints(keys)
    return np.where(found, places[slot, 0], -1), np.where(found, places[slot, 1], 0)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            lengths = np.array(shard["lengths"], np.int64)
            begins = np.cumsum(lengths) - lengths
            known = np.array([i for i, key in enumerate(shard["keys"]) if key is not None], np.int64)
            keys = np.array([shard["keys"][i] for i in known], np.int64)
            _, at = np.unique(keys, return_index=True)
            begins[known[at]], lengths[known[at]] = lookup(shard, keys[at])
            ids = memoryview(shard["ids"])
            sums = [zlib.crc32(ids[4 * b : 4 * (b + n)]) for b, n in zip(begins.tolist(), lengths.tolist())]
            columns = [pa.array(shard["keys"], pa.int64()), pa.array(begins + shard["first_id"] + shard["before"]), pa.array(lengths), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids before it), n_tokens and CRC-32 of the ids of every document, found by the index."""
    shards = spark.read.schema(SHARD).parquet(path)
    parts = shards.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each writing task
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return shards.join(F.broadcast(parts), "part").mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(documents: DataFrame, order: tuple[str, ...] = ("doc_id",), tokenizer_dir: str | None = None, end_id: int = 1) -> DataFrame:
    path = new_work_dir(documents.sparkSession, "tokens")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(documents, path, os.path.join(folder, "word_bpe_49k.json"), end_id, order)
    return read_documents(documents.sparkSession, path)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the files written."""
    return tokenized(table(spark, data_dir, "documents"))
