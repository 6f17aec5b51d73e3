"""URL rules looked up in memory-mapped sorted arrays of string digests.

A rule is a host and the beginning of a path, such as `example.com` and `/en/`,
with the verdict `allow` or `block`. It fits its host and all subdomains, for
paths that start with the rule's. Of several rules that fit, the longest wins;
of two equally long ones, that with the longer host.

The rules lie in index files of up to four million: 64-bit xxHash digests in ascending order, and the
rules' strings and verdicts in the same order. Each task maps the files into
memory, so rules need disk space on a worker but no memory of their own. For
all hosts above a URL's host and all lengths that a rule's path has, a binary
search looks for the digest, and the stored string confirms a hit.

A URL that is null or has no `://` has an empty host and path, and no rule fits
it. URLs without a fitting rule get the default verdict. A rule without host
fits nothing; one without path fits all paths. A rule that is there twice
counts once, and blocks if either does. Rows that repeat are judged alike.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.store import table
from tickcast.session import new_work_dir

RULES_PER_FILE = 4_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_SCHEMA = "host string, path string, verdict string"

# Sites kept in every language, and the language sections left out.
LANGUAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def digest(text: bytes) -> int:
    return xxhash.xxh64_intdigest(text)


class Index(NamedTuple):
    """One file of rules; `ends` are the ends of their strings in `strings`."""

    digests: np.ndarray
    ends: np.ndarray
    blocks: np.ndarray
    strings: np.ndarray

    def rule(self, at: int) -> bytes:
        return self.strings[self.ends[at - 1] if at else 0 : self.ends[at]].tobytes()


def build_index(rules: dict[str, bool], hashed: Callable[[bytes], int] = digest) -> bytes:
    """An index file's content, for rules (their string, and whether they block)."""
    order = sorted((hashed(rule.encode()), rule.encode(), blocks) for rule, blocks in rules.items())
    ends = np.cumsum([len(rule) for _, rule, _ in order], dtype="<u8")
    parts = np.array([len(order)], "<u8"), np.array([x[0] for x in order], "<u8"), ends, np.array([x[2] for x in order], np.uint8)
    return b"".join([*[x.tobytes() for x in parts], *[rule for _, rule, _ in order]])


def open_index(path: str) -> Index:
    data = np.memmap(path, np.uint8, "r")
    n = int(data[:8].view("<u8")[0])
    return Index(data[8 : 8 + 8 * n].view("<u8"), data[8 + 8 * n : 8 + 16 * n].view("<u8"), data[8 + 16 * n : 8 + 17 * n], data[8 + 17 * n :])


def find(index: Index, wanted: list[bytes], hashed: Callable[[bytes], int] = digest) -> np.ndarray:
    """Place of each string in the index, or -1."""
    keys, found = np.array([hashed(x) for x in wanted], np.uint64), np.full(len(wanted), -1)
    place = np.searchsorted(index.digests, keys)
    open_ = np.arange(len(wanted))
    while len(open_):
        open_ = open_[place[open_] < len(index.digests)]
        open_ = open_[index.digests[place[open_]] == keys[open_]]
        same = np.array([index.rule(place[i]) == wanted[i] for i in open_], bool)
        found[open_[same]] = place[open_[same]]
        open_ = open_[~same]
        place[open_] += 1
    return found


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules: dict[str, bool] = {}
    for batch in batches:
        rules |= zip(batch["rule"].to_pylist(), batch["blocks"].to_pylist())
    if rules:
        yield pa.RecordBatch.from_arrays([pa.array([build_index(rules)])], ["content"])


def share_indexes(rules: DataFrame) -> list[str]:
    """Write rules (rule, blocks) as index files to the shared work folder, send them to all workers and return their names."""
    spark = rules.sparkSession
    parts, folder = max(1, -(-rules.count() // RULES_PER_FILE)), new_work_dir(spark, "url-rules")
    # The text writer puts out a string's bytes as they are.
    rules.repartition(parts, "rule").mapInArrow(_indexes, "content binary").select(F.col("content").cast("string")).write.text(folder)
    paths = [r.path for r in spark.read.format("binaryFile").load(folder).where("length > 0").select("path").collect()]
    for path in paths:
        spark.sparkContext.addFile(path)
    return [os.path.basename(path) for path in paths]


def _candidates(host: str, path: str, lengths: list[int]) -> Iterator[bytes]:
    """Strings of all rules that would fit, longest first."""
    labels = host.split(".")
    above = [".".join(labels[i:]) for i in range(len(labels))] if host else []
    fits = [(parent, path[:n]) for parent in above for n in lengths if parent and n <= len(path)]
    for parent, start in sorted(fits, key=lambda x: (len(x[0]) + len(x[1]), len(x[0])), reverse=True):
        yield (parent + start).encode()


def _verdicts(files: list[str], lengths: list[int], default: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [open_index(SparkFiles.get(file)) for file in files]
        for batch in batches:
            urls = list(zip(batch["host"].to_pylist(), batch["path"].to_pylist()))
            options = [list(_candidates(host, path, lengths)) for host, path in urls]
            distinct = list({rule for own in options for rule in own})
            known = {}
            for index in indexes:
                places = find(index, distinct)
                known |= {distinct[i]: bool(index.blocks[places[i]]) for i in np.flatnonzero(places >= 0)}
            best = [next((rule for rule in own if rule in known), None) for own in options]
            verdicts = [default if rule is None else "block" if known[rule] else "allow" for rule in best]
            columns = [pa.array([rule and rule.decode() for rule in best], pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in batch.schema.names], *columns], [*batch.schema.names, "rule", "verdict"])

    return run


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path, without query and fragment; both empty for null and for text without `://`."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge(urls: DataFrame, rules: DataFrame, key: str = "page_id", default: str = "allow") -> DataFrame:
    """`key`, host, path, rule (the one that decides, or null) and verdict of every row's `url`.

    `rules` has host, path and verdict.
    """
    path = F.coalesce("path", F.lit(""))
    listed = rules.where("host != ''").groupBy(F.concat(F.translate("host", UPPER, LOWER), path).alias("rule"), F.length(path).alias("length"))
    listed = listed.agg(F.max(F.col("verdict") == "block").alias("blocks"))
    lengths = sorted(r.length for r in listed.select("length").distinct().collect())
    files = share_indexes(listed.select("rule", "blocks"))
    host, path = host_and_path(F.col("url"))
    kind = urls.schema[key].dataType.simpleString()
    return urls.select(key, host.alias("host"), path.alias("path")).mapInArrow(_verdicts(files, lengths, default), f"{key} {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is in a part of the web whose language is wanted."""
    return judge(table(spark, data_dir, "pages"), spark.createDataFrame(LANGUAGE_RULES, RULE_SCHEMA))
