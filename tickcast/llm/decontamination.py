"""Documents that hold a benchmark item, up to a few edits.

Texts are compared as lower-case words of letters and digits with one space
between. An item may differ by a twentieth of its length. Split into one more
piece than edits allowed, at least one piece stays as it is (the pigeonhole
principle), so exact hits of pieces find all candidates. Myers' bit-parallel
edit distance then decides.

Null, empty and blank texts match nothing. Items shorter than 20 characters
must occur as they are, as whole words. Equal items are all reported. Items
without an id are not reported, but their documents count as contaminated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.store import table

SHORTEST, EDIT_SHARE = 20, 0.05
ITEMS_PER_BLOCK = 20_000
_GAP = regex.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    return _GAP.sub(" ", (text or "").lower()).strip()


def edit_distance(pattern: str, text: str, most: int) -> int:
    """Smallest edit distance of the pattern to any part of the text, or `most` + 1 if that is less."""
    ones, masks = (1 << len(pattern)) - 1, defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    top, up, down = 1 << (len(pattern) - 1), ones, 0
    distance, best = len(pattern), most + 1
    for c in text:
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | (ones & ~(diagonal | up)), up & diagonal
        distance += bool(right & top) - bool(left & top)
        best = min(best, distance)
        right, left = (right << 1) & ones, (left << 1) & ones
        up, down = left | (ones & ~(diagonal | right)), right & diagonal
    return best


class Matcher:
    """Finds items in texts."""

    def __init__(self, items: list[tuple[int | None, str]]):
        import ahocorasick

        self._automaton, pieces = ahocorasick.Automaton(), defaultdict(list)
        self._items = items
        for number, (_, item) in enumerate(items):
            parts = int(EDIT_SHARE * len(item)) + 1
            for i in range(parts):
                start, end = len(item) * i // parts, len(item) * (i + 1) // parts
                pieces[item[start:end]].append((number, end))
        for piece, places in pieces.items():
            self._automaton.add_word(piece, places)
        self._automaton.make_automaton()

    def matches(self, text: str) -> dict[int | None, int]:
        """Smallest distance by item id."""
        found, seen = {}, set()
        if not self._items:
            return found
        for at, places in self._automaton.iter(text):
            for number, end in places:
                key, item = self._items[number]
                edits = int(EDIT_SHARE * len(item))
                start = at + 1 - end
                block = start // (edits + 1)
                if found.get(key) == 0 or (number, block) in seen:
                    continue
                if len(item) < SHORTEST:
                    if text[start - 1 : start] in ("", " ") and text[at + 1 : at + 2] in ("", " "):
                        found[key] = 0
                    continue
                seen.add((number, block))
                low = block * (edits + 1) - edits
                distance = edit_distance(item, text[max(0, low) : max(0, low + len(item) + 3 * edits + 1)], edits)
                if distance <= edits:
                    found[key] = min(distance, found.get(key, distance))
        return found


def _search(items: list[tuple[int | None, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(items)
        for batch in batches:
            found = [matcher.matches(plain(text.as_py())) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([sorted(i for i in x if i is not None) for x in found], pa.list_(pa.int64())), pa.array([min(x.values(), default=None) for x in found], pa.int32())],
                ["doc_id", "item_ids", "fewest_edits"],
            )

    return run


def find_items(documents: DataFrame, items: DataFrame) -> Iterator[DataFrame]:
    """doc_id, item_ids found and fewest_edits for all documents, once for each block of items."""
    block: list[tuple[int | None, str]] = []
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_ids array<long>, fewest_edits int"
    for row in items.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        if item := plain(row[1]):
            block.append((row[0], item))
        if len(block) == ITEMS_PER_BLOCK:
            yield texts.mapInArrow(_search(block), schema)
            block = []
    yield texts.mapInArrow(_search(block), schema)


def contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_ids (found in it, ascending), fewest_edits and contaminated, a row per doc_id."""
    found = reduce(DataFrame.unionByName, find_items(documents, items))
    found = found.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"), F.min("fewest_edits").alias("fewest_edits"))
    return found.withColumn("contaminated", F.col("fewest_edits").isNotNull())


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that each document holds."""
    return contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def keep_uncontaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The rows, with all their columns, that hold no item."""
    found = contamination(documents, items).where("contaminated").select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)
