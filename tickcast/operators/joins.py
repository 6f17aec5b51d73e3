"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Return ``small`` marked for broadcast if it has at most ``max_rows`` rows.

    The side is persisted first so that counting it and joining it do not
    compute it twice. Beyond the bound it is returned unmarked and the join
    shuffles both sides (adaptive execution still splits skewed partitions).
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small
