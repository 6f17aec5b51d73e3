"""Partitions sized by their rows, for steps that hold a task's rows in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def spread(rows: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK, n_rows: int | None = None) -> DataFrame:
    """Deal rows over tasks by their keys, in as many tasks as their number needs.

    The rows are read once more to count them unless ``n_rows`` says how many there are.

    Grouping right after a read keeps most rows of a file split in memory, and
    splits grow with the table. Grouping the rows returned here does not.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    return rows.repartition(1 + n_rows // rows_per_task, *keys)
