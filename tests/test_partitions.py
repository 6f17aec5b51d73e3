"""Steps that hold rows in memory get them in tasks of bounded size."""

import pytest

from tickcast import schema as S
from tickcast.operators import cleaning, incremental, state
from tickcast.operators.partitions import spread


def test_spread_keeps_rows_and_bounds_tasks(spark):
    rows = spread(spark.range(1000), "id", rows_per_task=100)
    sizes = [len(part) for part in rows.rdd.glom().collect()]
    assert len(sizes) == 11 and sum(sizes) == 1000 and max(sizes) < 200
    assert spread(spark.range(0), "id").count() == 0


def sales(spark):
    """Made-up sales lines, the first one twice."""
    row = ("1", "A", None, 2, None, 1.5, None, "UK", None)
    return spark.createDataFrame([row, row, ("2", "A", "tin", 1, None, 0.5, 7, "UK", None)], S.RETAIL_LINES)


@pytest.mark.parametrize("step, count", [
    (cleaning.duplicate_transaction_lines, 1),
    (lambda lines: incremental.distinct_lines(lines.withColumn("load_day", incremental.load_day())), 2),
    (state.last_known_state, 1),
])
def test_lines_are_spread_before_they_are_grouped(spark, capsys, step, count):
    found = step(sales(spark))
    found.explain()
    lowest = capsys.readouterr().out.split("Aggregate")[-1]
    assert "REPARTITION_BY_NUM" in lowest and found.count() == count
