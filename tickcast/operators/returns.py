"""Returned units taken off the purchases they undo.

Each return takes back units that its customer bought of the same product at or
before its moment, last bought first. Lines are sorted by customer, product and
moment, and a task walks through them with the purchases that are still open, so
a customer with very many lines is spread over their products and never held as
a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.operators import cleaning

KEY = ["customer_id", "stock_code"]


def _taken_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """stock_code, day and units of purchases that a later return undoes."""
    key, bought = None, []
    for batch in batches:
        found = []
        for customer, code, day, units in zip(*[batch[c].to_pylist() for c in (*KEY, "day", "units")]):
            if key != (customer, code):
                key, bought = (customer, code), []
            if units > 0:
                bought.append([day, units])
                continue
            while units < 0 and bought:
                taken = min(-units, bought[-1][1])
                found.append((code, bought[-1][0], taken))
                units, bought[-1][1] = units + taken, bought[-1][1] - taken
                if not bought[-1][1]:
                    bought.pop()
        columns = zip(*found) if found else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.date32(), pa.int64()))], ["stock_code", "day", "units"])


def net_of_returns(lines: DataFrame) -> DataFrame:
    """Units bought, returned and kept per product and day with a valid purchase.

    Returns are lines of negative quantity with a customer, whatever their price
    or text. What exceeds earlier purchases is ignored, and purchases without a
    customer are never returned. Repeated lines each count.
    """
    clean = cleaning.clean_transactions(lines)
    columns = [*KEY, "invoice_date", F.to_date("invoice_date").alias("day"), F.col("quantity").alias("units")]
    returns = lines.where("quantity < 0 and customer_id is not null").select(*columns)
    known = clean.where("customer_id is not null").select(*columns).join(returns.select(*KEY).distinct(), KEY, "left_semi")
    moves = known.unionByName(returns).groupBy(*KEY, "invoice_date", "day", (F.col("units") < 0).alias("back")).agg(F.sum("units").alias("units"))
    moves = moves.repartition(*KEY).sortWithinPartitions(*KEY, "invoice_date", "back").select(*KEY, "day", "units")
    taken = moves.mapInArrow(_taken_back, "stock_code string, day date, units long").groupBy("stock_code", "day").agg(F.sum("units").alias("returned"))
    days = clean.groupBy("stock_code", "day").agg(F.sum("quantity").alias("quantity"))
    returned = F.coalesce("returned", F.lit(0))
    return days.join(taken, ["stock_code", "day"], "left").select(
        "stock_code", "day", "quantity", returned.alias("returned_quantity"), (F.col("quantity") - returned).alias("net_quantity")
    )
