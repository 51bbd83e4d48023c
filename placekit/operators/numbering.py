"""Numbering the rows of a whole table in order, without bringing them to one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, order: list[Column], name: str, store: Callable[[DataFrame], DataFrame],
                first: int = 1) -> DataFrame:
    """Adds the column `name`: first, first + 1, ... in the given order, nulls placed as the order says.

    Rows are spread over tasks by range and sorted there. `store` writes them once and reads
    them back; each range then starts where the ranges before it end, which takes one count per task.
    Rows that are equal in the whole order get neighbouring numbers in any order.
    """
    placed = store(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_place", F.monotonically_increasing_id()))
    # The id holds the task's number above 33 bits for the row's place in it.
    task, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit(2 ** 33 - 1))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows"))
              .select("_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    return (placed.join(F.broadcast(starts), task == F.col("_task"))
            .select(*rows.columns, (F.col("_start") + place + first).alias(name)))
