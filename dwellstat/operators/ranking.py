"""Places of rows in a sorted order, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """``df`` with each row's ``position`` (from 0) in its group and the group's ``size``.

    Rows are range-partitioned and sorted by group and order, so a large group spreads over
    many tasks.  Row counts per task and group are then added up in task order; there are at
    most as many of them in a group as tasks.  NULLs come first and form a group of their own.
    The rows are checkpointed once in their final order.  Rows equal in ``by`` and ``order_by``
    share one task: add a column that tells them apart where many are equal.
    """
    by, keys = list(by), [*by, *order_by]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_place", 33).alias("_task")
    runs = placed.groupBy(*by, task).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *[F.col(c).alias(f"_of_{c}") for c in by], "_task",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(group).alias("size"),
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by], F.shiftright("_place", 33) == F.col("_task"))
    return placed.join(runs, same).select(*df.columns, (F.col("_place") + F.col("_shift")).alias("position"), "size")
