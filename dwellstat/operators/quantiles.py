"""Quantiles: mergeable sketches for approximate ones, counted ranges for exact ones.

Approximate quantiles use ``percentile_approx`` (a Greenwald-Khanna sketch that
combines map-side), so a group of any size costs one small buffer per task.

Exact order statistics never gather a group into one task.  Equal values are counted
first, then the distinct ones are range-partitioned by group and value.  Adding up the
counts per task tells which task holds a wanted rank, and only there the values are
counted one by one.  A value repeated a billion times is one row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def accuracy_for(relative_error: float) -> int:
    """``percentile_approx`` accuracy for a relative rank error."""
    return max(1, int(math.ceil(1.0 / relative_error)))


def clean_value(c: str) -> Column:
    """The column as double with NaN treated as missing."""
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], relative_error: float
) -> DataFrame:
    """Rows (prob, value): a data value whose rank is within ``relative_error * n`` of ``prob * n``."""
    sketch = F.percentile_approx(clean_value(col), list(probs), accuracy_for(relative_error))
    row = df.agg(sketch.alias("q"))
    return row.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("q").alias("value")))
    ).select(F.col("prob"), F.col("value").cast("double").alias("value"))


def grouped_approx_quantiles(
    df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float], relative_error: float
) -> DataFrame:
    """Per group: n non-null values and approximate quantiles as ``q0, q1, ...``.

    Partial sketches are merged after the shuffle, so a group holding a large
    share of the rows is summarised on every task before it moves.
    """
    v = clean_value(col)
    agg = df.groupBy(*by).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, list(probs), accuracy_for(relative_error)).alias("_q"),
    ).where(F.col("n") > 0)
    return agg.select(*by, "n", *[F.col("_q")[i].cast("double").alias(f"q{i}") for i in range(len(probs))])


def _rank_from_prob(n: Column, p: float) -> Column:
    """Smallest 1-based rank k with k >= p * n, in exact decimal arithmetic."""
    k = F.ceil(n.cast("decimal(38,0)") * F.lit(Decimal(repr(float(p)))).cast("decimal(20,18)"))
    return F.greatest(k.cast("long"), F.lit(1).cast("long"))


def order_statistics(values: DataFrame, keys: Sequence[str], targets: DataFrame, slots: int) -> DataFrame:
    """Exact k-th smallest values per group.

    ``values`` holds ``keys`` and a non-null double ``v``.  ``targets`` holds ``keys`` and
    1-based ranks ``k0 .. k{slots-1}``.  Returns ``keys`` and ``value0 .. value{slots-1}``,
    NULL where a group has fewer values.
    """
    keys = list(keys)
    counted = values.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("n"))
    # The checkpoint fixes which task holds which values.
    placed = counted.repartitionByRange(*keys, "v").withColumn("task", F.spark_partition_id()).checkpoint()
    running = lambda order, *by: F.sum("n").over(Window.partitionBy(*keys, *by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    tasks = placed.groupBy(*keys, "task").agg(F.sum("n").alias("n")).withColumn("upto", running("task"))
    wanted = targets.select(*keys, F.posexplode(F.array(*[F.col(f"k{t}").cast("long") for t in range(slots)])).alias("slot", "k"))
    sought = tasks.join(wanted, keys).where("k > upto - n and k <= upto").select(*keys, "task", "slot", (F.col("k") - F.col("upto") + F.col("n")).alias("rest"))
    near = placed.join(sought.select(*keys, "task").distinct(), [*keys, "task"], "left_semi").withColumn("upto", running("v", "task"))
    found = near.join(sought, [*keys, "task"]).where("rest > upto - n and rest <= upto")
    values_of = found.groupBy(*keys).agg(*[F.max(F.when(F.col("slot") == t, F.col("v"))).alias(f"value{t}") for t in range(slots)])
    return targets.select(*keys).join(values_of, keys, "left")


def long_values(df: DataFrame, cols: Sequence[str], name: str = "column_name") -> DataFrame:
    """Unpivots numeric columns into (name, v), dropping NULL and NaN."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), clean_value(c).alias("v")) for c in cols
    ])).alias("s")).select(f"s.{name}", "s.v")
    return stacked.where(F.col("v").isNotNull())


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Rows (column_name, prob, value): the smallest v with at least ``prob * n`` values <= v."""
    values = long_values(df, cols)
    counts = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    targets = counts.select(
        "column_name", *[_rank_from_prob(F.col("n"), p).alias(f"k{i}") for i, p in enumerate(probs)]
    )
    stats = order_statistics(values, ["column_name"], targets, len(probs))
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    probs_col = F.array(*[
        F.struct(F.lit(float(p)).alias("prob"), F.col(f"value{i}").alias("value")) for i, p in enumerate(probs)
    ])
    return names.join(stats, "column_name", "left").select(
        "column_name", F.inline(probs_col)
    )


def interpolated_quantiles(
    values: DataFrame, keys: Sequence[str], probs: Sequence[float]
) -> DataFrame:
    """Per group of ``values`` (keys, v): n and linearly interpolated quantiles ``q0, q1, ...``.

    The quantile at p sits at 0-based position p(n-1) of the sorted values, as
    box plots draw it; the two order statistics around it are found exactly.
    """
    keys = list(keys)
    counts = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    ranks = {}
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        low = F.floor(pos).cast("long") + 1
        ranks[f"k{2 * i}"] = low
        ranks[f"k{2 * i + 1}"] = F.least(low + 1, F.col("n"))
    targets = counts.select(*keys, *[v.alias(k) for k, v in ranks.items()])
    stats = order_statistics(values, keys, targets, 2 * len(probs))
    out = counts.join(stats, keys)
    cols = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"value{2 * i}"), F.col(f"value{2 * i + 1}")
        cols.append((lo + frac * (hi - lo)).alias(f"q{i}"))
    return out.select(*keys, "n", *cols)
