"""A like-for-like price index: months compared over homes of like kind and place.

The logarithm of the unit price is explained by effects of the month, of the place (district and
ward), of house type and legal status, and by the logarithm of the area, by least squares over all rows.

Rows are summed up per combination of labels first.  Taking each place's mean off both sides of the
equation removes its effect, however many places there are.  What is left is one small
matrix that the tasks add up place by place, and its size depends on months and kinds only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.operators.market import exact_day

LABELS = ("month", "house_type", "legal_status")
SUMS = ("n", "a", "aa", "y", "ay")
MOST_LABELS = 500
RESULT = "month date, listings bigint, mean_index double, price_index double"


def _within_places(codes: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of products of all label marks, area and price, each taken from its place's mean."""
    k = len(codes)
    total = np.zeros((k + 2, k + 2))
    for batch in batches:
        for cells in batch["cells"]:
            rows = cells.as_py()
            marks = np.array([[codes[c, r[c]] for c in LABELS] for r in rows])
            n, a, aa, y, ay = np.array([[r[s] for s in SUMS] for r in rows], dtype=float).T
            products, sums = np.zeros_like(total), np.zeros(k + 2)
            for one in marks.T:
                np.add.at(sums, one, n)
                for other in marks.T:
                    np.add.at(products, (one, other), n)
                for at, values in ((k, a), (k + 1, y)):
                    np.add.at(products, (one, at), values)
                    np.add.at(products, (at, one), values)
            sums[k:] = a.sum(), y.sum()
            products[k, k], products[k, k + 1] = aa.sum(), ay.sum()
            total += products - np.outer(sums, sums) / n.sum()
    i, j = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])


def month_effects(products: np.ndarray, months: int) -> list[float | None]:
    """Each month's effect minus the first one's, None where the rows don't determine it."""
    equations, right = products[:-1, :-1], products[:-1, -1]
    scale = np.sqrt(np.where(np.diag(equations) > 1e-9, np.diag(equations), 1))
    values, vectors = np.linalg.eigh(equations / np.outer(scale, scale))
    known = vectors[:, values > 1e-9 * max(1.0, values.max(initial=0))]
    effects = known @ ((known.T @ (right / scale)) / values[values > 1e-9 * max(1.0, values.max(initial=0))]) / scale
    found = []
    for month in range(months):
        difference = np.zeros(len(scale))
        difference[month] += 1
        difference[0] -= 1
        scaled = difference / scale
        determined = np.abs(scaled - known @ (known.T @ scaled)).max() <= 1e-6 * max(np.abs(scaled).max(), 1e-300)
        found.append(float(effects[month] - effects[0]) if determined or month == 0 else None)
    return found


def like_for_like_index(cleaned: DataFrame) -> DataFrame:
    """Per month: its first day, listings, and two indexes that are 100 in the earliest month.

    ``mean_index`` follows the plain mean of the logarithms, ``price_index`` the month's effect
    for like homes; it is NULL where the rows don't determine it.  Rows without a readable date are
    left out.  Every distinct text is a label of its own, and so is NULL.  More than MOST_LABELS months, house
    types and legal statuses together raise an error, since their matrix is solved in one place.
    """
    spark = cleaned.sparkSession
    y, a = F.log(F.col("price_per_m2")), F.log(F.col("area"))
    rows = cleaned.select("district", "ward", F.trunc(exact_day("date"), "month").alias("month"), "house_type", "legal_status", y.alias("y"), a.alias("a"))
    cells = rows.where("month is not null").groupBy("district", "ward", *LABELS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("a").alias("a"), F.sum(F.col("a") * F.col("a")).alias("aa"), F.sum("y").alias("y"), F.sum(F.col("a") * F.col("y")).alias("ay")
    ).checkpoint()
    labels = [(c, r[0]) for c in LABELS for r in cells.select(c).distinct().orderBy(c).limit(MOST_LABELS + 1).collect()]
    if len(labels) > MOST_LABELS:
        raise ValueError(f"more than {MOST_LABELS} months, house types and legal statuses")
    codes = {label: i for i, label in enumerate(labels)}
    by_place = cells.groupBy("district", "ward").agg(F.collect_list(F.struct(*LABELS, *SUMS)).alias("cells")).select("cells")
    summed = by_place.mapInArrow(partial(_within_places, codes), "i bigint, j bigint, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    products = np.zeros((len(codes) + 2, len(codes) + 2))
    for i, j, value in summed.collect():  # at most one row per pair of labels
        products[i, j] = value
    months = cells.groupBy("month").agg(F.sum("n").alias("n"), (F.sum("y") / F.sum("n")).alias("mean")).orderBy("month").collect()
    index = lambda effect: None if effect is None else 100 * float(np.exp(effect))
    effects = month_effects(products, len(months)) if months else []
    return spark.createDataFrame([(m.month, m.n, index(m["mean"] - months[0]["mean"]), index(e)) for m, e in zip(months, effects)], RESULT)
