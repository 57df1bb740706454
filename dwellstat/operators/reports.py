"""The numbers behind the reports: rankings, histograms, box statistics, correlations.

Every report is a distributed aggregate that returns a small, chart-ready
table; no table is collected to be summarised elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellstat.config import (
    ANALYSIS_COLUMNS, CLEANED_COLUMNS, CORRELATION_COLUMNS, DEFAULT_CONFIG, EXTRACT_COLUMNS,
)
from dwellstat.functions.parsing import parse_date
from dwellstat.operators.quantiles import interpolated_quantiles


def analysis_extract(df: DataFrame, cols: Sequence[str] = ANALYSIS_COLUMNS) -> DataFrame:
    """The analysis columns of every row with a total price."""
    return df.where(F.col("total_price_million").isNotNull()).select(*cols)


def district_price_summary(
    df: DataFrame, by: str = "district", col: str = "price_per_m2", k: int = DEFAULT_CONFIG.top_k
) -> DataFrame:
    """The ``k`` groups with the most rows: row count and mean of ``col`` rounded to 2 decimals.

    Ties break by the key in ascending binary order.  The top-k runs without a
    global sort: each task keeps its best ``k`` rows.
    """
    return (
        df.groupBy(by)
        .agg(F.count(F.lit(1)).alias("listings"), F.round(F.avg(col), 2).alias("avg_price_per_m2"))
        .orderBy(F.desc("listings"), F.asc(by))
        .limit(k)
    )


def ward_price_summary(df: DataFrame, k: int = DEFAULT_CONFIG.top_k) -> DataFrame:
    """The ``k`` (district, ward) pairs with the most rows and their mean unit price."""
    return (
        df.groupBy("district", "ward")
        .agg(F.count(F.lit(1)).alias("listings"), F.round(F.avg("price_per_m2"), 2).alias("avg_price_per_m2"))
        .orderBy(F.desc("listings"), F.asc("district"), F.asc("ward"))
        .limit(k)
    )


def category_price_summary(df: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``: row count, mean unit price and mean total price, rounded to 2 decimals.

    Every value is a group, the NULL and 'Unknown' ones included.  One grouped
    aggregate with map-side combining: a value holding a third of all rows
    costs one small buffer per task before the shuffle, never a large task.
    """
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("listings"),
        F.round(F.avg("price_per_m2"), 2).alias("avg_price_per_m2"),
        F.round(F.avg("total_price_million"), 2).alias("avg_total_price_million"),
    )


def house_type_price_summary(df: DataFrame) -> DataFrame:
    """Per house type: row count, mean unit price and mean total price, rounded to 2 decimals."""
    return category_price_summary(df, "house_type")


def legal_status_price_summary(df: DataFrame) -> DataFrame:
    """Per legal status: row count, mean unit price and mean total price, rounded to 2 decimals."""
    return category_price_summary(df, "legal_status")


def monthly_group_prices(
    df: DataFrame, by: str = "district", date_col: str = "date", col: str = "price_per_m2",
) -> DataFrame:
    """Per group and listing month: listing count and mean of ``col``.

    The month is the first day of the listing date's month, NULL for a date
    that does not parse; NULL groups and months are groups of their own.  One
    grouped aggregate, combined map-side, so a large group costs one buffer
    per task before the shuffle.
    """
    month = F.trunc(parse_date(date_col), "month")
    return df.groupBy(F.col(by), month.alias("month")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.col(col).cast("double")).alias(f"mean_{col}"),
    )


def top_groups_by_mean(
    df: DataFrame, by: str = "district", col: str = "total_price_million", k: int = DEFAULT_CONFIG.top_k
) -> DataFrame:
    """The ``k`` groups with the highest mean of ``col``; NULL keys are left out, ties by key."""
    name = f"mean_{col}"
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.avg(col).alias(name))
        .orderBy(F.desc_nulls_last(name), F.asc(by))
        .limit(k)
    )


def histogram(
    df: DataFrame, cols: Sequence[str] = ("total_price_million", "price_per_m2"),
    bins: int = DEFAULT_CONFIG.histogram_bins,
) -> DataFrame:
    """Equal-width bins of each column over its [min, max], all bins kept.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum.
    A constant column is binned over [x - 0.5, x + 0.5].  The bounds come from
    one aggregate; the counting is one more aggregate over all columns at once.
    """
    ranges = df.agg(*[
        F.struct(F.min(c).cast("double").alias("lo"), F.max(c).cast("double").alias("hi")).alias(c) for c in cols
    ]).first()
    parts = []
    for c in cols:
        lo, hi = ranges[c]["lo"], ranges[c]["hi"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        parts.append((c, lo, hi, (hi - lo) / bins))
    spark = df.sparkSession
    if not parts:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, count bigint")
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c, *_ in parts
    ])).alias("s")).select("s.column_name", "s.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    lo_c = F.coalesce(*[F.when(F.col("column_name") == c, F.lit(lo)) for c, lo, _, _ in parts])
    w_c = F.coalesce(*[F.when(F.col("column_name") == c, F.lit(w)) for c, _, _, w in parts])
    raw_bin = F.floor((F.col("v") - lo_c) / w_c).cast("int") + 1
    clamped = F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins))
    # Settle values that floating-point division puts next to their stated bin.
    lower_of = lo_c + (F.col("b") - 1) * w_c
    upper_of = lo_c + F.col("b") * w_c
    binned = stacked.withColumn("b", clamped).withColumn(
        "b",
        F.when((F.col("v") < lower_of) & (F.col("b") > 1), F.col("b") - 1)
        .when((F.col("v") >= upper_of) & (F.col("b") < bins), F.col("b") + 1)
        .otherwise(F.col("b")),
    )
    counts = binned.groupBy("column_name", F.col("b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    skeleton = spark.createDataFrame(
        [(c, lo, w) for c, lo, _, w in parts], "column_name string, lo double, w double"
    ).select("column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = skeleton.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def box_stats(
    df: DataFrame, by: str = "legal_status", col: str = "total_price_million",
    whisker: float = DEFAULT_CONFIG.whisker,
) -> DataFrame:
    """Per group: n, interpolated quartiles, whisker ends and the count of outliers.

    Quartiles are found exactly without gathering a group into one task (see
    ``interpolated_quantiles``).  A whisker ends at the furthest value within
    ``whisker`` IQRs of the box, never inside the box.  With a non-negative
    ``whisker`` a value lies beyond the whisker ends exactly when it lies
    beyond the fences, so the ends and the outlier count come from one
    aggregate.
    """
    if whisker < 0:
        raise ValueError("whisker must be non-negative")
    values = df.select(F.col(by), F.col(col).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v") & F.col(by).isNotNull()
    )
    quart = interpolated_quantiles(values, [by], [0.25, 0.5, 0.75]).select(
        by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumns({
        "lo_fence": F.col("q1") - whisker * iqr, "hi_fence": F.col("q3") + whisker * iqr,
    }).checkpoint(eager=True)
    joined = values.join(fences.select(by, "lo_fence", "hi_fence"), by)
    ends = joined.groupBy(by).agg(
        F.min(F.when(F.col("v") >= F.col("lo_fence"), F.col("v"))).alias("w_lo"),
        F.max(F.when(F.col("v") <= F.col("hi_fence"), F.col("v"))).alias("w_hi"),
        F.count_if((F.col("v") < F.col("lo_fence")) | (F.col("v") > F.col("hi_fence"))).alias("outliers"),
    )
    return fences.join(ends, by).select(
        by, "n", "q1", "median", "q3",
        F.least(F.col("w_lo"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("w_hi"), F.col("q3")).alias("whisker_high"),
        "outliers",
    )


MOMENTS = ("n", "x", "y", "sxx", "syy", "sxy", "low_x", "high_x", "low_y", "high_y")


def _pair_moments(cols: Sequence[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The moments of every column pair over all rows of a task, from matrix products.

    Values are taken from the column's first one in the task, so that large means lose no digits.
    """
    k = len(cols)
    origin, sums = np.full(k, np.nan), np.zeros((5, k, k))  # n, sum of x, of y, of x * x, of x * y
    low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
    for batch in batches:
        x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
        present = ~np.isnan(x)
        first = x[present.argmax(axis=0), np.arange(k)] if len(x) else origin
        origin = np.where(np.isnan(origin), first, origin)
        z, p = np.where(present, x - origin, 0), present.astype(float)
        sums += [p.T @ p, z.T @ p, p.T @ z, (z * z).T @ p, z.T @ z]
        for b in range(k):
            both = present & present[:, [b]]
            low[:, b] = np.minimum(low[:, b], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
            high[:, b] = np.maximum(high[:, b], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
    a, b = np.nonzero(np.triu(sums[0]))
    (n, sx, sy, sxx, sxy), syy = sums[:, a, b], sums[3, b, a]
    moments = (n, origin[a] + sx / n, origin[b] + sy / n, sxx - sx * sx / n, syy - sy * sy / n, sxy - sx * sy / n, low[a, b], high[a, b], low[b, a], high[b, a])
    names = [pa.array([cols[i] for i in side], pa.string()) for side in (a, b)]
    yield pa.RecordBatch.from_arrays([*names, *map(pa.array, moments)], ["col_a", "col_b", *MOMENTS])


def correlation_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both values are present.

    Each task sums its rows up to one matrix of co-moments, and the matrices are merged: a few
    rows per task travel, whatever the row count.  NULL when fewer than two rows or a column
    is constant over the pair's rows.  NaN counts as missing.
    """
    cols = list(cols)
    schema = ", ".join(["col_a string", "col_b string", *[f"{m} double" for m in MOMENTS]])
    moments = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(partial(_pair_moments, cols), schema)
    pair = Window.partitionBy("col_a", "col_b")
    mean = lambda c: F.sum(F.col(c) * F.col("n")).over(pair) / F.sum("n").over(pair)
    apart = moments.withColumns({"dx": F.col("x") - mean("x"), "dy": F.col("y") - mean("y")})
    between = lambda a, b: F.col("n") * F.col(a) * F.col(b)
    merged = apart.groupBy("col_a", "col_b").agg(
        F.sum(F.col("sxx") + between("dx", "dx")).alias("sxx"), F.sum(F.col("syy") + between("dy", "dy")).alias("syy"),
        F.sum(F.col("sxy") + between("dx", "dy")).alias("sxy"),
        ((F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))).alias("both_vary"),
    )
    r = F.greatest(F.least(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")), F.lit(1.0)), F.lit(-1.0))
    known = F.when(F.col("both_vary"), F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0)).otherwise(r))
    # Every pair appears, with NULL correlation, even when the input is empty.
    names = df.sparkSession.createDataFrame([(a, b) for i, a in enumerate(cols) for b in cols[i:]], "col_a string, col_b string")
    order = lambda a, b: F.struct(F.col(a).alias("col_a"), F.col(b).alias("col_b"))
    orders = F.array_distinct(F.array(order("col_a", "col_b"), order("col_b", "col_a")))
    return names.join(merged, ["col_a", "col_b"], "left").select(known.alias("corr"), F.explode(orders).alias("o")).select("o.*", "corr")


def preview(
    df: DataFrame, n: int = DEFAULT_CONFIG.top_k, cols: Sequence[str] | None = None,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """The first ``n`` rows of ``cols`` (the cleaned columns by default) in ``order_by``.

    The default order is unit price and area descending, then address and the
    remaining cleaned columns ascending, NULLs last: a total order, so the same
    rows come back however the table is partitioned.  Each task keeps only its
    own first ``n`` rows; there is no global sort.
    """
    if order_by is None:
        rest = [c for c in CLEANED_COLUMNS if c not in ("price_per_m2", "area", "address")]
        order_by = [F.desc_nulls_last("price_per_m2"), F.desc_nulls_last("area"), F.asc_nulls_last("address")]
        order_by += [F.asc_nulls_last(c) for c in rest]
    return df.orderBy(*order_by).limit(n).select(*(cols or CLEANED_COLUMNS))


def prediction_extent(
    df: DataFrame, actual: str = "total_price_million", predicted: str = "prediction"
) -> DataFrame:
    """One row: the smaller of the two minima and the larger of the two maxima."""
    return df.agg(
        F.least(F.min(actual), F.min(predicted)).cast("double").alias("lo"),
        F.greatest(F.max(actual), F.max(predicted)).cast("double").alias("hi"),
    )


def attach_labels(df: DataFrame, labels: DataFrame, key: str = "feature") -> DataFrame:
    """Adds ``label`` from a lookup table, falling back to the key itself."""
    lookup = labels.select(F.col(key), F.col("label").alias("_label"))
    return df.join(lookup, key, "left").withColumn("label", F.coalesce(F.col("_label"), F.col(key))).drop("_label")


def residuals_by_district(scored: DataFrame, by: str = "district") -> DataFrame:
    """Per group: rows, RMSE, MAE and mean signed error of the predictions."""
    e = F.col("prediction") - F.col("total_price_million")
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e).alias("bias"),
    )


def prediction_extract(
    scored: DataFrame, n: int = DEFAULT_CONFIG.extract_rows, order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """At most ``n`` scored rows in the extract columns, the first ``n`` in ``order_by`` when given."""
    rows = scored.orderBy(*order_by) if order_by else scored
    return rows.select(*EXTRACT_COLUMNS).limit(n)