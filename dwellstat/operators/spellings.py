"""One spelling for each category label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellstat.config import CATEGORY_COLUMNS
from dwellstat.operators.profiling import canonical_label


def replaced_spellings(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``column_name``, ``spelling``, ``replacement`` and ``rows`` of every spelling that another one replaces.

    Values with the same canonical form are one label, and its most frequent spelling stays; ties go
    to the first in binary order.  Only distinct values are compared, after they were counted.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("s")
    counted = df.select(pairs).select("s.*").where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    label = Window.partitionBy("column_name", "canonical").orderBy(F.desc("rows"), "value")
    known = counted.withColumn("canonical", canonical_label("value")).withColumn("replacement", F.first("value").over(label))
    return known.where("value != replacement").select("column_name", F.col("value").alias("spelling"), "replacement", "rows")


def merge_spellings(df: DataFrame, replaced: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``df`` with the replacements made, and one row per distinct combination of all columns."""
    for c in cols:
        found = replaced.where(F.col("column_name") == c).select(F.col("spelling").alias(c), F.col("replacement").alias("_label"))
        df = df.join(found, c, "left").select(*[F.coalesce("_label", c).alias(c) if n == c else F.col(n) for n in df.columns])
    return df.distinct()
