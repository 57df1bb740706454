"""Random samples and splits.

A sample repeats for a given seed, input and partitioning; a split for a given seed and rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.config import DEFAULT_CONFIG


def sample_rows(df: DataFrame, n: int = DEFAULT_CONFIG.sample_rows, seed: int = DEFAULT_CONFIG.seed) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniform without replacement.

    Rows are ranked by a seeded random number and the ``n`` smallest kept; each
    task keeps only its own best ``n``, so no global sort happens.
    """
    return df.withColumn("_r", F.rand(seed)).orderBy("_r").limit(n).drop("_r")


def train_test_split(
    df: DataFrame, weights: tuple[float, float] = DEFAULT_CONFIG.split_weights, seed: int = DEFAULT_CONFIG.seed,
) -> DataFrame:
    """Adds ``split``: 'train' with probability ``weights[0] / sum(weights)``, else 'test'.

    The draw is a seeded hash of the whole row.  A row therefore stays on its side when the table
    is stored in other files or a lost task runs again, and copies of a row share a side.
    """
    share = weights[0] / float(sum(weights))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 11) / 2.0**53
    return df.withColumn("split", F.when(draw < share, F.lit("train")).otherwise(F.lit("test")))
