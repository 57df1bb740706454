"""Spreading narrow inputs over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread round-robin over at least ``min_partitions`` partitions.

    A single unsplittable file (a compressed CSV, a Parquet file with one row
    group) is read by one task, and every operator fused with that scan runs
    single-threaded.  Such inputs are re-dealt over the default parallelism;
    inputs already split that wide, as a large table of many files always is,
    pass through untouched and add no shuffle.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)
