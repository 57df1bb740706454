"""Exact top-k inner-product search with a uniform threshold over vector slices.

A score is the sum of its slices' scores, so the search runs in three phases.  First
every slice names its best candidates and the k-th best full score among them becomes
a query's safe cutoff: the true k-th best cannot be lower.  With m slices, whatever
reaches the cutoff must reach an m-th of it in some slice, so only such entries are
collected next.  Last, their remaining slices are added and the exact scores compared.

Queries and candidates meet in packed blocks, never as single pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4
VECTORS_PER_BLOCK = 2048
EXACT_IN_DOUBLE = 2.0**53


def usable(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite, F.lit(False))


def _blocks(vectors: DataFrame, prefix: str, *extra: str) -> tuple[DataFrame, int]:
    count = vectors.count() // VECTORS_PER_BLOCK + 1
    number = F.pmod(F.xxhash64("id", "vector"), F.lit(count)).cast("int")
    packed = vectors.groupBy(number.alias(f"{prefix}block")).agg(
        F.collect_list(F.struct("id", "vector", *extra)).alias(f"{prefix}rows")
    )
    return packed, count


def _matrix(rows: pa.StructScalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.values
    vectors = rows.field("vector")
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(rows), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows.field("id").to_numpy(zero_copy_only=False), matrix


def _slice_scores(queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """Exact integer scores of every slice; doubles hold them unless the components are huge."""
    bound = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * max(1, queries.shape[1])
    if bound >= EXACT_IN_DOUBLE:
        queries, candidates = (np.vectorize(int, otypes=[object])(m) for m in (queries, candidates))
    cuts = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    return [queries[:, a:b] @ candidates[:, a:b].T for a, b in zip(cuts, cuts[1:])]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's best candidates.

    Both inputs have a long ``id`` and a ``vector`` of whole numbers as array<double>; a
    shorter vector counts as padded with zeros.  A candidate with the query's own id takes
    no part.  Ties go to the smaller id.  A query with fewer than k candidates gets them all.
    """
    candidates, queries = candidates.select("id", "vector"), queries.select("id", "vector").checkpoint()
    packed, _ = _blocks(candidates, "c")
    packed = packed.checkpoint()
    width = max(candidates.select(F.max(F.size("vector"))).first()[0] or 0, queries.select(F.max(F.size("vector"))).first()[0] or 0)

    def first_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scored(batches, None)

    def sufficient_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scored(batches, "cutoff")

    def scored(batches: Iterator[pa.RecordBatch], cutoff: str | None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query_ids, q = _matrix(batch["qrows"][i], width)
                ids, c = _matrix(batch["crows"][i], width)
                slices = _slice_scores(q, c)
                cutoffs = batch["qrows"][i].values.field(cutoff).to_pylist() if cutoff else None
                out = ([], [], [])
                for n, query_id in enumerate(query_ids.tolist()):
                    parts = [s[n] for s in slices]
                    if cutoff is None:
                        width_k = min(k + 1, len(ids))
                        chosen = np.unique(np.concatenate([np.argpartition(-p, width_k - 1)[:width_k] for p in parts]))
                    elif cutoffs[n] is None:
                        chosen = np.arange(len(ids))
                    else:
                        chosen = np.flatnonzero(np.logical_or.reduce([p * SLICES >= cutoffs[n] for p in parts]))
                    chosen = chosen[ids[chosen] != query_id]
                    total = sum(p[chosen] for p in parts)
                    if cutoff and cutoffs[n] is not None:
                        chosen, total = chosen[total >= cutoffs[n]], total[total >= cutoffs[n]]
                    best = _best(total, ids[chosen], k)
                    out[0].extend([query_id] * len(best))
                    out[1].extend(ids[chosen[best]].tolist())
                    out[2].extend(int(s) for s in total[best])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["query_id", "id", "score"])

    def meet(found, *extra: str) -> DataFrame:
        asked, count = _blocks(found, "q", *extra)
        copies = packed.withColumn("qblock", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
        return copies.join(asked, "qblock").select("qrows", "crows")

    schema = "query_id bigint, id bigint, score bigint"
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    numbered = lambda rows: rows.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    lists = numbered(meet(queries).mapInArrow(first_lists, schema))
    cutoffs = lists.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    known = queries.join(cutoffs, "id", "left").checkpoint()
    return numbered(meet(known, "cutoff").mapInArrow(sufficient_entries, schema)).select("query_id", "rank", "id", "score")
