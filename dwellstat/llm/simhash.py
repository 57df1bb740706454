"""Near-duplicate detection with SimHash fingerprints and covering hashing.

A covering family of bit masks replaces random hash functions: for a radius r,
every bit position carries a non-zero vector of r + 1 bits, and mask v selects the
positions whose vector has an odd overlap with v.  For any r differing positions
some v is orthogonal to all of them, so the two fingerprints agree on that mask
and meet in its table.  No pair within the radius is ever missed.

Buckets are never expanded into pairs.  Members of a shared bucket are instead
grouped by the centres one flipped bit away: two fingerprints at distance two or
less share a centre, and all members of a centre lie within two bits of each
other.  Linking each to the centre's smallest member keeps every connection.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.components import connected_components

BITS = 64
SHINGLES_PER_BLOCK = 1 << 16


def fingerprint_of(text: str | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """The unsigned SimHash of one text; 0 for a text without words.

    A bit is set when more than half of the shingle hashes have it set.  A text with
    fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = words_per_shingle
    shingles = zip(*(words[i:] for i in range(n))) if len(words) >= n else [words]
    hashed = map(partial(xxhash.xxh64_intdigest, seed=seed), map(b" ".join, shingles))
    total = max(1, len(words) - n + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, SHINGLES_PER_BLOCK):
        block = np.fromiter(hashed, dtype="<u8", count=min(SHINGLES_PER_BLOCK, total - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words_per_shingle: int = 3, seed: int = 42) -> Column:
    """SimHash of a text column, as the signed long of the same 64 bits."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = (fingerprint_of(t.as_py(), words_per_shingle, seed) for t in texts)
        return pa.array(np.fromiter(values, dtype=np.uint64, count=len(texts)).view(np.int64))

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two values within ``radius`` bits agree on one of them."""
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << bit for bit in range(BITS) if ((bit % vectors + 1) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of ``prints.fingerprint`` within ``radius`` bits."""
    if not 0 < radius <= 2:
        raise ValueError("the radius must be 1 or 2: centres lie one flipped bit away")
    masks = covering_masks(radius)
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(_signed(m)).alias("mask")) for i, m in enumerate(masks)])
    entries = distinct.select("fingerprint", F.explode(tables).alias("t")).select(
        "fingerprint", "t.table", F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("bucket")
    )
    shared = entries.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    candidates = entries.join(shared, ["table", "bucket"], "left_semi")
    flips = F.array(*[
        F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << b)) for b in range(BITS) if not m >> b & 1]) for m in masks
    ])
    members = candidates.select(
        "fingerprint", F.explode(F.get(flips, F.col("table"))).alias("flip")
    ).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))
    centres = members.groupBy("centre").agg(
        F.min("fingerprint").alias("low"),
        F.max("fingerprint").alias("high"),
        F.max(F.col("fingerprint") == F.col("centre")).alias("present"),
    ).where("low != high")
    if radius == 1:  # two members of a centre are then only linked through it
        centres = centres.where("present")
    return members.join(centres, "centre").where("fingerprint != low").select(
        F.col("fingerprint").alias("a"), F.col("low").alias("b")
    )


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = 3, radius: int = 2, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    ``component_id`` is the smallest id that can be reached over fingerprints at most
    ``radius`` bits apart.  NULL, empty and blank texts have the fingerprint 0 and are
    linked like any other; a missing id never names a component.
    """
    prints = docs.select(
        docs[f"`{doc_id}`"].alias("doc_id"), fingerprints(docs[f"`{text}`"], words_per_shingle).alias("fingerprint")
    ).checkpoint()
    joined = connected_components(fingerprint_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    classes = smallest.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = classes.groupBy("component").agg(F.min("low").alias("component_id"))
    named = classes.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(
    docs: DataFrame, words_per_shingle: int = 3, radius: int = 2, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group; rows without an id stay."""
    groups = near_duplicates(docs, words_per_shingle, radius, text, doc_id)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped_doc_id")).distinct()
    return docs.join(dropped, docs[f"`{doc_id}`"] == F.col("dropped_doc_id"), "left_anti")
