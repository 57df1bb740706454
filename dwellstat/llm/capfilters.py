"""Near-duplicate vectors through spherical-cap filters.

Every vector is tested against a large set of directions and kept under those whose caps hold
it.  The directions are structured: a random rotation cuts the space in two halves, each half has
its own short list of random directions, and every pair of them is one filter.  A sorted list per
half is enough to decode the filters that a vector exceeds most, out of millions, without
testing them all.  The cap's radius is the vector's own: in every rotation it is in the caps of its
LISTED best directions, so a vector in a sparse region is found as well as any other.

Two vectors at cosine 0.93 miss each other in 2 of 10,000 cases with 256 directions per half, and in 1 of
100 with the most directions, which only millions of vectors per label need; at 0.98 no miss was seen.
Vectors that share a filter are compared exactly, in blocks.

A filter's members meet under the smallest of them, its leader.  Close vectors share most of
their filters, so each vector travels to a few leaders instead of all its filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.components import connected_components
from dwellstat.llm.topk import usable
from dwellstat.sources.storage import new_run_dir

ROTATIONS = 12
LISTED = 2
FEWEST_DIRECTIONS, MOST_DIRECTIONS = 64, 4096
VECTORS_PER_BLOCK = 1024


def directions_per_half(vectors: int) -> int:
    """So many that unrelated vectors seldom meet: about one in eight filters has a member by chance."""
    return int(np.clip(4 * vectors**0.5, FEWEST_DIRECTIONS, MOST_DIRECTIONS))


@lru_cache(1)
def random_codes(width: int, directions: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per rotation, the directions of its two halves in the original space."""
    codes = []
    for number in range(ROTATIONS):
        random = np.random.default_rng(number)
        rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
        halves = np.array_split(rotation, 2, axis=1)
        lists = [random.normal(size=(half.shape[1], directions)) for half in halves]
        codes.append(tuple((half @ (c / np.linalg.norm(c, axis=0))).astype(np.float32) for half, c in zip(halves, lists)))
    return codes


def _highest(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the LISTED highest scores of each row, best first."""
    rows, places, values = np.arange(len(scores)), [], []
    for _ in range(LISTED):
        best = scores.argmax(axis=1)
        places.append(best)
        values.append(scores[rows, best])
        scores[rows, best] = -np.inf
    return np.stack(places, axis=1), np.stack(values, axis=1)


def decoded_filters(vectors: np.ndarray, directions: int) -> np.ndarray:
    """The numbers of the filters that each unit vector exceeds, LISTED per rotation."""
    found, single = [], vectors.astype(np.float32)
    for number, (first, second) in enumerate(random_codes(vectors.shape[1], directions)):
        (a, a_scores), (b, b_scores) = _highest(single @ first), _highest(single @ second)
        pairs = [(i, j) for i in range(LISTED) for j in range(LISTED) if (i + 1) * (j + 1) <= LISTED]  # no other can be among the best
        sums = np.stack([a_scores[:, i] + b_scores[:, j] for i, j in pairs], axis=1)
        codes = np.stack([a[:, i].astype(np.int64) * directions + b[:, j] for i, j in pairs], axis=1)
        chosen = _highest(sums)[0]
        found.append(np.take_along_axis(codes, chosen, axis=1) + number * directions**2)
    return np.concatenate(found, axis=1)


def _unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors at length one, in double precision; shorter ones are padded with zeros."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(vectors.offsets.to_numpy())[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _met_before(leaders: list[list[int]], leader: int) -> np.ndarray | None:
    """Which pairs also meet under a smaller leader and are compared there."""
    places = [(n, other) for n, own in enumerate(leaders) for other in own if other < leader]
    if not places:
        return None
    members, others = np.array(places).T
    others = np.unique(others, return_inverse=True)[1]
    shared = np.zeros((len(leaders), others.max() + 1), dtype=np.float32)
    shared[members, others] = 1
    return shared @ shared.T > 0


def close_pairs(unit: np.ndarray, leaders: list[list[int]], leader: int, parts: np.ndarray, cosine: float) -> np.ndarray:
    """Which vectors of a block are close, each pair in one block only.

    ``parts`` tells the two parts of a block apart that joins them; pairs within a part have their own block.
    """
    close = unit @ unit.T >= cosine
    np.fill_diagonal(close, False)
    if parts.min() != parts.max():
        close &= parts[:, None] != parts
    before = _met_before(leaders, leader) if close.any() else None
    return close if before is None else close & ~before


def _smallest_reachable(close: np.ndarray) -> np.ndarray:
    """The first place that each place reaches over close pairs."""
    low, n = np.arange(len(close)), len(close)
    while True:
        reached = np.minimum(low, np.where(close, low, n).min(axis=1, initial=n))
        if (reached == low).all():
            return low
        low = reached[reached]


def near_vectors(docs: DataFrame, cosine: float = 0.93, vector: str = "embedding", label: str = "label", vec_id: str = "vec_id") -> DataFrame:
    """``docs`` as a struct ``row``, with ``n_links``, ``component_id`` and ``kept``.

    Rows of one label are linked when their vectors have at least this cosine.  ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id reachable over links
    and ``kept`` marks the rows that name their component.  Repeated rows are rows beside each
    other.  A row without a label, or whose vector is NULL, zero or holds a NULL or non-finite
    number, is linked with nothing.
    """
    spark, root = docs.sparkSession, new_run_dir(docs.sparkSession, "vectors")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    values = docs[f"`{vector}`"]
    takes_part = docs[f"`{label}`"].isNotNull() & usable(values) & F.coalesce(F.exists(values, lambda x: x != 0), F.lit(False))
    # Two hashes in different order stand for label and vector together: 128 bits.
    keyed = docs.select(
        row, docs[f"`{vec_id}`"].alias("id"), docs[f"`{label}`"].alias("label"), F.when(takes_part, values).alias("vector"),
        F.when(takes_part, F.xxhash64(docs[f"`{label}`"], values)).alias("k1"), F.when(takes_part, F.xxhash64(values, docs[f"`{label}`"])).alias("k2"),
    )
    equal = keyed.where("k1 is not null").groupBy("k1", "k2").agg(
        F.min("id").alias("low"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.max(F.size("vector")).alias("width"))
    classes = stored(equal.withColumn("class", F.monotonically_increasing_id()), "classes")
    most, width = classes.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.max("width").alias("width")).agg(F.max("n"), F.max("width")).first()
    directions = directions_per_half(most or 0)
    # Rows that repeat a class's smallest id stand for the same class and are told apart by nothing; blocks take one.
    one_each = keyed.select("k1", "k2", "id", "vector").join(classes, ["k1", "k2"]).where(F.col("id").eqNullSafe(F.col("low")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                filters = decoded_filters(_unit_vectors(batch["vector"], width), directions)
                codes = pa.ListArray.from_arrays(np.arange(0, filters.size + 1, filters.shape[1], dtype=np.int32), filters.ravel())
                yield pa.RecordBatch.from_arrays([batch["class"], batch["label"], codes], ["class", "label", "filters"])

    label_type = dict(classes.dtypes)["label"]
    filters = stored(one_each.select("class", "label", "vector").mapInArrow(decode, f"class bigint, label {label_type}, filters array<bigint>"), "filters")
    entries = filters.select("class", "label", F.explode("filters").alias("filter"))
    leaders = stored(entries.groupBy("label", "filter").agg(F.min("class").alias("leader"), F.max("class").alias("last")).where("leader < last").drop("last"), "leaders")
    led = stored(entries.join(leaders, ["label", "filter"]).groupBy("class").agg(F.array_sort(F.collect_set("leader")).alias("leaders")), "led")
    members = led.select("class", "leaders", F.explode("leaders").alias("leader"))
    parts = members.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / VECTORS_PER_BLOCK).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("class"), F.coalesce("parts", F.lit(1))).alias("part")
    placed = members.join(stored(parts, "parts"), "leader", "left").select("class", "leaders", "leader", "parts", part)
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("other")
    member = F.struct("class", "copies", "part", "vector", "leaders")
    blocks = (
        placed.select("class", "leaders", "leader", "part", others)
        .join(one_each.select("class", "copies", "vector"), "class")
        .groupBy("leader", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")).agg(F.collect_list(member).alias("members"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ([], [], [])
            for leader, rows in zip(batch["leader"].to_pylist(), batch["members"]):
                classes, first = np.unique(rows.values.field("class").to_numpy(), return_index=True)
                rows = rows.values.take(pa.array(first))
                close = close_pairs(_unit_vectors(rows.field("vector"), width), rows.field("leaders").to_pylist(), leader, rows.field("part").to_numpy(), cosine)
                linked = np.flatnonzero(close.any(axis=1))
                found[0].append(classes[linked])
                found[1].append((close @ rows.field("copies").to_numpy())[linked])
                found[2].append(classes[_smallest_reachable(close)][linked])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in found], ["class", "links", "reaches"])

    links = stored(blocks.mapInArrow(compare, "class bigint, links bigint, reaches bigint"), "links")
    joined = connected_components(links.select(F.col("class").alias("a"), F.col("reaches").alias("b"))).withColumnRenamed("node", "class")
    named = classes.join(joined, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    counted = links.groupBy("class").agg(F.sum("links").alias("links"))
    judged = named.join(smallest, "component").join(counted, "class", "left").select(
        "k1", "k2", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.when(F.col("k1").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return keyed.select("row", "id", "k1", "k2").join(judged, ["k1", "k2"], "left").select(
        "row", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
