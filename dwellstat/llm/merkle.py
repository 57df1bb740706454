"""A Merkle manifest of a dataset: one digest that seals every row, and a proof per row.

Every row is a leaf.  The leaves of each source form a tree in id order, in which up to 16
neighbours have a common parent; the sources' roots form one more tree on top.

Trees are persistent: a node is never altered.  A row that was tampered with creates a new
version of the tree that copies only the node's ancestors and shares everything else.

The trees are built in aligned blocks of up to 4,096 nodes, many at a time, layer on layer,
so no task ever sees a whole source.  The way from the top of a block to the root is handed
down to it, and its versions are continued there: however many rows of a source were
tampered with, their upper versions are computed where the rows are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellstat.operators.ranking import number_rows

FANOUT = 16
LEVELS_PER_BLOCK = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Node(NamedTuple):
    digest: str
    children: tuple[Node, ...] = ()


def digest_of(parts: Sequence[str]) -> str:
    return hashlib.sha256("".join(parts).encode("ascii")).hexdigest()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(digest_of([c.digest for c in children]), children)


def block_tree(digests: Sequence[str], size: int, most_levels: int = LEVELS_PER_BLOCK) -> tuple[Node, int]:
    """The tree over one block of a layer of ``size`` nodes, and how many levels it has."""
    nodes, levels = [Node(d) for d in digests], 0
    while size > 1 and levels < most_levels:
        nodes = [parent(tuple(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
        size, levels = -(-size // FANOUT), levels + 1
    return nodes[0], levels


def way_down(place: int, levels: int) -> list[int]:
    """Which child to take at each level to get from the top of a block to a place in it."""
    return [place // FANOUT**level % FANOUT for level in reversed(range(levels))]


def with_node(tree: Node, way: list[int], digest: str) -> Node:
    """A version of ``tree`` with another node at the end of ``way``; only its ancestors are copied."""
    if not way:
        return Node(digest)
    i, children = way[0], tree.children
    return parent((*children[:i], with_node(children[i], way[1:], digest), *children[i + 1 :]))


def siblings(tree: Node, way: list[int]) -> list[str]:
    """The digests left and right of the way, joined, from the lowest level up."""
    found: list[str] = []
    for i in way:
        left, right = tree.children[:i], tree.children[i + 1 :]
        found = ["".join(c.digest for c in left), "".join(c.digest for c in right), *found]
        tree = tree.children[i]
    return found


def continued(digest: str, above: list[str]) -> str:
    """The root that follows from a block's top and the siblings above it."""
    for left, right in zip(above[::2], above[1::2]):
        digest = digest_of([left, digest, right])
    return digest


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over values, each as its length in bytes, a colon and the value, or '-' for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _blocks(nodes: DataFrame, levels: int, *extra: str) -> DataFrame:
    """``tree``, ``block``, ``size`` and the block's ``nodes`` in order."""
    members = F.sort_array(F.collect_list(F.struct("position", "digest", *extra))).alias("nodes")
    return nodes.groupBy("tree", F.floor(F.col("position") / FANOUT**levels).alias("block"), "size").agg(members)


def _tops(most_levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes = batch["size"].to_pylist(), batch["nodes"]
        tops = [block_tree(nodes[i].values.field("digest").to_pylist(), size, most_levels)[0].digest for i, size in enumerate(sizes)]
        upper = [-(-size // FANOUT**most_levels) for size in sizes]
        yield pa.RecordBatch.from_arrays(
            [batch["tree"], batch["block"], pa.array(upper, pa.int64()), pa.array(tops, pa.string())], ["tree", "position", "size", "digest"]
        )


def _hand_down(most_levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            nodes, above = batch["nodes"][i].values, batch["above"][i].as_py() or []
            tree, levels = block_tree(nodes.field("digest").to_pylist(), batch["size"][i].as_py(), most_levels)
            places = nodes.field("position").to_pylist()
            ways = [siblings(tree, way_down(p, levels)) + above for p in places]
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch["tree"][i].as_py()] * len(places), pa.string()), pa.array(places, pa.int64()), pa.array(ways, pa.list_(pa.string()))],
                ["tree", "position", "above"],
            )


def _top_nodes(blocks: DataFrame, levels: int) -> DataFrame:
    return blocks.mapInArrow(partial(_tops, levels), "tree string, position bigint, size bigint, digest string").checkpoint()


def _layers(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every layer, bottom first, and one top node per tree."""
    layers, size = [], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        layers.append(_blocks(nodes, levels).checkpoint())
        nodes = _top_nodes(layers[-1], levels)
        if size <= FANOUT**levels:
            return layers, nodes
        size = -(-size // FANOUT**levels)


def _under(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``blocks`` with the siblings above their top nodes."""
    known = above.select(F.col("tree").alias("_tree"), F.col("position").alias("_block"), "above")
    return blocks.join(known, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")), "left").drop("_tree", "_block")


def _handed_down(layers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    for blocks in reversed(layers):
        above = _under(blocks, above).mapInArrow(partial(_hand_down, levels), "tree string, position bigint, above array<string>")
    return above


def manifest(docs: DataFrame, found: dict[str, str] | None = None, fields: Sequence[str] = FIELDS,
             source: str = "source", doc_id: str = "doc_id", levels_per_block: int = LEVELS_PER_BLOCK) -> DataFrame:
    """Seals ``docs`` and checks every row, as it was found later, against the root.

    ``found`` names, for fields that may have changed, the columns with their later values.
    Returns ``doc_id``, ``source``, ``leaf``, ``subroot`` (of the source), ``root``, ``proof``
    (digest of the row's siblings up to the root, level by level, left to right),
    ``folded_root`` (what the later row and those siblings lead to) and ``verified``.

    NULL is a value of its own in every field and a source of its own.  Repeated rows are leaves
    beside each other.  An empty table has no rows and no root.
    """
    found = found or {}
    column = lambda name: docs[f"`{name}`"]
    leaves = docs.select(
        column(source).cast("string").alias("tree"), column(doc_id).alias("doc_id"),
        leaf_digest(*[column(f) for f in fields]).alias("digest"),
        leaf_digest(*[column(found.get(f, f)) for f in fields]).alias("later"),
        F.monotonically_increasing_id().alias("row"),
    )
    placed = number_rows(leaves, ["tree"], ["doc_id", "digest", "later", "row"])
    blocks = _blocks(placed, levels_per_block, "doc_id", "later").checkpoint()
    layers, subroots = _layers(_top_nodes(blocks, levels_per_block), levels_per_block)

    sources = number_rows(subroots.select(F.col("tree").alias("source"), "digest", F.lit("").alias("tree")), ["tree"], ["source"]).checkpoint()
    upper, roots = _layers(sources, levels_per_block)
    root = next((r.digest for r in roots.collect()), None)  # at most one row
    nothing = roots.select("tree", "position", F.array().cast("array<string>").alias("above"))
    over_sources = sources.join(_handed_down(upper, nothing, levels_per_block).drop("tree"), "position")
    tree_tops = over_sources.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), "above")
    known = sources.select(F.col("source").alias("_source"), F.col("digest").alias("subroot"))

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                nodes, above = batch["nodes"][i].values, batch["above"][i].as_py() or []
                leaves = nodes.field("digest")
                tree, levels = block_tree(leaves.to_pylist(), batch["size"][i].as_py(), levels_per_block)
                proof, folded = [], []
                for place, later in zip(nodes.field("position").to_pylist(), nodes.field("later").to_pylist()):
                    way = way_down(place, levels)
                    proof.append(digest_of(siblings(tree, way) + above))
                    folded.append(continued(with_node(tree, way, later).digest, above))
                yield pa.RecordBatch.from_arrays(
                    [nodes.field("doc_id"), pa.array([batch["tree"][i].as_py()] * len(leaves), pa.string()), leaves, pa.array(proof), pa.array(folded)],
                    ["doc_id", "source", "leaf", "proof", "folded_root"],
                )

    schema = f"doc_id {dict(leaves.dtypes)['doc_id']}, source string, leaf string, proof string, folded_root string"
    proven = _under(blocks, _handed_down(layers, tree_tops, levels_per_block)).mapInArrow(proofs, schema)
    return proven.join(known, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "leaf", "subroot", F.lit(root).alias("root"), "proof", "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
