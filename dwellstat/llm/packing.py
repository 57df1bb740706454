"""Packing token pieces into fixed-size sequences with a grouping genetic algorithm.

The pieces are dealt into blocks of some thousands.  In every block several islands
evolve packings of the same pieces.  A crossover injects whole well-filled sequences
of one parent into the other, removes the sequences that now hold a piece twice, and
puts the displaced pieces back by best fit, longest first.  Between epochs each island
receives its neighbour's best packing.  An island stops early when it reaches the
smallest possible number of sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellstat.llm.tokenizing import chunk_encoder

DOCUMENTS_AT_ONCE = 1000
CACHED_CHUNKS = 200_000  # byte-level tokenizers gain little from more
PIECES_PER_BLOCK = 8192
SEQUENCES_PER_BLOCK = 1 << 32  # more than any block can have: sequence numbers of two blocks never meet
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4

Bins = list[list[int]]


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024, keeps_space: bool = True,
                 text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every text as pieces of at most ``capacity`` tokens, its end id included.

    Only longer documents are cut; their first piece takes what does not fill a whole
    sequence.  A NULL text is one piece with the end id alone.  Returns ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids`` (packed little-endian 32-bit integers).
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = chunk_encoder(tokenizer_path, keeps_space, CACHED_CHUNKS), np.array([end_id], dtype="<u4").tobytes()
        for batch in (b.slice(at, DOCUMENTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCUMENTS_AT_ONCE)):
            rows = []
            for name, content in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(content.as_py()) + end
                cuts = [0, *range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)]
                rows += [(name, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"],
            )
        encoder.release()

    rows = docs.select(docs[f"`{doc_id}`"].cast("long").alias("doc_id"), docs[f"`{text}`"].alias("text"))
    return rows.mapInArrow(pieces, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def _loads(bins: Bins, lengths: list[int]) -> list[int]:
    return [sum([lengths[i] for i in members]) for members in bins]


def fill(bins: Bins, items: np.ndarray, lengths: list[int], capacity: int) -> Bins:
    """Adds ``items``, in the given order, each to the bin that it fills best."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for number, load in enumerate(_loads(bins, lengths)):
        by_room[capacity - load].append(number)
        rooms |= 1 << (capacity - load)
    for item in items.tolist():
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[number].append(item)
        else:
            room, number = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(number)
        rooms |= 1 << (room - size)
    return bins


def crossover(first: Bins, second: Bins, lengths: list[int], capacity: int, random: np.random.Generator) -> Bins:
    """Injects about half of the well-filled bins of ``second`` into ``first``."""
    filled = np.array(_loads(second, lengths))
    good = np.flatnonzero((filled >= np.median(filled)) & (random.random(len(second)) < 0.5))
    injected = [list(second[i]) for i in good]
    taken = set(chain.from_iterable(injected))
    kept = [list(members) for members in first if taken.isdisjoint(members)]
    free = np.ones(len(lengths), dtype=bool)
    free[np.fromiter(chain.from_iterable(injected + kept), dtype=int)] = False
    displaced = np.flatnonzero(free)
    return fill(injected + kept, displaced[np.argsort(-np.array(lengths)[displaced], kind="stable")], lengths, capacity)


def evolve(lengths: list[int], capacity: int, seed: int, elites: list[Bins] = ()) -> Bins:
    """The best packing found from ``elites`` and fresh best-fit packings."""
    random, sizes = np.random.default_rng(seed), np.array(lengths)
    fewest = -(-int(sizes.sum()) // capacity)
    judged = lambda bins: (len(bins), -int((np.array(_loads(bins, lengths)) ** 2).sum()), bins)
    ranked = lambda packings: sorted(packings, key=lambda p: p[:2])[:POPULATION]
    population = ranked(map(judged, elites))
    for attempt in range(POPULATION - len(population)):
        if population and population[0][0] == fewest:
            break
        noise = random.normal(0, 0.02 * capacity * (attempt + len(elites)), len(sizes))
        population = ranked([*population, judged(fill([], np.argsort(-(sizes + noise), kind="stable"), lengths, capacity))])
    for _ in range(GENERATIONS):
        if population[0][0] == fewest or len(population) < 2:
            break
        one, other = random.choice(len(population), 2, replace=False)
        population = ranked([*population, judged(crossover(population[one][2], population[other][2], lengths, capacity, random))])
    return population[0][2]


def _assignment(bins: Bins, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    number, offset = np.zeros(len(lengths), dtype=np.int32), np.zeros(len(lengths), dtype=np.int64)
    for b, members in enumerate(bins):
        place = 0
        for i in members:
            number[i], offset[i] = b, place
            place += lengths[i]
    return number, offset


def _bins(numbers: list[int]) -> Bins:
    bins: Bins = [[] for _ in range(max(numbers) + 1)]
    for item, b in enumerate(numbers):
        bins[b].append(item)
    return bins


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """The columns of ``pieces`` as a struct ``row``, with ``sequence_id`` and ``offset``.

    ``pieces`` is read several times and should be stored or checkpointed.  Lengths lie
    between 1 and ``capacity``.  Sequences have no gaps; an empty input has none.  A piece that
    fills a sequence alone needs no search and gets a negative number.
    """
    row = F.struct(*[pieces[f"`{c}`"] for c in pieces.columns]).alias("row")
    full = pieces.where(pieces[f"`{length}`"] == capacity).select(
        row, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return _evolved(pieces.where(pieces[f"`{length}`"] < capacity), row, capacity, length).unionByName(full)


def _evolved(pieces: DataFrame, row: Column, capacity: int, length: str) -> DataFrame:
    blocks = pieces.count() // PIECES_PER_BLOCK + 1
    grouped = (
        pieces.select(F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).alias("block"), row)
        .groupBy("block").agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .checkpoint()
    )
    schema = "block bigint, island int, lengths array<int>, n int, numbers array<int>, offsets array<bigint>"

    def epoch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for state in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                elites = [_bins(e) for e in state["elites"] if e]
                bins = evolve(state["lengths"], capacity, hash((state["block"], state["island"], len(elites))) & 0xFFFFFFFF, elites)
                numbers, offsets = _assignment(bins, state["lengths"])
                yield pa.RecordBatch.from_arrays([
                    pa.array([state["block"]], pa.int64()), pa.array([state["island"]], pa.int32()),
                    pa.array([state["lengths"]], pa.list_(pa.int32())), pa.array([len(bins)], pa.int32()),
                    pa.array([numbers], pa.list_(pa.int32())), pa.array([offsets], pa.list_(pa.int64())),
                ], ["block", "island", "lengths", "n", "numbers", "offsets"])

    sizes = F.transform("rows", lambda r: r[length].cast("int")).alias("lengths")
    none = F.array().cast("array<array<int>>").alias("elites")
    islands = grouped.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), sizes, none)
    # A stated number, since the planner would put these small but slow rows into a few tasks.
    tasks = min(blocks * ISLANDS, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    states = islands.repartition(tasks, "block", "island").mapInArrow(epoch, schema)
    ring = Window.partitionBy("block").orderBy("island")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for _ in range(EPOCHS - 1):
        neighbour = F.coalesce(F.lead("numbers").over(ring), F.first("numbers").over(whole))
        migrated = states.select("block", "island", "lengths", F.array("numbers", neighbour).alias("elites"))
        states = migrated.repartition(tasks, "block", "island").mapInArrow(epoch, schema)
    best = states.groupBy("block").agg(F.min_by(F.struct("numbers", "offsets"), F.struct("n", "island")).alias("best"))
    placed = F.arrays_zip(F.col("rows").alias("row"), F.col("best.numbers").alias("number"), F.col("best.offsets").alias("offset"))
    return grouped.join(best, "block").select("block", F.explode(placed).alias("p")).select(
        F.col("p.row").alias("row"),
        (F.col("block") * SEQUENCES_PER_BLOCK + F.col("p.number")).alias("sequence_id"),
        F.col("p.offset").alias("offset"),
    )
