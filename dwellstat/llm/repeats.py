"""Removing passages that already occurred in an earlier document.

A window is a run of consecutive words (20 by default).  Every word covered by a window
that also starts earlier, in a document with a smaller id or before in the same one, is
removed.

Equal windows have to meet without comparing all documents.  Each window is anchored at
the smallest-hashed run of a few words inside it; neighbouring windows with the same anchor
form a segment.  Equal windows have equal anchors, so:

1. segments whose anchor occurs once in the corpus are done;
2. segments equal to an earlier one as a whole are repeats throughout;
3. what remains, one segment of each distinct content, is indexed: shards of anchors each
   build an FM-index and search all their windows in it;
4. an anchor with very many distinct segments, as from a line that countless documents
   quote in different surroundings, would overload its shard.  Its windows are grouped one
   by one instead.

Steps 2 and 4 are pre-aggregated group-bys, so thousands of copies cost one indexed segment
and a frequent line is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.fm_index import FMIndex
from dwellstat.llm.memory import give_back_memory

WINDOW = 20
ANCHOR_WORDS = 6
SEGMENTS_PER_SHARD = 200_000
SEGMENTS_PER_ANCHOR = 10_000
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def words_of(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8").split()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


class _Powers:
    """Powers of the hash factor and of its inverse modulo 2^64, grown as texts get longer."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = 2 * n + 1
            for name, factor in (("up", _FACTOR), ("down", _INVERSE)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_powers = _Powers()


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in every window of ``width`` values, the first of equal ones."""
    low, at, span = values, np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        later = low[step:] < low[:-step]
        low, at, span = np.where(later, low[step:], low[:-step]), np.where(later, at[step:], at[:-step]), span + step
    return at


def segments(words: list[bytes], window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window and number of windows of each segment of a text."""
    n = len(words)
    if n < window:
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    up, down = _powers.upto(n)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashed * up[:n], out=sums[1:])
    grams = _mixed((sums[anchor_words:] - sums[:-anchor_words]) * down[: n - anchor_words + 1])
    anchors = leftmost_minima(grams, window - anchor_words + 1)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    counts = np.diff(starts, append=len(anchors))
    content = _mixed((sums[starts + counts + window - 1] - sums[starts]) * down[starts])
    return grams[anchors[starts]], content, starts, counts


def _anchored(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                found.append(segments(words_of(text.as_py()), window))
            anchor, content, start, count = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                *(pa.array(np.repeat(batch[c].to_numpy(zero_copy_only=False), [len(f[0]) for f in found]), pa.int64()) for c in ("doc_id", "version")),
                pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
            ], ["anchor", "content", "doc_id", "version", "start", "n"])
        give_back_memory()

    return rows


def _cut(window: int, text_field: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            texts = batch["row"].field(text_field)
            for *name, text, wanted in zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(), texts, batch["wanted"].to_pylist()):
                words = words_of(text.as_py())
                out += [(s["anchor"], *name, s["start"], b" ".join(words[s["start"] : s["start"] + s["n"] + window - 1]).decode()) for s in wanted]
            columns = zip(*out) if out else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string()))],
                ["anchor", "doc_id", "version", "start", "passage"],
            )
        give_back_memory()

    return rows


def _searched(window: int):
    def spans(shard: pa.Table) -> pa.Table:
        found = search(shard)
        give_back_memory()
        return found

    def search(shard: pa.Table) -> pa.Table:
        """Indexes all passages of a shard in corpus order and finds their repeated windows.

        A document that is stored in several rows sends its passages several times; one of each is indexed.
        """
        shard = shard.sort_by([("doc_id", "ascending"), ("version", "ascending"), ("start", "ascending")])
        places = np.column_stack([shard[c].to_numpy() for c in ("doc_id", "version", "start")])
        shard = shard.filter(pa.array(np.append(True, (places[1:] != places[:-1]).any(axis=1))))
        numbers: dict[bytes, int] = {}
        passages = [[numbers.setdefault(w, len(numbers) + 1) for w in p.as_py().encode().split()] + [0] for p in shard["passage"]]
        lengths = np.array([len(p) for p in passages])
        symbols = np.fromiter((w for p in passages for w in p), dtype=np.int64, count=lengths.sum())
        begins = np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(passages)), lengths - window)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(lengths - window) - (lengths - window), lengths - window)
        found = FMIndex(symbols, window).with_earlier_copy(begins[owner] + offset, window)
        passage = np.searchsorted(begins, found, side="right") - 1
        start = shard["start"].to_numpy()[passage] + found - begins[passage]
        return pa.table({**{c: pa.array(shard[c].to_numpy()[passage], pa.int64()) for c in ("doc_id", "version")}, "start": pa.array(start, pa.int32()),
                         "stop": pa.array(start + window, pa.int32())})

    return spans


def _grouped_windows(passages: DataFrame, window: int) -> DataFrame:
    """Repeated windows among ``passages``, each window compared by its words' hash under its anchor."""
    words = F.split("passage", " ")
    digests = F.transform(F.sequence(F.lit(0), F.size(words) - window), lambda i: F.xxhash64(F.slice(words, i + 1, window)))
    every = passages.select("anchor", "doc_id", "version", "start", F.posexplode(digests).alias("at", "digest")).select(
        "anchor", "digest", F.struct("doc_id", "version", (F.col("start") + F.col("at")).alias("start")).alias("place")
    )
    firsts = every.groupBy("anchor", "digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    return every.join(firsts, ["anchor", "digest"]).where("place > first").select(
        "place.doc_id", "place.version", "place.start", (F.col("place.start") + window).alias("stop")
    )


def _whole_row(docs: DataFrame) -> Column:
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")


def named_rows(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``version`` and the whole ``row`` of every row of ``docs`` that has an id.

    Rows with equal ids and texts are one document; ``version``, a hash of the text, tells different
    texts under one id apart.
    """
    return docs.where(docs[f"`{doc_id}`"].isNotNull()).select(
        docs[f"`{doc_id}`"].cast("long").alias("doc_id"), F.xxhash64(docs[f"`{text}`"]).alias("version"), _whole_row(docs)
    )


def repeated_spans(
    named: DataFrame, window: int = WINDOW, text: str = "text", segments_per_anchor: int = SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """``doc_id``, ``version``, ``start`` and ``stop``: word ranges of ``named_rows`` that occurred earlier.

    Ranges may overlap.  Anchors with more distinct segments than ``segments_per_anchor`` are
    searched by grouping their windows, the others in FM-indexes; the ranges are the same.
    """
    every = named.select("doc_id", "version", F.col("row")[text].alias("text")).mapInArrow(
        _anchored(window), "anchor bigint, content bigint, doc_id bigint, version bigint, start int, n int"
    )
    common = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor")
    common = common.checkpoint()  # a join with a stored table can split a frequent anchor over tasks
    shared = every.join(common, "anchor", "left_semi").checkpoint()
    shards = shared.count() // SEGMENTS_PER_SHARD + 1
    place = F.struct("doc_id", "version", "start")
    distinct = shared.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max("n").alias("n"), F.count(F.lit(1)).alias("times"))
    distinct = distinct.checkpoint()
    copied = distinct.where("times > 1").select("anchor", "content", "first")
    whole = shared.join(copied, ["anchor", "content"]).where(place > F.col("first")).select(
        "doc_id", "version", "start", (F.col("start") + F.col("n") + window - 1).alias("stop")
    )
    contents = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1").checkpoint()

    def passages(anchors: DataFrame) -> DataFrame:
        wanted = distinct.join(anchors.select("anchor"), "anchor", "left_semi").groupBy(
            F.col("first.doc_id").alias("wanted_doc"), F.col("first.version").alias("wanted_version")
        ).agg(
            F.collect_list(F.struct("anchor", F.col("first.start").alias("start"), "n")).alias("wanted")
        )
        matched = named.join(wanted, (named["doc_id"] == wanted["wanted_doc"]) & (named["version"] == wanted["wanted_version"]))
        return matched.mapInArrow(_cut(window, text), "anchor bigint, doc_id bigint, version bigint, start int, passage string")

    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    indexed = passages(contents.where(F.col("contents") <= segments_per_anchor)).groupBy(shard).applyInArrow(
        _searched(window), "doc_id bigint, version bigint, start int, stop int"
    )
    frequent = _grouped_windows(passages(contents.where(F.col("contents") > segments_per_anchor)), window)
    return whole.unionByName(indexed).unionByName(frequent)


def _kept(rows: pa.Array, text_field: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    """The words of each row's text outside all ranges, joined by single blanks."""
    found, totals, removed = [], [], []
    for text, start, stop in zip(rows.field(text_field[0].as_py()) if len(rows) else [], starts, stops):
        words = words_of(text.as_py())
        totals.append(len(words))
        if start.is_valid:
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(edges, np.minimum(start.values.to_numpy(), len(words)), 1)
            np.add.at(edges, np.minimum(stop.values.to_numpy(), len(words)), -1)
            words = [w for w, depth in zip(words, np.cumsum(edges).tolist()) if not depth]
        removed.append(totals[-1] - len(words))
        found.append(b" ".join(words).decode())
    columns = [pa.array(found, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
    found.clear()
    give_back_memory()
    return pa.StructArray.from_arrays(columns, ["kept_text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, window: int = WINDOW, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with ``kept_text``, ``n_words`` and ``n_removed``.

    The kept words are joined by single blanks; a NULL text has none.  Rows without an id are
    kept whole.  Rows with equal ids and texts are one document and lose the same word ranges.
    """
    # The search for passages and this join shuffle the same whole rows by the same key, so Spark writes them once.
    named = named_rows(docs, text, doc_id)
    spans = repeated_spans(named, window, text).groupBy(F.col("doc_id").alias("span_doc"), F.col("version").alias("span_version")).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    same = (named["doc_id"] == spans["span_doc"]) & (named["version"] == spans["span_version"])
    matched = named.join(spans, same, "left").select("row", "spans")
    nameless = docs.where(docs[f"`{doc_id}`"].isNull()).select(_whole_row(docs), F.lit(None).cast("array<struct<start:int,stop:int>>").alias("spans"))
    joined = matched.unionByName(nameless)
    # Spark would push a later filter on the counts below this step, and cut every text twice in two workers, if it
    # were free to repeat it.
    outside = F.arrow_udf(_kept, "kept_text string, n_words bigint, n_removed bigint").asNondeterministic()
    # Taking the whole row keeps Spark from dropping unused fields here, which would cost a second shuffle.
    kept = outside("row", F.lit(text), F.col("spans.start"), F.col("spans.stop"))
    return joined.select("row", kept.alias("kept")).select("row", "kept.*")


def drop_repeats(docs: DataFrame, window: int = WINDOW, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages cut from the text, other columns unchanged.

    A text without repeats keeps its white space.  A document that is nothing but repeats goes.
    """
    marked = remove_repeats(docs, window, text, doc_id).where("n_removed = 0 or n_removed < n_words")
    shorter = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row")[text])
    return marked.select(*[shorter.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
