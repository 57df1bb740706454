"""Periodic runs, the Merkle manifest and near-duplicate vectors against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellstat.llm import capfilters, merkle, periodic, queries
from odd_documents import documents, odd_texts


def all_runs(words):
    """Every maximal stretch of each period, if no smaller period fits it."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            length = i - start + period
            stretch = words[start : start + length]
            if i > start and length >= max(6, 4 * period) and all(stretch[q:] != stretch[:-q] for q in range(1, period)):
                runs.append((start, length, period))
            start = i + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive_words(seed):
    """Made-up word sequences that repeat short patterns a few times, with noise between them."""
    chooser, words = random.Random(seed), []
    letters = [b"a", b"b", b"c"][: chooser.randint(1, 3)]
    for _ in range(chooser.randint(1, 6)):
        pattern = chooser.choices(letters, k=chooser.randint(1, 9))
        words += (pattern * chooser.randint(1, 8))[: chooser.randint(0, 60)]
    return words


def test_runs_match_trying_every_period():
    for seed in range(3000):
        words = repetitive_words(seed)
        runs = all_runs(words)
        assert periodic.periodic_runs(words) == runs, words
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert periodic.without_repetitions(words, runs) == [w for i, w in enumerate(words) if i not in repeated]


def test_collapsed_documents_keep_one_period(spark):
    rows = odd_texts() + [(300, "x " + "a b\n" * 4 + "y"), (301, "a b " * 3 + "a"), (302, "no\t" * 6)]
    found = {r.row.doc_id: r for r in periodic.collapse_runs(documents(spark, rows)).collect()}
    assert found[300].collapsed == "x a b y" and [tuple(r) for r in found[300].runs] == [(1, 8, 2)]
    assert found[301].collapsed == "a b a b a b a" and found[302].collapsed == "no" and found[16].collapsed == "same"
    assert (found[18].n_words, found[18].runs, found[18].collapsed) == (0, [], "") == (found[20].n_words, found[20].runs, found[20].collapsed)
    assert periodic.collapse_runs(documents(spark).limit(0)).count() == 0


def test_most_repetitive_run_of_a_document(spark):
    rows = [(1, "a b " * 4 + "| " + "c " * 7 + "| " + "d " * 7), (2, "plain words"), (3, None)]
    found = {r.doc_id: r for r in queries.periodic_runs(documents(spark, rows)).collect()}
    assert tuple(found[1])[1:6] == (3, 9, 7, 1, 7000)
    assert found[1].runs_sha256 == hashlib.sha256(b"0,8,2\n9,7,1\n17,7,1\n").hexdigest()
    assert tuple(found[2])[1:6] == (0, None, None, None, None) and found[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_matches_hashing_whole_sources(spark, levels):
    sources = [None, "é", "web", "alone"]
    rows = [(i, f"Text {i}", None if i % 7 else "en", sources[0 if i % 5 == 0 else 1 if i % 5 == 1 else 2], i) for i in range(700)]
    rows += [(5, "Text 5", "en", None, None), (5, "Text 5", "en", None, None), (None, None, None, "web", None), (9000, "", "", "alone", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    later = docs.withColumn("later", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    found = merkle.manifest(later, {"text": "later"}, levels_per_block=levels).collect()  # blocks of one level need several layers
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = defaultdict(list)
    for doc_id, text, lang, source, n in rows:
        leaves[source].append((doc_id is not None, doc_id or 0, digest("".join(map(field, (doc_id, source, lang, n, text))))))
    subroots = {s: root_of([leaf for *_, leaf in sorted(members)]) for s, members in leaves.items()}
    root = root_of([subroots[s] for s in (None, "alone", "web", "é")])
    assert len(found) == len(rows) and {r.root for r in found} == {root}
    assert sorted(r.leaf for r in found) == sorted(leaf for members in leaves.values() for *_, leaf in members)
    for r in found:
        assert r.subroot == subroots[r.source]
        assert r.verified == (r.folded_root == root) == (r.doc_id is None or r.doc_id % 3 != 0 or r.doc_id == 9000)
    alone = next(r for r in found if r.doc_id == 9000)
    assert alone.leaf == alone.subroot and alone.proof == digest(subroots[None] + subroots["web"] + subroots["é"])
    assert merkle.manifest(docs.limit(0)).count() == 0


def test_a_version_shares_all_untouched_nodes():
    tree, levels = merkle.block_tree([digest(str(i)) for i in range(300)], 300)
    way = merkle.way_down(40, levels)
    version = merkle.with_node(tree, way, digest("x"))
    assert levels == 3 and version.digest != tree.digest and merkle.with_node(tree, way, digest("40")) == tree
    assert all(a is b for i, (a, b) in enumerate(zip(tree.children, version.children)) if i != way[0])


def expected_links(rows):
    """Links, component and whether a row stays, from the cosine of every pair."""
    usable = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
    units = [np.array(v) / np.linalg.norm(v) if usable(v) and label is not None else None for _, v, label in rows]
    linked = [[b for b in range(len(rows)) if a != b and units[a] is not None and units[b] is not None
               and rows[a][2] == rows[b][2] and units[a] @ units[b] >= 0.93] for a in range(len(rows))]
    low = list(range(len(rows)))
    for _ in rows:
        low = [min([low[a], *(low[b] for b in linked[a])]) for a in range(len(rows))]
    smallest = defaultdict(lambda: 1 << 40)
    for (vec_id, *_), group in zip(rows, low):
        smallest[group] = min(smallest[group], vec_id)
    return sorted((vec_id, len(links), smallest[group], vec_id == smallest[group]) for (vec_id, *_), links, group in zip(rows, linked, low))


@pytest.mark.parametrize("block", [8, 1024])
def test_close_vectors_match_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(capfilters, "VECTORS_PER_BLOCK", block)
    chooser, rows = np.random.default_rng(3), []
    for group in range(12):
        centre = chooser.normal(size=32)
        for _ in range(1 + group * 4):
            rows.append((len(rows) * 7 % 1009, (centre + chooser.normal(size=32) * 0.12).tolist(), group % 3))
    rows += [(2000, rows[50][1], rows[50][2]), (2001, rows[50][1], 9), (2002, rows[50][1], None), (2003, [x * 3 for x in rows[50][1]], rows[50][2])]
    rows += [(2004, None, 1), (2005, [0.0] * 32, 1), (2006, [None] + [1.0] * 31, 1), (2007, [float("nan")] * 32, 1), (2008, [float("inf")] * 32, 1), (2009, [], 1)]
    rows += [rows[60], rows[60]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id bigint, embedding array<double>, label int, `class` string, k1 int")
    found = capfilters.near_vectors(table).collect()
    assert sorted((r.row.vec_id, r.n_links, r.component_id, r.kept) for r in found) == expected_links(rows)
    assert capfilters.near_vectors(table.limit(0)).count() == 0


def test_pairs_at_the_limit_share_a_filter():
    chooser = np.random.default_rng(0)
    one, other = chooser.normal(size=(2, 4000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    close = 0.93 * one + (1 - 0.93**2) ** 0.5 * other
    met = (capfilters.decoded_filters(one, 256)[:, :, None] == capfilters.decoded_filters(close, 256)[:, None]).any(axis=(1, 2))
    assert met.mean() > 0.998
