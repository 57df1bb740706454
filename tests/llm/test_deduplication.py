"""Exact, near and passage deduplication against brute force over odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from dwellstat.llm import content_sort, repeats, simhash
from dwellstat.llm.components import connected_components
from dwellstat.llm.fm_index import FMIndex
from odd_documents import documents, odd_texts, words


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_copies_match_grouping_in_memory(spark):
    groups = defaultdict(list)
    for doc_id, text in odd_texts():
        groups[bare(text)].append((-len(text or ""), doc_id is None, doc_id))
    found = content_sort.mark_copies(documents(spark)).collect()
    assert len(found) == len(odd_texts())
    kept = defaultdict(int)
    for r in found:
        key = bare(r.row.text)
        best = min(groups[key], key=lambda g: (g[0], g[1], g[2] or 0))
        assert (r.keep_id, r.group_size) == (best[2], len(groups[key]))
        assert r.text_sha256 == hashlib.sha256(key.encode()).hexdigest()
        kept[key] += r.kept
    assert set(kept.values()) == {1}


def test_dropping_copies_keeps_columns_and_handles_no_rows(spark):
    docs = documents(spark)
    assert content_sort.drop_copies(docs).columns == docs.columns
    assert content_sort.mark_copies(docs.limit(0)).count() == 0


def distance(a, b):
    return (int(a) ^ int(b)).bit_count()


def classes(prints, radius):
    """Smallest member of each connected class, by comparing all pairs."""
    label = {p: p for p in prints}

    def root(p):
        while label[p] != p:
            p = label[p]
        return p

    for a in prints:
        for b in prints:
            if a < b and distance(a, b) <= radius:
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {p: root(p) for p in prints}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "A bÉ c\x0bd  e"
    shingles = ["a bÉ c", "bÉ c d", "c d e"]
    hashed = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashed) * 2 > 3)
    assert simhash.fingerprint_of(text) == expected
    assert simhash.fingerprint_of("One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint_of(None) == simhash.fingerprint_of(" \n") == 0


@pytest.mark.parametrize("radius", [1, 2])
def test_every_close_pair_of_fingerprints_is_connected(spark, radius):
    random = np.random.default_rng(radius)
    centres = [int(x) for x in random.integers(0, 2**63, 12)] + [0, 2**64 - 1]
    prints = set(centres)
    for c in centres:
        for _ in range(25):
            flips = random.choice(64, random.integers(1, 5), replace=False)
            prints.add(c ^ sum(1 << int(b) for b in flips))
    signed = lambda v: v - 2**64 if v >> 63 else v
    frame = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint bigint")
    found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(frame, radius)).collect()}
    expected = classes(prints, radius)
    together = defaultdict(set)
    for p, root in expected.items():
        together[root].add(signed(p))
    for members in together.values():
        assert {found.get(m, m) for m in members} == {min(members)}


def test_near_duplicate_groups_of_odd_rows(spark):
    found = simhash.near_duplicates(documents(spark)).collect()
    prints = {(t or None): simhash.fingerprint_of(t) for _, t in odd_texts()}
    label = classes(set(prints.values()), 2)
    smallest = {}
    for doc_id, text in odd_texts():
        if doc_id is not None:
            root = label[prints[text or None]]
            smallest[root] = min(smallest.get(root, doc_id), doc_id)
    assert len(found) == len(odd_texts())
    for r in found:
        assert r.component_id == smallest.get(label[r.fingerprint % 2**64])
    docs = documents(spark)
    left = simhash.keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {None} | {r.doc_id for r in found if r.doc_id == r.component_id and r.doc_id is not None}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def without_repeats(texts, window):
    """Words left over when every window is looked up among all windows that start earlier."""
    seen, left = {}, {}
    for doc_id, text in sorted((d, t) for d, t in set(texts) if d is not None and t):
        split = re.findall(r"[^\x20\x09-\x0D]+", text)
        drop = set()
        for i in range(len(split) - window + 1):
            key = tuple(split[i : i + window])
            if seen.setdefault(key, (doc_id, i)) != (doc_id, i):
                drop.update(range(i, i + window))
        left[doc_id] = (len(split), len(drop), " ".join(w for i, w in enumerate(split) if i not in drop))
    return left


@pytest.mark.parametrize("window", [20, 8])
def test_repeated_passages_match_looking_up_every_window(spark, window):
    texts = odd_texts() + [(200 + i, " ".join(words(i % 7, 40, 3) + words(50 + i, 15))) for i in range(60)]
    expected = without_repeats(texts, window)
    found = repeats.remove_repeats(documents(spark, texts), window).collect()
    assert len(found) == len(texts)
    for r in found:
        blank = (0, 0, "") if not bare(r.row.text) else (len(r.row.text.split(" ")), 0, r.row.text)
        want = expected.get(r.row.doc_id, blank)
        assert (r.n_words, r.n_removed, r.kept_text) == want or not bare(r.row.text) and r.n_words == 0, r.row.doc_id


def test_frequent_anchors_give_the_same_ranges(spark):
    line = words(1, 30)
    texts = [(i, " ".join([f"{i}a{j}" for j in range(25)] + line + [f"{i}b{j}" for j in range(25)])) for i in range(50)]
    docs = documents(spark, texts).select("doc_id", "text")

    def removed(segments_per_anchor):
        spans = repeats.repeated_spans(repeats.named_rows(docs), 20, segments_per_anchor=segments_per_anchor).collect()
        return {(r.doc_id, i) for r in spans for i in range(r.start, r.stop)}

    assert removed(1) == removed(1_000) == {(i, at) for i in range(1, 50) for at in range(25, 55)}


def test_a_repeated_row_keeps_what_another_document_quotes(spark):
    own, quote = [f"own{i}" for i in range(60)], [f"new{i}" for i in range(30)]
    rows = [(1, " ".join(own)), (1, " ".join(own)), (2, " ".join(quote + own[15:45] + quote[::-1]))]
    docs = documents(spark, rows).select("doc_id", "text")
    found = sorted((r.row.doc_id, r.kept_text) for r in repeats.remove_repeats(docs).collect())
    assert found == [(1, rows[0][1]), (1, rows[0][1]), (2, " ".join(quote + quote[::-1]))]


def test_texts_under_one_id_lose_their_own_ranges(spark):
    line, long = words(1, 30), [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(line)), (2, " ".join(long + line)), (2, " ".join(f"s{i}" for i in range(25))), (2, "short")]
    found = {r.row.text: r.kept_text for r in repeats.remove_repeats(documents(spark, rows).select("doc_id", "text")).collect()}
    assert found == {text: text for _, text in rows} | {rows[1][1]: " ".join(long)}


def test_cutting_repeats_keeps_columns_and_untouched_texts(spark):
    docs = documents(spark)
    left = repeats.drop_repeats(docs)
    assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[2] == dict(odd_texts())[2] and 5 not in texts and texts[20] == " \n\t " and 105 not in texts
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def test_index_finds_exactly_the_windows_with_an_earlier_copy():
    symbols = np.append(np.random.default_rng(0).integers(1, 4, 600), 0)
    starts = np.arange(len(symbols) - 6)
    found = set(FMIndex(symbols, 5).with_earlier_copy(starts, 5).tolist())
    seen, expected = set(), set()
    for i in starts.tolist():
        key = tuple(symbols[i : i + 5])
        expected |= {i} if key in seen else set()
        seen.add(key)
    assert found == expected


def test_filtering_on_removed_words_does_not_cut_texts_twice(spark):
    plan = repeats.drop_repeats(documents(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [_kept") == 1
