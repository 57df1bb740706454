"""Language identification, piece encoding, token storage and packing."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dwellstat.llm import language, packing, pieces, token_store
from dwellstat.llm.tokenizing import ChunkEncoder, Memo
from dwellstat.llm.wavelet import WaveletMatrix
from odd_documents import documents, odd_texts

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up to hit unusual splits: runs of blanks, control characters, other scripts, joined words.
HARD_TEXTS = [
    "", " ", "   ", "a", " a  b   c ", "Hello, World! It's 1234.50 €", "tab\tnew\nline\r\n  x", "▁▁ x▁y", "\x00\x01\x1f", "日本語 テスト",
    "no break   wide 　x", " \n b", "é ́ Å ﬁ İstanbul ΣΑΣ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 5,
    "internationalization" * 30, "🙂🙂 👩‍👩‍👧", "<|endoftext|> <|startoftext|>x", "</s><s><unk><0x0A>", "don't we'll I'M 'tis", "x " * 50 + " ",
]


@pytest.fixture(scope="module")
def texts(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()
    return HARD_TEXTS + [t for _, t in odd_texts() if t] + [r.text for r in rows]


def test_piece_encoding_equals_the_library(texts):
    encoder = pieces.PieceEncoder(PIECES)
    for t in texts:
        assert encoder.encode(t) == encoder.model.encode(t, add_eos=True), t[:80]
    assert encoder.encode(None) == [encoder.end]


def test_piece_round_trip_column(spark):
    docs = documents(spark)
    rows = docs.select("text", pieces.encode_and_decode(docs.text, PIECES).alias("c")).collect()
    assert all(r.c.decoded == (r.text or "") for r in rows) and len(rows) == len(odd_texts())


def test_piece_ids_are_kept_once_and_released():
    encoder = pieces.PieceEncoder(PIECES)
    encoder.encode("word word house")
    memos = [m for m in vars(encoder).values() if isinstance(m, Memo)]
    assert sorted(key for m in memos for key in m) == ["▁house", "▁word"]
    encoder.release()
    assert not any(m or m.older for m in memos) and encoder.compatible.cache_info().currsize == 0


def test_neighbouring_pieces_are_judged_as_merging_would():
    encoder, random = pieces.PieceEncoder(PIECES), np.random.default_rng(0)
    usable = sorted(encoder.automaton)
    for left, right in random.choice(usable, (20_000, 2)).tolist():
        assert encoder.compatible(left, right) == (encoder.merged(left + right) == [left, right]), (left, right)


@pytest.mark.parametrize("path,keeps_space", [(WORDS, False), (BYTES, True)])
def test_chunked_encoding_equals_the_library(texts, path, keeps_space):
    encoder, library = ChunkEncoder(path, keeps_space), Tokenizer.from_file(path)
    for t in texts:
        assert np.frombuffer(encoder.encode(t), "<u4").tolist() == library.encode(t, add_special_tokens=False).ids, repr(t[:80])


def test_ids_of_a_word_are_kept_once():
    encoder = ChunkEncoder(BYTES, True)
    encoder.encode(" word word, word.")
    held = [key for memo in vars(encoder).values() if isinstance(memo, Memo) for key in memo]
    assert sorted(held) == [b"", b" word", b" word,", b" word.", b",", b"."]


def test_wavelet_matrix_answers_like_the_plain_sequence():
    symbols = np.random.default_rng(0).integers(0, 1000, 5003).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(symbols, 10).to_bytes(), 10, len(symbols))
    at = np.array([0, 63, 64, 5002, 77])
    assert (matrix.all_symbols() == symbols).all() and (matrix.access(at) == symbols[at]).all()
    for s in (symbols[5], 999, 0):
        assert matrix.count(s) == (symbols == s).sum()
        assert matrix.occurrences(int(s)).tolist() == np.flatnonzero(symbols == s).tolist()
        assert matrix.rank(np.array([s]), np.array([3000]))[0] == (symbols[:3000] == s).sum()


def test_stored_tokens_come_back_in_id_order(spark, tmp_path, monkeypatch):
    docs, library = documents(spark), Tokenizer.from_file(WORDS)
    token_store.write_tokens(docs, f"{tmp_path}/tokens", WORDS, end_id=1)
    found = sorted(token_store.read_tokens(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    order = [(r.doc_id is None, r.doc_id or 0) for r in found]
    assert order == sorted(order) and len(found) == len(odd_texts())
    start, by_id = 0, {i: t for i, t in odd_texts() if i is not None}
    for r in found:
        assert r.start == start and len(r.ids) == 4 * r.n_tokens
        start += r.n_tokens
        if r.doc_id is not None:
            want = library.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids + [1]
            assert np.frombuffer(r.ids, "<u4").tolist() == want
    token_store.write_tokens(docs.limit(0), f"{tmp_path}/none", WORDS, end_id=1)
    assert token_store.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_packing_places_every_token_once_without_gaps(spark):
    docs, library = documents(spark), Tokenizer.from_file(BYTES)
    found = packing.token_pieces(docs, BYTES, end_id=2, capacity=64).checkpoint()
    rows = packing.pack(found, capacity=64).collect()
    assert len(rows) == found.count()
    sequences, tokens = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.row.length))
        tokens.setdefault(r.row.doc_id, []).append((r.row.start, r.row.piece, r.row.length, r.row.ids))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    lengths = [r.row.length for r in rows]
    best_fit = packing.fill([], np.argsort(-np.array(lengths), kind="stable"), lengths, 64)
    assert -(-sum(lengths) // 64) <= len(sequences) <= len(best_fit)
    for doc_id, text in odd_texts():
        if doc_id not in (None, 23):
            parts = sorted(tokens[doc_id])
            assert zlib.crc32(b"".join(p[3] for p in parts)) == zlib.crc32(
                np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes())
            assert [p[1] for p in parts] == list(range(len(parts))) and all(p[2] == 64 for p in parts[1:])
    assert packing.pack(packing.token_pieces(docs.limit(0), BYTES, end_id=2).checkpoint()).count() == 0


def test_sequences_of_neighbouring_blocks_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_BLOCK", 8)
    lengths = np.random.default_rng(0).choice([60, 64, 40, 3], 200).tolist()
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "piece int, length bigint").checkpoint()
    rows, places = packing.pack(pieces, capacity=64).collect(), {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.row.length))
    assert sorted(r.row.piece for r in rows) == list(range(200))
    for members in places.values():
        assert [offset for offset, _ in sorted(members)] == np.cumsum([0, *[n for _, n in sorted(members)]])[:-1].tolist()
        assert sum(n for _, n in members) <= 64


def test_crossover_keeps_every_piece_once():
    random = np.random.default_rng(1)
    lengths = random.integers(1, 100, 500).tolist()
    a = packing.fill([], random.permutation(500), lengths, 100)
    b = packing.fill([], random.permutation(500), lengths, 100)
    child = packing.crossover(a, b, lengths, 100, random)
    assert sorted(i for members in child for i in members) == list(range(500))
    assert max(sum(lengths[i] for i in members) for members in child) <= 100


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit_languages(docs.where("doc_id % 4 != 0"), rows_per_language=100)
    found = language.identify(docs.where("doc_id % 4 = 0"), model).collect()
    right = np.mean([r.row.lang == r.lang_pred for r in found])
    assert right > 0.97 and np.mean([r.rejected for r in found]) < 0.02
    odd = {r.row.doc_id: r for r in language.identify(documents(spark), model).collect()}
    for doc_id in (18, 19, 20, 22):
        assert (odd[doc_id].lang_pred, odd[doc_id].score, odd[doc_id].rejected) == ("und", 0.0, True)
    assert odd[21].lang_pred in model.languages and 0 < odd[21].score <= 1


def test_without_labels_every_language_is_undetermined(spark):
    docs = documents(spark)
    model = language.fit_languages(docs.where("lang is null"))
    assert {r.lang_pred for r in language.identify(docs, model).collect()} == {"und"}


def test_unlabelled_documents_with_a_letter_stay_in_the_pipeline(spark):
    docs = spark.createDataFrame([(1, "один", None), (2, "12 !", None), (3, None, None)], "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()] == [1]
