"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (two to four bytes
within a word, word ends included), followed by a linear softmax.  Both layers are
trained by stochastic gradient descent on a bounded sample of labelled rows on the
Spark driver; prediction runs over whole texts inside the tasks.

Since the softmax layer is linear, the two layers multiply into one small table of
class scores per subword, which is what the tasks receive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
ORDERS = (2, 3, 4)
BUCKETS = 1 << 15
BYTES_PER_BLOCK = 1 << 20
SAMPLE_PARTS = 16
_LETTER_BYTES = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: class scores per subword bucket; a text is rejected below ``threshold``."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0


def has_letter(text: str | None) -> bool:
    return next(filter(str.isalpha, text or ""), None) is not None


def subword_buckets(letters: np.ndarray) -> np.ndarray:
    """Hash buckets of all subwords of a byte sequence in which blanks separate words."""
    found = []
    wide = letters.astype(np.uint32)
    inner = letters != 0x20
    for n in ORDERS:
        size = len(letters) - n + 1
        if size <= 0:
            break
        hashed = np.full(size, n, dtype=np.uint32)
        within = np.ones(size, dtype=bool)
        for i in range(n):
            hashed = hashed * np.uint32(16777619) ^ wide[i : i + size]
            if 0 < i < n - 1:
                within &= inner[i : i + size]
        within &= inner[:size] | inner[n - 1 : n - 1 + size]
        hashed ^= hashed >> np.uint32(15)
        found.append((hashed * np.uint32(2654435761) >> np.uint32(17))[within])
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint32)


def _blocks(text: str):
    """The subword buckets of a whole text, a bounded block at a time."""
    data = f" {text.lower()} ".encode("utf-8", "replace").translate(_LETTER_BYTES)
    for start in range(0, len(data), BYTES_PER_BLOCK):
        yield subword_buckets(np.frombuffer(data, np.uint8, min(BYTES_PER_BLOCK + ORDERS[-1], len(data) - start), start))


def class_scores(model: LanguageModel, text: str) -> np.ndarray:
    total, seen = np.zeros(len(model.languages)), 0
    for buckets in _blocks(text):
        total += model.scores[buckets].sum(axis=0, dtype=np.float64)
        seen += len(buckets)
    return total / max(1, seen) + model.bias


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], width: int = 8, epochs: int = 4, rate: float = 20.0,
          span: int = 600, tolerated_loss: float = 0.001, seed: int = 0) -> LanguageModel:
    """Fits the model on labelled texts, each cut into spans of ``span`` characters.

    A fifth of the texts takes no part in the fit.  On its spans the temperature that
    makes the probabilities honest is chosen, then the rejection threshold under which
    at most ``tolerated_loss`` of the rightly classified spans fall.
    """
    random = np.random.default_rng(seed)
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    spans = [
        (np.concatenate(list(_blocks(text[i : i + span]))), languages.index(label), n % 5 == 4)
        for n, (text, label) in enumerate(zip(texts, labels))
        for i in range(0, len(text), span)
        if has_letter(text[i : i + span])
    ]
    fit = [(x, y) for x, y, held in spans if not held]
    held = [(x, y) for x, y, is_held in spans if is_held] or fit
    embeddings = random.normal(0, 0.1, (BUCKETS, width))
    weights, bias = random.normal(0, 0.1, (width, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(fit)):
            buckets, label = fit[i]
            mean = embeddings[buckets].mean(axis=0)
            error = _softmax(mean @ weights + bias)
            error[label] -= 1
            back = weights @ error
            weights -= 0.01 * step * np.outer(mean, error)
            bias -= 0.0001 * step * error
            unique, times = np.unique(buckets, return_counts=True)
            embeddings[unique] -= step * np.outer(times / len(buckets), back)
    scores = (embeddings @ weights).astype(np.float32)
    logits = np.array([scores[x].mean(axis=0) + bias for x, _ in held]).reshape(-1, len(languages))
    truth = np.array([y for _, y in held], dtype=int)
    if not len(truth):
        return LanguageModel(languages, scores, bias)
    loss = {t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.25, 16, 25)}
    temperature = float(min(loss, key=loss.get))
    sure = _softmax(logits / temperature)
    right = sure.max(axis=1)[sure.argmax(axis=1) == truth]
    threshold = min(0.5, float(np.quantile(right, tolerated_loss))) if len(right) else 0.0
    return LanguageModel(languages, scores, bias, temperature, threshold)


def fit_languages(labelled: DataFrame, rows_per_language: int = 400, text: str = "text", lang: str = "lang",
                  doc_id: str = "doc_id") -> LanguageModel:
    """Trains on at most ``rows_per_language`` rows of each language, chosen by a hash of the id.

    Rows without a text or a language are left out.  The ids are chosen first, from narrow rows,
    so only the sample's texts travel.
    """
    rows = labelled.select(
        labelled[f"`{doc_id}`"].alias("doc_id"), labelled[f"`{text}`"].alias("text"), labelled[f"`{lang}`"].alias("lang")
    ).where("text is not null and lang is not null")
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    parts = Window.partitionBy("lang", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(SAMPLE_PARTS))).orderBy(*order)
    chosen = rows.select("lang", "doc_id")
    for ranking in (parts, Window.partitionBy("lang").orderBy(*order)):  # the second ranks only what the parts put forward
        chosen = chosen.withColumn("n", F.row_number().over(ranking)).where(F.col("n") <= rows_per_language).drop("n")
    sample = rows.join(F.broadcast(chosen), ["lang", "doc_id"], "left_semi").orderBy("doc_id").collect()
    return train([r.text for r in sample], [r.lang for r in sample])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` as a struct ``row``, with ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the calibrated probability of the language.  A NULL text or one without a
    letter is undetermined, with score 0, and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        model, found = shared.value, []
        for t in (value.as_py() for value in texts):  # one text at a time, not the whole batch, becomes a Python string
            if not model.languages or not has_letter(t):
                found.append((UNDETERMINED, 0.0))
                continue
            sure = _softmax(class_scores(model, t) / model.temperature)
            best = int(sure.argmax())
            found.append((model.languages[best], float(sure[best])))
        return pa.array([dict(zip(("lang_pred", "score"), f)) for f in found], pa.struct({"lang_pred": pa.string(), "score": pa.float64()}))

    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    return docs.select(row, predict(docs[f"`{text}`"]).alias("found")).select(
        "row",
        "found.lang_pred",
        "found.score",
        ((F.col("found.lang_pred") == UNDETERMINED) | (F.col("found.score") < model.threshold)).alias("rejected"),
    )
