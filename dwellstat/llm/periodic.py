"""Periodic runs: stretches of words that repeat the same few words over and over.

A run with period q is a diagonal of lag q on which every word equals the one q words
before it.  The words are read once.  For each word its earlier occurrences name the lags
at which a diagonal can be growing; the match lengths of the active lags are counted up, and
a diagonal that ends after enough repetitions is a run at once.

Only lags that can still become a run are kept.  A run of at least four periods has matches
over three of them, so it is enough to look for new lags below 2^(k+1) at multiples of 2^k,
and a lag becomes active only when its last two periods match already.  Reading a text
of n words, however repetitive, then takes about n log n steps.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = 4
SHORTEST = 6
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"

Run = tuple[int, int, int]


def periodic_runs(words: list[bytes]) -> list[Run]:
    """All runs as (start, length, period), by start, then period.

    A run has at least PERIODS times its smallest period and SHORTEST words, and neither
    neighbour continues it.
    """
    runs: list[Run] = []
    active: dict[int, int] = {}  # lag -> words matched in a row
    latest: dict[bytes, int] = {}
    previous: list[int] = []  # the last earlier occurrence of each word, -1 if there is none

    def end(lag: int, stop: int) -> None:
        length = active.pop(lag) + lag
        if length >= max(SHORTEST, PERIODS * lag):
            runs.append((stop - length, length, lag))

    for i, word in enumerate(words):
        if active:
            for lag in list(active):
                if words[i - lag] == word:
                    active[lag] += 1
                else:
                    end(lag, i)
        occurrence = latest.get(word, -1)
        latest[word] = i
        previous.append(occurrence)
        nearest = i - 2 * (i & -i)
        while occurrence > nearest and occurrence >= 0:
            lag = i - occurrence
            oldest = i - 3 * lag + 1
            if oldest < 0:
                break
            if (
                words[i - 1] == words[i - 1 - lag] and words[oldest] == words[oldest + lag] and lag not in active
                and not any(i + 1 - q - matched <= oldest for q, matched in active.items() if q < lag)  # a multiple of q
                and words[oldest : i + 1 - lag] == words[oldest + lag : i + 1]
            ):
                while oldest > 0 and words[oldest - 1] == words[oldest - 1 + lag]:
                    oldest -= 1
                active[lag] = i + 1 - lag - oldest
            occurrence = previous[occurrence]
    for lag in list(active):
        end(lag, len(words))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repetitions(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` with only the first period of each run; a word goes if any run repeats it."""
    kept, place = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[place:start]
        place = max(place, stop)
    return kept + words[place:]


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as a struct ``row``, with ``n_words``, ``runs`` and ``collapsed``.

    Words are separated by ASCII white space.  ``runs`` holds start, length and period of
    every run, counted in words from 0; ``collapsed`` is the text without the repetitions, its
    words joined by one space.  A NULL, empty or blank text has no words and no runs, and an
    empty collapsed text.
    """

    @F.arrow_udf(f"n_words bigint, runs {RUNS}, collapsed string")
    def of(texts: pa.Array) -> pa.Array:
        counts, found, kept = [], [], []
        for value in texts:
            words = (value.as_py() or "").encode("utf-8", "surrogatepass").split()
            runs = periodic_runs(words)
            counts.append(len(words))
            found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
            kept.append(b" ".join(without_repetitions(words, runs) if runs else words).decode("utf-8", "surrogatepass"))
        run = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(found, pa.list_(run)), pa.array(kept, pa.string())], ["n_words", "runs", "collapsed"]
        )

    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    return docs.select(row, of(docs[f"`{text}`"]).alias("found")).select("row", "found.*")
