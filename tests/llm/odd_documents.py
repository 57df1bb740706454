"""Small document tables with odd rows, all made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, `row` string, digest int, spans string"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    chooser = random.Random(seed)
    return [f"w{chooser.randrange(vocabulary)}" for _ in range(n)]


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, NULLs, blanks, repeated rows and one very long text."""
    passage, other = words(1, 60), words(2, 45)
    texts: list[tuple[int | None, str | None]] = [
        (5, " ".join(words(3, 80))),
        (2, " ".join(words(3, 80)) + "\n"),
        (9, "\t".join(words(3, 80))),
        (11, " ".join(words(4, 30) + passage + words(5, 30))),
        (12, " ".join(words(6, 10) + passage[5:50] + words(7, 10) + other)),
        (13, " ".join(other + words(8, 3) + other + passage)),
        (14, " ".join(passage[:20])),
        (15, " ".join(passage[:19])),
        (16, " ".join(["same"] * 70)),
        (17, " ".join(words(9, 30_000, 5_000))),
        (18, None), (19, ""), (20, " \n\t "), (21, "é ß Straße\x0bX y"), (22, "!!! 123"),
        (None, "no id here"), (None, None), (23, "twice"), (23, "twice"),
    ]
    return texts + [(100 + i, " ".join(passage)) for i in range(40)]


def documents(spark, texts=None):
    """A table with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", None, None, "r", 1, "s") for i, t in (odd_texts() if texts is None else texts)]
    return spark.createDataFrame(rows, SCHEMA)
