"""Cleans a table of documents and packs what is left into training sequences.

Each stage reads what the one before it stored, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.llm import content_sort, language, repeats, simhash
from dwellstat.llm.queries import pack_documents
from dwellstat.sources.storage import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language the model rejects: without letters, or too uncertain.

    Without any labelled document there is nothing to learn from, and all that have a letter stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.identify(docs, model)
    return judged.where("not rejected").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return content_sort.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group with nearly equal fingerprints."""
    return simhash.keep_one_of_each(docs, words_per_shingle=3, radius=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages of 20 words or more that an earlier document has; emptied documents go."""
    return repeats.drop_repeats(docs, window=20).withColumn("n_chars", F.char_length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``folder``, each stored before the next one starts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
