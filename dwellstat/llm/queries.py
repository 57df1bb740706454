"""The corpus operators applied to whole tables of a folder.

Every function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``embeddings.parquet``.  Digests (SHA-256, CRC-32) stand for texts
and token ids, so results stay small and can be compared between runs.  Tokenizer files
are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.llm import (
    boilerplate, capfilters, content_sort, host_trust, language, merkle, packing, periodic, pieces, repeats, simhash, token_store, topk,
)
from dwellstat.sources.storage import new_run_dir

URL_RULES = [
    host_trust.UrlRule("com", "/", "allow"),
    host_trust.UrlRule("example.com", "/en/", "block"),
    host_trust.UrlRule("www.example.com", "/en/", "allow"),
    host_trust.UrlRule("net", "/es/", "block"),
    host_trust.UrlRule("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text apart from white space, and which row stays."""
    marked = content_sort.mark_copies(_table(spark, folder, "documents").select("doc_id", "text"))
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by the site rules or by the trust its host receives."""
    return host_trust.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words_per_shingle=3, radius=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of what is left."""
    return repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), window=20).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "row.doc_id", F.coalesce(F.crc32(F.col("row.doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"),
        "lang_pred", "score", "rejected",
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests."""
    docs = _table(spark, folder, "documents")
    coded = docs.select("doc_id", pieces.encode_and_decode(F.col("text"), _tokenizer("piece_bpe_32k.model")).alias("coded"))
    decimal = F.array_join(F.col("coded.ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids in id order and reads them back from the store."""
    path = new_run_dir(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return boilerplate.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens in sequences of 1,024, with each piece's place."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as token pieces placed in sequences of 1,024; the ids as a checksum."""
    found = packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)
    stored = found.withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint()
    return packing.pack(stored, capacity=1024).select("row.*", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, exactly."""
    table = _table(spark, folder, "embeddings").where(topk.usable(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = table.select(F.col("vec_id").alias("id"), scaled.alias("vector")).where("id is not null")
    found = topk.top_k(vectors.where("id % 50 = 0"), vectors, k=5)
    return found.withColumnRenamed("id", "vec_id")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, its most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length per period; ties go to the earlier start, then the shorter period.
    """
    found = periodic.collapse_runs(docs)
    # Fractions are compared by cross-multiplication, so equal exponents tie exactly.
    more = lambda a, b: a.length * b.period > b.length * a.period
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    judged = found.withColumn("best", best)
    return judged.select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def checked_manifest(docs: DataFrame, found: dict[str, str]) -> DataFrame:
    """The seal of every document, and whether the values in the columns ``found`` still lead to the root."""
    return merkle.manifest(docs, found).select(
        "doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", "verified"
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of the same label at a cosine of 0.93 or more, as link counts and components."""
    found = capfilters.near_vectors(_table(spark, folder, "embeddings"), cosine=0.93)
    return found.select("row.vec_id", "n_links", "component_id", "kept")
