"""Exact deduplication by sorting whole contents.

Spark samples splitters, range-partitions the rows by their normalised
content and sorts each partition externally, so equal contents lie next to each
other.  The window operator then compares each content in full with its
neighbour and elects one row per group.

The range key is a short prefix of the content plus a hash of all of it: the
splitters held by the Spark driver stay small however long the texts are, and a
prefix shared by many documents does not overload one partition.

A content with more rows than an average partition is split over several
partitions first.  There are at most as many such contents as partitions, so
their merged summaries are small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_CHARS = 24


def without_white_space(text: Column) -> Column:
    """``text`` without its ASCII white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Texts are equal when they match after white space is deleted; NULL and empty
    texts form one group.  The row with the longest original text stays, then the
    one with the smallest id (a missing id counts as the largest); of fully
    repeated rows exactly one stays.

    Returns ``row`` (the input row as a struct, so its column names cannot
    clash), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    rows = docs.select(row.alias("row"), without_white_space(docs[f"`{text}`"]).alias("content")).select(
        "row",
        F.substring("content", 1, PREFIX_CHARS).alias("prefix"),
        F.xxhash64("content").alias("digest"),
    )
    content = without_white_space(F.col("row")[text])
    length = F.char_length(F.coalesce(F.col("row")[text], F.lit("")))
    identifier = F.col("row")[doc_id]

    sizes = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("members")).persist()
    try:
        total = sizes.agg(F.sum("members")).first()[0] or 0
        share = total // partitions + 1
        large = {r.digest: r.members for r in sizes.where(F.col("members") > share).collect()}
    finally:
        sizes.unpersist()

    if large:
        table = spark.createDataFrame([(d, n // share + 1) for d, n in large.items()], "digest long, parts long")
        rows = rows.join(F.broadcast(table), "digest", "left").withColumn(
            "part", F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64(identifier), F.col("parts")))
        )
    else:
        rows = rows.withColumn("part", F.lit(None).cast("long"))

    # A constant among the keys would hide from the planner that the rows are already in place.
    keys = ["prefix", "digest", "part"] if large else ["prefix", "digest"]
    placed = rows.repartitionByRange(*keys).withColumn("content", content)
    equal = Window.partitionBy(*keys, "content")
    elected = equal.orderBy(length.desc(), identifier.asc_nulls_last())
    grouped = placed.select(
        "row",
        "part",
        F.sha2("content", 256).alias("text_sha256"),
        F.row_number().over(elected).alias("position"),
        F.first(identifier).over(elected).alias("keep_id"),
        F.count(F.lit(1)).over(equal).alias("group_size"),
    )
    if not large:
        return grouped.select("row", "keep_id", "group_size", (F.col("position") == 1).alias("kept"), "text_sha256")

    merged = (
        rows.where(F.col("part").isNotNull())
        .groupBy(F.sha2(content, 256).alias("text_sha256"))
        .agg(
            F.count(F.lit(1)).alias("all_members"),
            F.min(F.struct((-length).alias("length"), identifier.isNull().alias("missing"), identifier.alias("id"))).alias("best"),
        )
    )
    split = F.col("part").isNotNull()
    keep_id = F.when(split, F.col("best.id")).otherwise(F.col("keep_id"))
    return grouped.join(F.broadcast(merged), "text_sha256", "left").select(
        "row",
        keep_id.alias("keep_id"),
        F.when(split, F.col("all_members")).otherwise(F.col("group_size")).alias("group_size"),
        ((F.col("position") == 1) & (~split | identifier.eqNullSafe(keep_id))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    return mark_copies(docs, text, doc_id).where("kept").select("row.*")
