"""Feed ingestion as a Structured Streaming query.

Feed lines arrive as Parquet files of (line_id, file_name, line_no,
received_at, line).  A redelivered file must add nothing, and a data line can
only be read with its own file's header, which may arrive later:

- ``dropDuplicates(file_name, line_no)`` drops a repeated line however late it
  arrives; its state holds keys only, spread over tasks by their hash;
- each micro-batch stores its header lines, joins its data lines with all headers
  known so far and parses them like the batch job.  Data lines without a header
  are set aside and parsed when their header comes.

Every micro-batch writes its own partition of three tables under one folder
(``headers``, ``waiting`` and ``rows``) and reads only those of earlier ones.  A
micro-batch repeated after a failure therefore replaces its partitions with the
same rows, and none is lost or written twice.

A second query reads the parsed rows as a stream, cleans them by the listing
rules and keeps a running count of cleaned feed listings per district.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwellstat.config import DEFAULT_CONFIG, ListingConfig
from dwellstat.operators.feed import header_positions, max_field_count, parse_feed_lines
from dwellstat.schemas import INGESTED_FEED, RAW_FEED
from dwellstat.streaming.listings import clean_stream

FEED_LINES = "file_name string, line_no int, line string, batch long"


def ingest_lines(lines: DataFrame, batch_id: int, out_path: str, aliases: DataFrame) -> None:
    """Parses one micro-batch of distinct feed lines, and earlier lines that waited for its headers."""
    spark = lines.sparkSession

    def stored(name: str) -> DataFrame:
        return spark.read.schema(FEED_LINES).parquet(f"{out_path}/{name}")

    def store(rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(f"{out_path}/{name}/batch={batch_id}")

    lines = lines.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line").persist()
    try:
        store(lines.where("line_no = 0"), "headers")
        headers = stored("headers").where(F.col("batch") <= batch_id)
        data = lines.where("line_no > 0 and line != ''")
        store(data.join(headers, "file_name", "left_anti"), "waiting")
        new = headers.where(F.col("batch") == batch_id)
        released = stored("waiting").where(F.col("batch") < batch_id).join(new, "file_name", "left_semi")
        ready = data.join(headers, "file_name", "left_semi").unionByName(released.drop("batch"))
        width = max_field_count(headers)
        store(parse_feed_lines(ready, header_positions(headers, aliases, width), width), "rows")
    finally:
        lines.unpersist()


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed line files in arrival order, with the declared schema."""
    reader = spark.readStream.schema(RAW_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{landing.rstrip('/')}/*")


def start_feed_ingest(
    spark: SparkSession, landing: str, out_path: str, checkpoint: str, aliases: DataFrame,
    max_files_per_trigger: int | None = None, available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Appends parsed feed rows to the raw listings table under ``out_path``."""
    lines = read_feed_stream(spark, landing, max_files_per_trigger).select("file_name", "line_no", "line")
    writer = lines.dropDuplicates(["file_name", "line_no"]).writeStream.queryName("ingest_feed").foreachBatch(
        lambda batch, batch_id: ingest_lines(batch, batch_id, out_path, aliases)
    )
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The feed rows ingested so far."""
    return spark.read.schema(INGESTED_FEED).parquet(f"{out_path}/rows").select(*INGESTED_FEED.fieldNames())


def read_ingested_stream(spark: SparkSession, out_path: str) -> DataFrame:
    """The ingested feed rows as a stream.

    A micro-batch repeated after a failure is read again; readers that drop repeated
    rows, as the cleaning does, are not affected.
    """
    reader = spark.readStream.schema(INGESTED_FEED).option("ignoreMissingFiles", "true")
    return reader.parquet(f"{out_path}/rows").select(*INGESTED_FEED.fieldNames())


def feed_district_counts_stream(ingested: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running count of cleaned feed listings per district (NULL district its own group).

    The feed rows go through the same streaming cleaning as scraped listings,
    deduplication against every row kept before included, then one running
    count per district; the state is one row per kept listing for the
    deduplication and one per district for the count.
    """
    return clean_stream(ingested, config).groupBy("district").agg(F.count(F.lit(1)).alias("listings"))


def start_feed_district_counts(
    spark: SparkSession, out_path: str, counts_path: str, checkpoint: str,
    config: ListingConfig = DEFAULT_CONFIG, available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Keeps the per-district count of cleaned feed listings at ``counts_path`` current.

    The table is small (one row per district) and rewritten whole after each
    micro-batch, so a replayed batch is harmless.
    """
    counts = feed_district_counts_stream(read_ingested_stream(spark, out_path), config)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(replace).queryName("feed_district_counts")
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def feed_district_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The running count of cleaned feed listings per district."""
    return spark.read.parquet(counts_path).select("district", F.col("listings").cast("long"))
