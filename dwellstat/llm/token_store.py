"""Token ids on disk as wavelet matrices.

Documents are range-partitioned and sorted by id, encoded, and written as blocks of
about a million tokens.  A block is one row of a Parquet file: its documents' ids and
lengths, and the bit-planes of a wavelet matrix over all its tokens.  The planes give
access to any token, counts and occurrence lookup without unpacking the block.  Spark's
own writer commits the files, so a repeated task leaves no half-written block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellstat.llm.tokenizing import chunk_encoder
from dwellstat.llm.wavelet import WaveletMatrix
from dwellstat.sources.storage import new_run_dir

TOKENS_PER_BLOCK = 1 << 20
BLOCKS = "part int, block int, doc_ids array<bigint>, lengths array<bigint>, tokens bigint, bits int, planes binary"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _block(part: int, number: int, doc_ids: list, parts: list[bytes], bits: int) -> pa.RecordBatch:
    symbols = np.frombuffer(b"".join(parts), dtype="<u4")
    return pa.RecordBatch.from_pylist([{
        "part": part, "block": number, "doc_ids": doc_ids, "lengths": [len(p) // 4 for p in parts],
        "tokens": len(symbols), "bits": bits, "planes": WaveletMatrix.build(symbols, bits).to_bytes(),
    }], schema=pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
        ("tokens", pa.int64()), ("bits", pa.int32()), ("planes", pa.binary()),
    ]))


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, keeps_space: bool = False,
                 text: str = "text", doc_id: str = "doc_id") -> None:
    """Encodes every whole text, appends ``end_id`` and writes the blocks to ``path``.

    A NULL text holds only the end id.  Rows without an id come last.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = chunk_encoder(tokenizer_path, keeps_space), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        bits = max(end_id, encoder.tokenizer.get_vocab_size() - 1).bit_length()
        number, size, ids, parts = 0, 0, [], []
        for batch in batches:
            for name, content in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(name)
                parts.append(encoder.encode(content.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= TOKENS_PER_BLOCK:
                    yield _block(part, number, ids, parts, bits)
                    number, size, ids, parts = number + 1, 0, [], []
        if ids:
            yield _block(part, number, ids, parts, bits)
        encoder.release()

    rows = docs.select(docs[f"`{doc_id}`"].cast("long").alias("doc_id"), docs[f"`{text}`"].alias("text"))
    order = F.col("doc_id").asc_nulls_last()
    rows.repartitionByRange(order).sortWithinPartitions(order).mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the store: ``doc_id``, ``start`` among all tokens, ``n_tokens`` and packed ``ids``.

    The order of blocks needs one narrow row per block, a million tokens each.  Those rows are
    stored, so that Spark knows their size and broadcasts them only while they are small.
    """
    store = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    index = new_run_dir(spark, "token-blocks")
    store.select("part", "block", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first")).write.parquet(index)
    starts = spark.read.parquet(index)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in ("doc_ids", "lengths", "tokens", "bits", "planes", "first")}
                matrix = WaveletMatrix.from_bytes(row["planes"].as_buffer(), row["bits"].as_py(), row["tokens"].as_py())
                packed = matrix.all_symbols().astype("<u4").tobytes()
                lengths = np.array(row["lengths"].as_py(), dtype=np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    row["doc_ids"].values,
                    pa.array(ends - lengths + row["first"].as_py()),
                    pa.array(lengths),
                    pa.array([packed[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return store.join(starts, ["part", "block"]).mapInArrow(documents, DOCUMENTS)
