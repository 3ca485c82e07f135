"""Token files: every document's ids in ascending order of ``doc_id``, compressed.

A dataset of token files is a folder of Parquet files.  Each row is a segment
of whole documents: their ids and lengths, the frequencies of the token ids in
it, and the compressed ids as blocks (see :mod:`tillroll.llm.id_coder`).  Segments are numbered within their part,
and parts follow the order of documents, so the place of each id in the whole
sequence follows from the segment lengths alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.bpe import tokenizer_path
from tillroll.llm.id_coder import decode_blocks, encode_blocks, id_frequencies
from tillroll.session import job_output_dir
from tillroll.sources.export import read_table

END_ID = 0
SEGMENT_IDS = 1 << 20  # a segment is closed once it has this many ids
LETTERS_AT_ONCE = 1 << 18  # texts are encoded together up to this length, since encodings take far more memory than ids


def in_portions(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts with the place of the first, as many at a time as stay within the length; NULL is empty."""
    start, portion, letters = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        if portion and letters + len(text) > LETTERS_AT_ONCE:
            yield start, portion
            start, portion, letters = i, [], 0
        portion.append(text)
        letters += len(text)
    if portion:
        yield start, portion


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode the whole texts of ``docs`` and write them to the new folder ``path``.

    Each document ends with ``end_id``.  A NULL text counts as empty and has
    the end id alone; rows with a NULL ``doc_id`` come first; repeated rows
    follow each other.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; threads of the tokenizer would each hold memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(shared.value)
        doc_ids: list = []
        waiting: list[np.ndarray] = []
        number = 0

        def closed(id_type: pa.DataType) -> pa.RecordBatch:
            ids = np.concatenate(waiting)
            frequencies = id_frequencies(ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([len(ids)], pa.int64()),
                 pa.array([zlib.compress(frequencies.tobytes())], pa.binary()),
                 pa.array([doc_ids], pa.list_(id_type)), pa.array([[len(w) for w in waiting]], pa.list_(pa.int64())),
                 pa.array([encode_blocks(ids, frequencies)], pa.list_(pa.binary()))],
                names=["segment", "n_ids", "frequencies", "doc_ids", "lengths", "blocks"],
            )

        id_type = None
        for batch in batches:
            id_type = batch.column("doc_id").type
            for start, texts in in_portions(batch.column("text")):
                for doc_id, found in zip(batch.column("doc_id").slice(start, len(texts)).to_pylist(),
                                         tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                    doc_ids.append(doc_id)
                    waiting.append(np.array([*found.ids, end_id], dtype="<u4"))
                if sum(map(len, waiting)) >= SEGMENT_IDS:
                    yield closed(id_type)
                    number, doc_ids, waiting = number + 1, [], []
        if waiting:
            yield closed(id_type)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(
        segments, f"segment bigint, n_ids bigint, frequencies binary, doc_ids array<{kind}>, lengths array<bigint>, blocks array<binary>"
    ).select(F.spark_partition_id().alias("part"), "*").write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the folder ``path``.

    ``start`` counts the ids of all documents before it.
    """
    stored = spark.read.parquet(path)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per part, then one per segment of a part: both far smaller than the ids.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("before_part")
    )
    within = F.coalesce(F.sum("n_ids").over(earlier.partitionBy("part").orderBy("segment")), F.lit(0))
    starts = stored.select("part", "segment", within.alias("before")).join(parts, "part").select(
        "part", "segment", (F.col("before") + F.col("before_part")).alias("first")
    )
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                frequencies = np.frombuffer(zlib.decompress(row.column("frequencies")[0].as_py()), "<u4")
                ids = decode_blocks(row.column("blocks")[0].as_py(), frequencies)
                lengths = np.array(row.column("lengths")[0].as_py(), np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [row.column("doc_ids")[0].values, pa.array(ends - lengths + row.column("first")[0].as_py()), pa.array(lengths),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return stored.join(starts, ["part", "segment"]).select("first", "frequencies", "doc_ids", "lengths", "blocks").mapInArrow(
        documents, f"doc_id {kind}, start bigint, n_tokens bigint, ids array<int>"
    )


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and describe what is read back.

    ``ids_crc32`` is the CRC-32 of a document's ids as little-endian unsigned
    32-bit numbers.
    """
    path = job_output_dir(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), tokenizer_path(), path)

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    found = read_token_files(spark, path)
    kind = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(summed, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
