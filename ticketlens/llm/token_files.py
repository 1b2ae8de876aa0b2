"""Token-id files: documents as one long row of ids in document order, packed by :mod:`pfor`.

A file set is a Parquet folder.  Each row is a segment of whole documents: its
part and place, the documents' ids and lengths, and the packed token ids.
Spark's commit protocol keeps half-written files of lost executors out of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from . import pfor
from .tokenizer import TokenizerFile, encoder

SEGMENT_IDS = 1 << 18


def write_token_files(docs: DataFrame, path: str, file: TokenizerFile, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in ascending ``doc_id`` order.

    A null or empty text is written as the end id alone.  Repeated ids all stay,
    ordered among themselves by a hash of the text; null ids come first.  Other
    columns are not written.  An empty table gives an empty file set.  Only the
    order of documents is shuffled for; each text is encoded once, where it lands.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    schema = StructType([
        StructField("part", IntegerType()), StructField("segment", IntegerType()),
        StructField("ids_before", LongType()), StructField("n_ids", LongType()),
        StructField("doc_ids", ArrayType(rows.schema["doc_id"].dataType)),
        StructField("doc_lengths", ArrayType(LongType())), StructField("packed", BinaryType())])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, end = encoder(file), TaskContext.get().partitionId(), np.array([end_id], np.uint32)
        ids, lengths, held, size, number, before = [], [], [], 0, 0, 0

        def segment() -> pa.RecordBatch:
            data = pfor.pack(np.concatenate(held))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "segment": pa.array([number], pa.int32()),
                "ids_before": pa.array([before], pa.int64()), "n_ids": pa.array([size], pa.int64()),
                "doc_ids": pa.array([ids], pa.list_(id_type)), "doc_lengths": pa.array([lengths], pa.list_(pa.int64())),
                "packed": pa.array([data], pa.binary())})

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for key, tokens in zip(batch.column("doc_id"), own.encode(batch.column("text").to_pylist())):
                ids.append(key.as_py())
                lengths.append(len(tokens) + 1)
                held += tokens, end
                size += len(tokens) + 1
                if size >= SEGMENT_IDS:
                    yield segment()
                    before, number = before + size, number + 1
                    ids, lengths, held, size = [], [], [], 0
        if held:
            yield segment()

    (rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .mapInArrow(segments, schema).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.  The driver gets one number per written part.
    """
    files = spark.read.parquet(path)
    totals = sorted(files.groupBy("part").agg(F.sum("n_ids")).collect())
    starts = dict(zip((part for part, _ in totals), np.cumsum([0] + [n for _, n in totals]).tolist()))
    schema = StructType([StructField("doc_id", files.schema["doc_ids"].dataType.elementType),
                         StructField("start", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids", BinaryType())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, before, keys, lengths, packed = (batch.column(k)[i] for k in range(5))
                n = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(n)
                data = pfor.unpack(packed.as_py()).astype("<u4").tobytes()
                first = starts[part.as_py()] + before.as_py()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": keys.values, "start": pa.array(first + ends - n), "n_tokens": pa.array(n),
                    "ids": pa.array([data[4 * a:4 * b] for a, b in zip(ends - n, ends)], pa.binary())})

    return files.select("part", "ids_before", "doc_ids", "doc_lengths", "packed").mapInArrow(documents, schema)
