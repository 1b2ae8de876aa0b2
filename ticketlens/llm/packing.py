"""Pack documents' tokens into fixed windows by bounded-space best fit."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructField,
                               StructType)

from ..session import fresh_dir
from .tokenizer import TokenizerFile, encoder

OPEN_WINDOWS = 64
MERGE_WINDOWS = 4096
SHORTEST_CUT = 64


class Packer:
    """At most ``space`` open windows.  A piece is (document, start, ids as bytes, document's tokens)."""

    def __init__(self, length: int, space: int):
        self.length, self.space = length, space
        self.free: list[tuple[int, int]] = []  # (free places, window), ascending
        self.open: dict[int, list] = {}
        self.next = 0

    def _place(self, window: int, free: int, piece: tuple) -> list | None:
        """Put a piece into a window; a full window comes back."""
        self.open[window].append(piece)
        free -= len(piece[2]) // 4
        if not free:
            return self.open.pop(window)
        insort(self.free, (free, window))
        return None

    def add(self, piece: tuple) -> Iterator[list]:
        """Place a document or a part of one; yield the windows that this closes."""
        key, start, ids, total = piece
        whole = len(ids) // 4 // self.length * self.length
        for at in range(0, whole, self.length):
            yield [(key, start + at, ids[4 * at:4 * (at + self.length)], total)]
        if whole:
            start, ids = start + whole, ids[4 * whole:]
        if not ids:
            return
        n = len(ids) // 4
        at = bisect_left(self.free, (n, -1))
        if at == len(self.free) and len(self.open) == self.space:
            free, window = self.free.pop(0)  # nothing fits: the fullest goes
            if free >= SHORTEST_CUT and n - free >= SHORTEST_CUT:
                self.open[window].append((key, start, ids[:4 * free], total))
                start, ids, n = start + free, ids[4 * free:], n - free
            yield self.open.pop(window)
            at = bisect_left(self.free, (n, -1))
        if at < len(self.free):
            free, window = self.free.pop(at)
        else:
            free, window = self.length, self.next
            self.next += 1
            self.open[window] = []
        if full := self._place(window, free, (key, start, ids, total)):
            yield full

    def rest(self) -> Iterator[list]:
        yield from self.open.values()


def _schema(id_type) -> StructType:
    piece = StructType([StructField("doc_id", id_type), StructField("start", LongType()),
                        StructField("length", LongType()), StructField("doc_tokens", LongType()),
                        StructField("offset", LongType())])
    return StructType([StructField("sequence_id", LongType()), StructField("left_over", BooleanType()),
                       StructField("n_tokens", IntegerType()), StructField("pieces", ArrayType(piece)),
                       StructField("ids", BinaryType())])


def _windows(pieces: Iterator[tuple], id_type: pa.DataType, length: int, space: int, turn: int,
             last: bool) -> Iterator[pa.RecordBatch]:
    """Packed windows as record batches; those still open at the end are marked unless this is the last turn."""
    packer = Packer(length, space)
    first = (turn << 56) + (TaskContext.get().partitionId() << 32)
    made, rows = 0, []

    def batch() -> pa.RecordBatch:
        keys, starts, ids, totals = zip(*(piece for window, _ in rows for piece in window))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        ends = np.cumsum([0, *(len(window) for window, _ in rows)])
        before = np.cumsum(sizes) - sizes
        own = before - np.repeat(before[ends[:-1]], np.diff(ends))
        described = pa.StructArray.from_arrays(
            [pa.array(keys, id_type), pa.array(starts, pa.int64()), pa.array(sizes), pa.array(totals, pa.int64()), pa.array(own)],
            ["doc_id", "start", "length", "doc_tokens", "offset"])
        data = [b"".join([p[2] for p in window]) for window, _ in rows]
        return pa.RecordBatch.from_pydict({
            "sequence_id": pa.array(range(first + made - len(rows), first + made), pa.int64()),
            "left_over": pa.array([left for _, left in rows], pa.bool_()),
            "n_tokens": pa.array([len(d) // 4 for d in data], pa.int32()),
            "pieces": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), described), "ids": pa.array(data, pa.binary())})

    def closed():
        for piece in pieces:
            for window in packer.add(piece):
                yield window, False
        for window in packer.rest():
            yield window, not last

    for row in closed():
        rows.append(row)
        made += 1
        if len(rows) == 500:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def pack_sequences(docs: DataFrame, file: TokenizerFile, end_id: int, length: int = 2048,
                   open_windows: int = OPEN_WINDOWS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into windows of at most ``length`` tokens.

    Every task keeps ``open_windows`` windows.  What is left of a document after
    its full windows goes where it fits most tightly; when it fits nowhere, the
    fullest window is closed (topped up first if its gap is worth a cut).  The
    windows still open at the end of the tasks are taken apart and packed again
    on fewer and fewer tasks, longest pieces first, until one task is enough.

    Returns ``sequence_id, n_tokens, pieces, ids``: ``ids`` are little-endian
    unsigned 32-bit integers without padding, ``pieces`` says which part of which
    document lies where.  A null or empty text is its end id alone, repeated rows
    are packed each, an empty table gives no windows, and other columns are not
    carried along.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = _schema(rows.schema["doc_id"].dataType)
    end = end_id.to_bytes(4, "little")

    def from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, kind = encoder(file), []

        def pieces():
            for batch in batches:
                kind[:] = [batch.schema.field("doc_id").type]
                for key, tokens in zip(batch.column("doc_id"), own.encode(batch.column("text").to_pylist())):
                    ids = tokens.astype("<u4").tobytes() + end
                    yield key.as_py(), 0, ids, len(ids) // 4

        yield from _typed(pieces(), kind, 0, False)

    def again(turn: int, last: bool):
        def from_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kind = []

            def pieces():
                for batch in batches:
                    kind[:] = [batch.schema.field("doc_id").type]
                    for key, start, ids, total in zip(*(batch.column(k).to_pylist() for k in range(4))):
                        yield key, start, ids, total

            yield from _typed(pieces(), kind, turn, last)
        return from_pieces

    def _typed(pieces: Iterator[tuple], kind: list, turn: int, last: bool) -> Iterator[pa.RecordBatch]:
        first = next(pieces, None)
        if first is not None:
            def every():
                yield first
                yield from pieces
            yield from _windows(every(), kind[0], length, open_windows, turn, last)

    def stored(made: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "packed")
        made.write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    packed = stored(rows.mapInArrow(from_texts, schema))
    result, turn = packed.where("NOT left_over"), 1
    while left := packed.where("left_over").count():
        tasks = -(-left // MERGE_WINDOWS)
        pieces = (packed.where("left_over").select(F.explode("pieces").alias("piece"), "ids")
                  .select("piece.doc_id", "piece.start",
                          F.expr("substring(ids, CAST(piece.offset * 4 + 1 AS INT), CAST(piece.length * 4 AS INT))")
                          .alias("ids"), "piece.doc_tokens"))
        pieces = pieces.repartition(tasks).sortWithinPartitions(F.length("ids").desc(), "doc_id", "start")
        packed = stored(pieces.mapInArrow(again(turn, tasks == 1), schema))
        result, turn = result.unionByName(packed.where("NOT left_over")), turn + 1
    return result.drop("left_over")
