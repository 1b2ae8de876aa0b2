"""Ranked lexical search over an index of documents grouped by their length normaliser.

All documents of a stratum have the same normaliser, so a term's impact depends on its
count alone and is computed once per count.  The largest count of each term bounds what any
document of the block can score: blocks are visited from the highest bound down, and a block whose
bound is below a query's k-th best score so far is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from .words import small_batches, text_batches

# Bytes that belong to terms: ASCII letters and digits, A-Z as a-z, and all bytes of other characters.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
FLAT, SLOPE = 75, 25  # the normaliser in percent of a document of mean length
BLOCK_DOCS = 512
BLOCKS_AT_ONCE = 16
QUERIES_AT_ONCE = 5000
CELLS = 20_000  # scores held at once
# Parquet looks at a page's size after 100 rows at first, and (de)compresses whole pages outside the heap: blocks are too wide for that.
WIDE_ROWS = {"parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1}


def split_terms(texts: list[str]) -> pa.LargeListArray:
    """The terms of each text: runs of letters, digits and non-ASCII characters, only A-Z lower-cased."""
    plain = [text.encode().translate(TERM_BYTES).decode() for text in texts]
    split = pc.ascii_split_whitespace(pa.array(plain, pa.large_string()))
    flat = split.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return pa.LargeListArray.from_arrays(pa.array(before[split.offsets.to_numpy()]), flat.filter(full))


def _sorted_counts(owner: np.ndarray, term: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each (owner, term) once, in this order, with its number of occurrences."""
    pairs, counts = np.unique(owner * n_terms + term, return_counts=True)
    return pairs // max(n_terms, 1), pairs % max(n_terms, 1), counts


def _packed(numbers: np.ndarray) -> pa.BinaryArray:
    """One value with all the numbers: as bytes they take far less room in Spark's rows than as an array."""
    return pa.array([numbers.astype(np.int32).tobytes()], pa.binary())


def _numbers(packed: pa.BinaryArray) -> np.ndarray:
    """The numbers of all values, end to end."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.int32)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pa.default_memory_pool().release_unused()  # what earlier tasks of this process held
    for batch in batches:
        start = 0
        for texts in text_batches([batch.column("text")]):
            if not texts:
                continue
            terms = split_terms(texts)
            n = np.diff(terms.offsets.to_numpy())
            coded = terms.flatten().dictionary_encode()
            owner, term, tf = _sorted_counts(np.repeat(np.arange(len(texts)), n),
                                             coded.indices.to_numpy().astype(np.int64), len(coded.dictionary))
            ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            words = pa.ListArray.from_arrays(ends, coded.dictionary.take(pa.array(term)).cast(pa.string()))
            tfs = [None, pa.py_buffer(4 * ends), pa.py_buffer(tf.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, len(texts)), pa.array(n, pa.int64()),
                 pc.binary_join(words, " "), pa.Array.from_buffers(pa.binary(), len(texts), tfs)],
                ["doc_id", "n", "terms", "tfs"])
            start += len(texts)


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with one normaliser as postings by term and count."""
    pa.default_memory_pool().release_unused()
    for batch in batches:
        m = batch.column("m").to_numpy()
        cuts = np.union1d(np.flatnonzero(np.diff(m)) + 1, np.arange(BLOCK_DOCS, len(m), BLOCK_DOCS))
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(m)]):
            rows = batch.slice(first, last - first)
            terms, tfs = pc.split_pattern(rows.column("terms"), " "), _numbers(rows.column("tfs"))
            coded = terms.flatten().dictionary_encode()
            code = coded.indices.to_numpy()
            doc = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(terms.offsets.to_numpy()))
            order = np.lexsort((tfs, code))
            sizes = np.bincount(code, minlength=len(coded.dictionary))
            yield pa.RecordBatch.from_arrays(
                [pa.array([m[first]]), _one_list(rows.column("doc_id")), pc.binary_join(_one_list(coded.dictionary), " "),
                 _packed(sizes), _packed(tfs[order]), _packed(doc[order])],
                ["m", "docs", "terms", "sizes", "tfs", "places"])


def _one_list(values) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def build_index(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Index all documents that have a term, as a table of blocks at ``path``.

    The normaliser of a document is ``75 + 25 * n * N div L``, with its ``n`` terms among the ``L``
    terms of ``N`` documents.  Documents are dealt by ranges of it, so a frequent length spreads over
    many tasks.  ``doc_id`` is a long; rows where it is null and repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    counted = fresh_dir(spark, "term-counts")
    with small_batches(spark, BLOCK_DOCS):
        (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
         .mapInArrow(_count_terms, "doc_id long, n long, terms string, tfs binary").where("n > 0")
         .write.options(**WIDE_ROWS).parquet(counted))
    rows = spark.read.parquet(counted)
    n_docs, n_terms = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    m = F.expr(f"{FLAT} + ({SLOPE} * n * {n_docs}L) div {n_terms}L")
    blocks = (rows.withColumn("m", m).drop("n").repartitionByRange("m", F.xxhash64("doc_id")).sortWithinPartitions("m")
              .mapInArrow(_invert, "m long, docs array<long>, terms string, sizes binary, tfs binary, places binary"))
    with small_batches(spark, BLOCK_DOCS):
        blocks.write.options(**WIDE_ROWS).parquet(path)


class _Queries:
    """The distinct terms of each query, laid end to end, with weight times number of repeats."""

    def __init__(self, queries: list[tuple], weights: dict[str, int]):
        self.ids = np.array([i for i, _ in queries], object)
        self.vocabulary = pa.array(weights, pa.string())
        terms = split_terms([text or "" for _, text in queries])
        code = pc.index_in(terms.flatten(), self.vocabulary.cast(pa.large_string())).fill_null(-1).to_numpy()
        owner = np.repeat(np.arange(len(queries)), np.diff(terms.offsets.to_numpy()))
        self.owner, self.term, repeats = _sorted_counts(owner[code >= 0], code[code >= 0], len(weights))
        self.factor = np.array(list(weights.values()), np.int64)[self.term] * repeats


class _Block:
    """Documents with one normaliser.  ``bound`` is the most that one of them can score for each query."""

    def __init__(self, row: pa.RecordBatch, queries: _Queries):
        self.docs, m = row.column("docs").flatten(), row.column("m")[0].as_py()
        self.tfs, self.places = _numbers(row.column("tfs")), _numbers(row.column("places"))
        counts = np.flatnonzero(np.bincount(self.tfs))
        self.impact = np.zeros(counts[-1] + 1, np.int64)  # computed once per count
        self.impact[counts] = 1_000_000_000 * counts // (1000 * counts + 12 * m)
        terms = pc.split_pattern(row.column("terms"), " ").flatten()
        place = pc.index_in(queries.vocabulary, terms).fill_null(-1).to_numpy()[queries.term]
        sizes = _numbers(row.column("sizes"))
        self.size = np.where(place >= 0, sizes[place], 0)
        self.end = np.cumsum(sizes, dtype=np.int64)[place]
        highest = self.impact[self.tfs[self.end - 1]]  # a term's postings go by ascending count
        self.bound = np.zeros(len(queries.ids), np.int64)
        np.add.at(self.bound, queries.owner, np.where(self.size > 0, queries.factor * highest, 0))

    def scores(self, asked: np.ndarray, queries: _Queries) -> np.ndarray:
        """The score of every document (column) for each of the ``asked`` queries (row)."""
        row = np.full(len(queries.ids), -1)
        row[asked] = np.arange(len(asked))
        held = np.flatnonzero((row[queries.owner] >= 0) & (self.size > 0))
        size = self.size[held]
        at = np.repeat(self.end[held] - np.cumsum(size), size) + np.arange(size.sum())
        cell = np.repeat(row[queries.owner[held]] * len(self.docs), size) + self.places[at]
        total = np.zeros(len(asked) * len(self.docs), np.int64)
        np.add.at(total, cell, np.repeat(queries.factor[held], size) * self.impact[self.tfs[at]])
        return total.reshape(len(asked), len(self.docs))


def _scan_blocks(batches: Iterator[pa.RecordBatch], queries: _Queries, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` documents of each query among the blocks of a task."""
    best = [(np.zeros(0, np.int64), pa.array([], pa.int64()))] * len(queries.ids)
    least = np.ones(len(queries.ids), np.int64)
    pa.default_memory_pool().release_unused()
    for batch in batches:
        blocks = [_Block(batch.slice(i, 1), queries) for i in range(len(batch))]
        for block in sorted(blocks, key=lambda b: -b.bound.max(initial=0)):
            open_ = np.flatnonzero(block.bound >= least)
            step = max(1, CELLS // len(block.docs))
            for asked in (open_[at:at + step] for at in range(0, len(open_), step)):
                for q, row in zip(asked, block.scores(asked, queries)):
                    found = np.flatnonzero(row >= least[q])
                    if len(found) > k:
                        found = found[row[found] >= np.partition(row[found], -k)[-k]]
                    if len(found):
                        scores = np.concatenate([best[q][0], row[found]])
                        ids = pa.concat_arrays([best[q][1], block.docs.take(pa.array(found))])
                        void = ids.is_null().to_numpy(zero_copy_only=False)
                        order = np.lexsort((ids.fill_null(0).to_numpy(), void, -scores))[:k]
                        best[q] = scores[order], ids.take(pa.array(order))
                        least[q] = scores[order[-1]] if len(order) == k else 1
    for item, (scores, ids) in zip(queries.ids, best):
        yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), ids, pa.array(scores)],
                                         ["item_id", "doc_id", "score"])


def search_index(spark: SparkSession, path: str, queries: DataFrame, k: int = 20, item_id: str = "item_id",
                 text: str = "text") -> DataFrame:
    """The ``k`` best documents of the index at ``path`` for every query: item_id, rank (from 1), doc_id, score.

    A query's score of a document adds up weight times impact over the query's terms, with repeats.
    Only scores above 0 count, and equal ones are ordered by doc_id, null last.  Null and empty
    queries find nothing, and rows that repeat an item each add to its terms.  Queries are taken in
    blocks of ``QUERIES_AT_ONCE``, each against the whole index; the driver holds one block.
    """
    index = spark.read.parquet(path)
    n_docs = index.agg(F.coalesce(F.sum(F.size("docs")), F.lit(0))).first()[0]
    found = []
    texts = queries.groupBy(F.col(item_id).cast("long").alias("item_id")).agg(
        F.array_join(F.collect_list(text), " ").alias("text"))
    held = []
    for row in texts.toLocalIterator():
        held.append(tuple(row))
        if len(held) == QUERIES_AT_ONCE:
            found.append(_search_block(index, held, n_docs, k))
            held = []
    if held or not found:
        found.append(_search_block(index, held, n_docs, k))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def _count_holders(batches: Iterator[pa.RecordBatch], wanted: pa.Array) -> Iterator[pa.RecordBatch]:
    """For each block, the ``wanted`` terms in it and the number of documents that hold each."""
    for batch in batches:
        for i in range(len(batch)):
            terms = pc.split_pattern(batch.column("terms").slice(i, 1), " ").flatten()
            held = pc.is_in(terms, wanted)
            yield pa.RecordBatch.from_arrays(
                [terms.filter(held), pa.array(_numbers(batch.column("sizes").slice(i, 1))).filter(held)], ["term", "holders"])


def _search_block(index: DataFrame, queries: list[tuple], n_docs: int, k: int) -> DataFrame:
    wanted = split_terms([text or "" for _, text in queries]).flatten().unique().cast(pa.string())
    spark = index.sparkSession
    with small_batches(spark, BLOCKS_AT_ONCE):
        df = (index.select("terms", "sizes").mapInArrow(lambda batches: _count_holders(batches, wanted), "term string, holders int")
              .groupBy("term").agg(F.sum("holders")).collect())
    weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for term, n in sorted(df)}
    own = _Queries(queries, weights)
    best = fresh_dir(spark, "best-of-blocks")
    with small_batches(spark, BLOCKS_AT_ONCE):
        index.mapInArrow(lambda batches: _scan_blocks(batches, own, k), "item_id long, doc_id long, score long").write.parquet(best)
    near = spark.read.parquet(best)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
