"""Words of whole texts in Arrow batches, coded so that each distinct word is looked at once; bounded samples."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_CHARS = 1_000_000


def text_batches(batches: Iterator[pa.Array], most: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Arrow batches as lists of about ``most`` characters; a longer text has its own.  Nulls become empty.

    The lists of one Arrow batch end with an empty list, so results can be put together again.
    """
    for batch in batches:
        held, size = [], 0
        for text in batch.to_pylist():
            text = text or ""
            if held and size + len(text) > most:
                yield held
                held, size = [], 0
            held.append(text)
            size += len(text)
        if held:
            yield held
        yield []


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Tables written in this block are read and passed to Python in batches of at most ``rows`` rows, to hold less in memory.

    A batch of the Parquet reader holds all arrays of its rows, so its size matters where rows are wide.
    """
    names = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, rows)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def split_words(texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Each word's place among the distinct words, the distinct words, and each text's number of words.

    A word is a run of characters other than space, tab and line breaks (``[^\\x20\\x09-\\x0D]+``).
    """
    split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    flat = split.flatten()
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return (coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist(),
            np.bincount(owner[full], minlength=len(texts)))


def bounded_sample(rows: DataFrame, by: str, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows (never over twice as many) of every value of ``by``, chosen by a hash of ``key``.

    ``by`` has few values, such as labels; the driver gets their counts.  Rows with a null there are left out.
    """
    counts = rows.where(F.col(by).isNotNull()).groupBy(by).count().collect()
    if not counts:
        return rows.limit(0)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(by)), F.lit(1_000_000)) / 1_000_000
    parts = [rows.where((F.col(by) == F.lit(value)) & (draw < min(1.0, most / n))).limit(2 * most)
             for value, n in sorted(counts)]
    sample = parts[0]
    for part in parts[1:]:
        sample = sample.unionByName(part)
    return sample
