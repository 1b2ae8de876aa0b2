"""Token counts of whole texts, encoded in Arrow batches that return lengths only."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokenizer import TokenizerFile, encoder


def token_lengths(text, file: TokenizerFile):
    """A column with the number of tokens of each text."""

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(file)
        for batch in batches:
            yield pa.array([len(ids) for ids in own.encode(batch.to_pylist())], pa.int64())

    return lengths(text)


def count_tokens(docs: DataFrame, file: TokenizerFile, limit: int = 1024, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Begin, end and padding tokens are not counted.  A null or empty text has 0
    bytes and 0 tokens.  Repeated rows stay; an empty table gives an empty
    result.  Input columns with the names of the new ones are replaced.  Texts
    are never shuffled, and a text longer than a batch is encoded in stretches
    that end where no token can cross.
    """
    counted = docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "n_tokens": token_lengths(F.col(text), file)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
