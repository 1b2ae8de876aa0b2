"""Deal rows into shards that all hold the sources in the mixture's proportions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranks import with_positions


def interleave_shards(docs: DataFrame, n_shards: int, seed: int = 0, doc_id: str = "doc_id",
                      source: str = "source") -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (from 0, without gaps) to every row.

    Rows are shuffled by a seeded hash within their source and ranked; ordered by
    the rank's share of the source, every stretch of rows then holds each source
    in its proportion, and the order is cut into shards whose row counts differ by
    one at most.  A null source is a source of its own.  Repeated rows each get a
    place, an empty table stays empty, and input columns named ``shard`` or
    ``slot`` are replaced.  All given columns travel along, so pass only those
    that the shards need.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(source).alias("source"),
                       F.xxhash64(F.lit(seed), F.col(doc_id)).alias("drawn"))
    ranked = with_positions(rows, [F.col("drawn")], "source", "rank", "of")
    share = ranked.select("row", ((F.col("rank") + 0.5) / F.col("of")).alias("share"), "source", "drawn")
    placed = with_positions(share, [F.col("share"), F.col("source"), F.col("drawn")])
    shard = F.expr(f"CAST(position * {n_shards} DIV total AS INT)")
    return (placed.withColumn("shard", shard)
            .select("row.*", "shard", (F.col("position") - F.expr(
                f"(shard * total + {n_shards - 1}) DIV {n_shards}")).alias("slot")))
