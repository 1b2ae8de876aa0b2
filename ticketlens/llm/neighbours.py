"""Nearest neighbours with a hash-prefix forest: sorted arrays of long hash strings, searched by common prefixes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 24
BITS = 32
BLOCK_ROWS = 8192
QUERY_ROWS = 4096


@dataclass
class PrefixForest:
    """For each tree: random directions, the sorted hash strings of all points, and the points in that order."""

    centre: np.ndarray
    planes: np.ndarray
    strings: np.ndarray
    order: np.ndarray

    @staticmethod
    def build(points: np.ndarray, trees: int = TREES, seed: int = 0) -> PrefixForest:
        centre = points.mean(axis=0)
        planes = np.random.default_rng(seed).normal(size=(trees, points.shape[1], BITS))
        strings = _hash_strings(points - centre, planes)
        order = np.argsort(strings, axis=1, kind="stable")
        return PrefixForest(centre, planes, np.take_along_axis(strings, order, axis=1), order)

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, the points that share a prefix with it in any tree.

        The descent finds the longest common prefix in every tree; then all trees
        ascend together, one bit at a time, until at least ``wanted`` points are met.
        """
        own = _hash_strings(queries - self.centre, self.planes)
        low = np.zeros((BITS + 1, *own.shape), np.int64)
        high = np.zeros_like(low)
        for depth in range(BITS + 1):
            rest = np.int64((1 << (BITS - depth)) - 1)
            for t, strings in enumerate(self.strings):
                low[depth, t] = np.searchsorted(strings, own[t] & ~rest, "left")
                high[depth, t] = np.searchsorted(strings, own[t] | rest, "right")
        met = (high - low).sum(axis=1)  # falls with depth
        depth = np.maximum((met >= wanted).sum(axis=0) - 1, 0)
        for q, d in enumerate(depth.tolist()):
            seen = np.zeros(self.order.shape[1], bool)
            for t in range(len(self.order)):
                seen[self.order[t, low[d, t, q]:high[d, t, q]]] = True
            yield np.flatnonzero(seen)


def _hash_strings(points: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(tree, point): the sides of random planes as bits, the first one highest."""
    bits = np.einsum("nd,tdb->tnb", points, planes, optimize=True) > 0
    return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def search_block(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 effort: float) -> pd.DataFrame:
    """The k nearest of one block's points for each query, by exact distances to the forest's candidates.

    Equal vectors are one point of the forest, which stands for its k + 1 smallest ids.
    """
    order = np.lexsort((ids, *points.T[::-1]))
    ids, points = ids[order], points[order]
    new = np.append(True, (points[1:] != points[:-1]).any(axis=1))
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(ids))
    distinct = points[first]
    forest = PrefixForest.build(distinct)
    wanted = max(20 * k, int(effort * len(distinct) * len(forest.order)))
    found = []
    for query, own, near in zip(query_ids.tolist(), queries, forest.candidates(queries, wanted)):
        distance = np.sqrt(((distinct[near] - own) ** 2).sum(axis=1))
        if len(near) > k + 1:
            cut = np.partition(distance, k)[k]
            near, distance = near[distance <= cut], distance[distance <= cut]
        rows = [(d, i) for d, p in zip(distance.tolist(), near) for i in ids[first[p]:min(end[p], first[p] + k + 1)].tolist()
                if i != query]
        found += [(query, i, d) for d, i in sorted(rows)[:k]]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, effort: float = 0.045, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest rows found for each row where ``is_query`` holds.

    ``score`` is the Euclidean distance of the original vectors in double precision;
    ties go to the smaller id, and a query never finds its own id.  All rows are
    indexed: they are dealt into blocks of about BLOCK_ROWS, each with a forest of
    its own, and every query, in blocks as well, is searched in all of them.
    ``effort`` is the share of a block that a tree hands over at least, on average.

    Vectors that are null, zero, or hold null or non-finite numbers take no part, nor
    do null ids; vectors of another length than the query's are never near it.  Repeated
    ids are one candidate each time but are returned once.  An empty table gives no rows.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                          F.col(embedding).cast("array<double>").alias("vector"), F.expr(is_query).alias("asked")).where(
        "vec_id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND "
        "abs(x) < double('Infinity')) AND exists(vector, x -> x <> 0)").withColumn("size", F.size("vector"))
    n, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    blocks, query_blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-asked // QUERY_ROWS))
    spread = F.xxhash64("vec_id", F.monotonically_increasing_id())
    stored = (rows.withColumn("block", F.pmod(spread, F.lit(blocks)))
              .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    queries = (rows.where("asked").dropDuplicates(["vec_id"]).withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    keys = [F.col("block").cast("long"), F.col("query_block").cast("long"), "size"]

    def search(points: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(own):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(points["vec_id"].to_numpy(), np.stack(points["vector"]), own["vec_id"].to_numpy(),
                            np.stack(own["vector"]), k, effort)

    found = (stored.groupBy(*keys).cogroup(queries.groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).groupBy("query_id")
            .agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("near")))
    return best.select("query_id", F.posexplode("near").alias("place", "row")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "row.vec_id", "row.score")
