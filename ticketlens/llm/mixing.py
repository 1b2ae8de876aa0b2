"""Mix sources to target weights: fit each source's budget of words exactly where its documents allow it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranks import with_positions

MOST_REPEATS = 3
ROOM = 100_000


def share_targets(sizes: list[int], weights: list[float], total: float, most: float = MOST_REPEATS) -> list[float]:
    """Divide ``total`` by weight; what a source cannot hold (``most`` times its size) is shared out again."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while free:
        weight = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / weight > most * sizes[i]}
        for i in over or free:
            targets[i] = float(most * sizes[i]) if over else left * weights[i] / weight
        if not over:
            break
        left -= sum(targets[i] for i in over)
        free -= over
    return targets


def _even_share(sizes: np.ndarray, counts: np.ndarray, budget: int, room: int, start: float) -> np.ndarray:
    """How many documents of each size to take so that every length gives the same share and about ``room`` remains.

    Sizes go from large to small.  Fractions of documents are carried to the next size,
    from ``start`` on, so rare sizes have their part too.  A document too large for the
    room to make up for it changes the share of all smaller ones.
    """
    taken = np.zeros(len(sizes), np.int64)
    rest, left, owed, larger = int(sizes @ counts), budget, start, room
    for i in np.argsort(-sizes, kind="stable"):
        size, n = int(sizes[i]), int(counts[i])
        if not size:
            break
        if 2 * larger >= room:
            share = min(1.0, max(0, left - room) / rest)
        larger = size
        rest -= n * size
        owed += n * share
        least = -(-max(0, left - room - rest) // size)  # what smaller documents cannot fill
        taken[i] = min(max(int(owed), least), n, left // size)
        owed = max(0.0, owed - taken[i]) % 1
        left -= int(taken[i]) * size
    return taken


def _fill(sizes: np.ndarray, spare: np.ndarray, left: int) -> np.ndarray:
    """Spare documents of each size whose sizes add up to ``left``, or as near below as they can.

    Bounded-knapsack dynamic programming: a bit set of reachable sums, in which each
    sum remembers the size and number of documents that first reached it.  Sizes go from
    large to small, so few documents are added.
    """
    more = np.zeros(len(sizes), np.int64)
    reached, found = 1, {0: None}
    order = np.argsort(-sizes, kind="stable")
    for i in order[((spare > 0) & (sizes > 0) & (sizes <= left))[order]]:
        still, step = int(spare[i]), 1
        while still and not reached >> left & 1:
            step = min(step, still)
            new = (reached << (step * int(sizes[i]))) & ((1 << (left + 1)) - 1) & ~reached
            if new:
                raw = np.frombuffer(new.to_bytes(left // 8 + 1, "little"), np.uint8)
                found |= dict.fromkeys(np.flatnonzero(np.unpackbits(raw, bitorder="little")).tolist(), (i, step))
                reached |= new
            still, step = still - step, 2 * step
        if reached >> left & 1:
            break
    at = reached.bit_length() - 1
    while found[at]:
        i, step = found[at]
        more[i] += step
        at -= step * int(sizes[i])
    return more


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to ``budget``, or as near below as they can.

    Every length gives its proportional share, whatever the budget.  Only the room of
    about two documents is left for an exact fit.  Where that misses the budget, the room
    is doubled, up to ``ROOM``, and the evenest of the best fits is taken.
    """
    if budget >= int(sizes @ counts):
        return counts.copy()
    start = np.random.default_rng(seed % 2**32).random()
    most = min(budget, ROOM)
    room, best, fit = min(2 * int(sizes[sizes <= budget].max(initial=1)), most), -1, counts
    while True:
        taken = _even_share(sizes, counts, budget, room, start if room < budget else 0.0)
        taken += _fill(sizes, counts - taken, budget - int(sizes @ taken))
        if int(sizes @ taken) > best:
            best, fit = int(sizes @ taken), taken
        if best == budget or room == most:
            return fit
        room = min(2 * room, most)


def mix_sources(docs: DataFrame, weight, total_share: float = 1.0, seed: int = 0, size: str = "size",
                doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats`` (how often the mix takes the row) to every row.

    ``weight`` gives a source's weight from its place in code-point order (null
    last).  The mix holds ``total_share`` of all sizes; no source gives more than
    three times its size.  A source is taken whole as often as its target allows;
    for the rest, documents are counted by exact size, :func:`fit_budget` chooses
    how many of each size to take, and a seeded hash chooses which.  Reruns agree.

    A null source is a source, a null ``size`` counts as 0 and such rows follow
    their source's whole repeats, repeated rows are chosen each for themselves, an
    empty table stays empty, and input columns with the new names are replaced.
    The driver gets one row per source.
    """
    added = ("source_size", "target", "repeats")
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(source).alias("source"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), F.col(doc_id)).alias("drawn"))
    cells = rows.withColumn("cell", F.struct("source", "size"))
    ranked = with_positions(cells, [F.col("drawn")], "cell", "rank", "of").drop("cell")
    lengths = ranked.where("rank = 0").select("source", "size", F.col("of").alias("n"))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n"))).collect()
    totals.sort(key=lambda r: (r[0] is None, str(r[0])))
    sizes = [int(n) for _, n in totals]
    targets = share_targets(sizes, [weight(i) for i in range(len(sizes))], total_share * sum(sizes))
    known = {name: (n, t) for (name, _), n, t in zip(totals, sizes, targets)}
    plan_type = "source string, size long, take long, whole long, source_size long, target double"

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        name = group["source"].iloc[0]
        n, target = known[None if pd.isna(name) else name]
        whole = min(int(target // n), MOST_REPEATS) if n else 1
        take = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(), round(target - whole * n), seed)
        return pd.DataFrame({"source": group["source"], "size": group["size"], "take": take, "whole": whole,
                             "source_size": n, "target": target})

    plan = lengths.groupBy("source").applyInPandas(fit, plan_type)
    chosen = ranked.join(plan.withColumnsRenamed({"source": "_source", "size": "_size"}),
                         F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    return chosen.select("row.*", "source_size", "target",
                         (F.col("whole") + (F.col("rank") < F.col("take")).cast("long")).alias("repeats"))
