"""Periodic runs of words in whole texts, found in tiles of their own scale.

Periods are taken by octaves.  For each octave a text is cut into overlapping tiles around
anchors.  A long enough run has an anchor inside, so the words there agree with those one
period on, and tiles without such an agreement are left out at once.  The others are dealt over the cluster and solved alone: Z-functions
from the anchor to both sides give every period's stretch of agreeing words within the tile.
Stretches of one text and period that touch are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .words import split_words, text_batches

LEAST = 24  # words of a run
REPEATS = 3  # periods of a run
GRAM = 8  # an agreeing stretch has at least this many words on one side of its anchor
CELLS = 2_000_000  # pairs of anchor and period compared at once
RUNS = "array<struct<start: long, length: long, period: long>>"


def _octaves(longest: int) -> Iterator[tuple[int, int, int]]:
    """(shortest period, longest period, distance of anchors) for texts of up to ``longest`` words."""
    low = 1
    while REPEATS * low <= longest:
        high = GRAM if low < GRAM else 2 * low
        yield low, high - 1, max(2 * GRAM, 2 * low)
        low = high


def _grams(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the GRAM words from each place on; where the text ends before, a value of its own."""
    mixed = np.concatenate([codes.astype(np.uint64) + np.uint64(1), np.zeros(GRAM, np.uint64)])
    step = 1
    while step < GRAM:
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) ^ np.roll(mixed, -step) * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed ^= mixed >> np.uint64(29)
        step *= 2
    mixed = mixed[:len(codes)] | np.uint64(1)
    short = np.flatnonzero(np.arange(len(codes)) + GRAM > ends)
    mixed[short] = 2 * short.astype(np.uint64)
    return mixed


def _agreeing_anchors(grams: np.ndarray, anchors: np.ndarray, starts: np.ndarray, ends: np.ndarray, low: int,
                      high: int) -> np.ndarray:
    """Places in ``anchors`` where GRAM words before or after agree with those ``low`` to ``high`` words on."""
    periods, found = np.arange(low, high + 1), []
    step = max(1, CELLS // len(periods))
    for first in range(0, len(anchors), step):
        part = anchors[first:first + step]
        for side in (part, np.maximum(part - GRAM, 0)):
            later = np.minimum(side[:, None] + periods, len(grams) - 1)
            row, column = np.nonzero(grams[side][:, None] == grams[later])
            own = first + row
            inside = (side[row] + periods[column] < ends[own]) & (side[row] >= starts[own])
            found.append(own[inside])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _cut_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in text_batches([batch.column("text")]):
            if not texts:
                continue
            keys = batch.column("key").slice(done, len(texts))
            done += len(texts)
            codes, _, sizes = split_words(texts)
            codes, last = codes.astype(np.int32), np.cumsum(sizes)
            first = last - sizes
            grams = _grams(codes, np.repeat(last, sizes))
            for low, high, step in _octaves(int(sizes.max())):
                long = np.flatnonzero(sizes >= max(LEAST, REPEATS * low))
                count = -(-sizes[long] // step)
                owner = np.repeat(long, count)
                anchors = first[owner] + step * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
                hit = _agreeing_anchors(grams, anchors, first[owner], last[owner], low, high)
                if not len(hit):
                    continue
                at, owner = anchors[hit], owner[hit]
                begin, end = np.maximum(at - step, first[owner]), np.minimum(at + step + high, last[owner])
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(owner)), pa.array([low] * len(hit), pa.int32()), pa.array(at - first[owner]),
                     pa.array(at - begin, pa.int32()),
                     pa.array([codes[b:e].tobytes() for b, e in zip(begin, end)], pa.binary())],
                    ["key", "low", "anchor", "before", "words"])


def _z(words: list[int], count: int) -> list[int]:
    """For each of the first ``count`` places, how many words from there on agree with the beginning."""
    z, left, right, n = [len(words)] + [0] * (count - 1), 0, 0, len(words)
    for i in range(1, count):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


@lru_cache(maxsize=100_000)
def _smaller_periods(period: int) -> tuple[int, ...]:
    """``period`` divided by each of its prime factors."""
    found, rest, factor = [], period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            found.append(period // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return tuple(found + [period // rest] if rest > 1 else found)


def _stretches(words: list[int], before: int, low: int) -> Iterator[tuple[int, int, int]]:
    """(period, words before the anchor, words from it on) that agree with those one period later.

    A stretch that ends within the tile must make a whole run; one that reaches the edge
    may go on in the next tile.  Stretches with a smaller period are left out.
    """
    _, high, step = next(o for o in _octaves(REPEATS * low) if o[0] == low)
    top = min(high, len(words) - before - 1)
    if top < low:
        return
    after = _z(words[before:], top + 1)
    back = words[before + top - 1::-1] if before + top else []
    behind = _z(words[:before][::-1] + [-1] + back, before + 1 + top)[before + 1:]
    behind = [0, *behind[::-1]]  # by period
    for period in range(low, top + 1):
        right, left = min(after[period], step), min(behind[period], before)
        if not right or (right < step and left < step and right + left + period < max(LEAST, REPEATS * period)):
            continue
        if not any(behind[p] >= left and after[p] + p >= right + period for p in _smaller_periods(period)):
            yield period, left, right


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(key, period, anchor - left, anchor + right)
                 for key, low, anchor, before, words in zip(*(column.to_pylist() for column in batch.columns))
                 for period, left, right in _stretches(np.frombuffer(words, np.int32).tolist(), before, low)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in found], pa.string())] + [pa.array([f[i] for f in found], pa.int64()) for i in (1, 2, 3)],
            ["key", "period", "begin", "end"])


@F.arrow_udf(StringType())
def _without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    kept = []
    for text, own in zip(texts.to_pylist(), runs.to_pylist()):
        words = (text or "").encode().split()
        if own:
            keep = np.ones(len(words), bool)
            for run in own:
                keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        kept.append(b" ".join(words))
    return pa.array(kept, pa.binary()).cast(pa.string())


def find_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add the periodic runs of each whole text and the text without their repeats.

    A run is a stretch of words with smallest period q, at least three periods and 24
    words long, that cannot be made longer.  ``runs`` lists (start, length, period) by start, then
    period; ``collapsed`` joins the words by single spaces and leaves out what repeats the first
    period of a run.

    Null and empty texts have no runs and an empty ``collapsed``.  Copies of a text are solved once.
    Repeated rows stay, an empty table gives an empty result, and input columns named like the new
    ones are replaced.
    """
    key = F.md5(F.col(text).cast("binary"))
    tiles = (docs.select(key.alias("key"), F.col(text).alias("text"))
             .mapInArrow(_cut_tiles, "key string, low int, anchor long, before int, words binary")
             .groupBy("key", "low", "anchor").agg(F.first(F.struct("before", "words")).alias("tile"))
             .select("key", "low", "anchor", "tile.*"))
    found = tiles.mapInArrow(_solve_tiles, "key string, period long, begin long, end long").distinct()
    own = Window.partitionBy("key", "period").orderBy("begin", "end")
    reached = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (found.withColumn("new", (F.col("begin") > F.coalesce(reached, F.lit(-1))).cast("int"))
                 .withColumn("number", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("key", "period", "number").agg(F.min("begin").alias("start"), F.max("end").alias("end")))
    length = F.col("end") - F.col("start") + F.col("period")
    each = (stretches.select("key", "start", "period", length.alias("length"))
            .where((F.col("length") >= LEAST) & (F.col("length") >= REPEATS * F.col("period")))
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("_runs")))
    each = each.select(F.col("key").alias("_key"), F.transform(
        "_runs", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))
    ).alias("_runs"))
    joined = docs.join(each, key == F.col("_key"), "left").drop("_key")
    listed = F.coalesce("_runs", F.array().cast(RUNS))
    return joined.withColumn(runs, listed).withColumn(collapsed, _without_repeats(F.col(text), F.col(runs))).drop("_runs")
