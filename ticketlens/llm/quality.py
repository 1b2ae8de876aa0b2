"""Text quality by a factorisation machine over hashed words, structure statistics and metadata."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rules import ratios, rule_statistics
from .words import split_words, text_batches

BUCKETS = 1 << 16
N_STATISTICS = 8
WIDTH = BUCKETS + N_STATISTICS + 64  # words, statistics, steps of the text's length


def features(texts: list[str], lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Non-zero features as (row, column, value).

    Words: the root of a hashed word's share of the text, so that every text has
    length 1.  Statistics: the rules' ratios, distinct words and lines per word,
    squeezed into 0 to 1.  Metadata: the given length's power of two.
    """
    code, words, counts = split_words(texts)
    bucket = np.fromiter((crc32(w.encode()) % BUCKETS for w in words), np.int64, len(words))
    cell, n = np.unique(np.repeat(np.arange(len(texts)), counts) * BUCKETS + bucket[code], return_counts=True)
    row, every = cell // BUCKETS, np.arange(len(texts))
    numbers = rule_statistics(texts)
    share = np.column_stack([ratios(numbers), numbers[:, [8, 5]] / np.maximum(numbers[:, :1], 1)])
    share = share / (1 + share)
    known = np.array([n is not None for n in lengths], bool)
    step = np.array([int(n or 0).bit_length() for n in lengths], np.int64)[known]
    return (np.concatenate([row, np.repeat(every, N_STATISTICS), every[known]]),
            np.concatenate([cell % BUCKETS, BUCKETS + np.tile(np.arange(N_STATISTICS), len(texts)),
                            BUCKETS + N_STATISTICS + step]),
            np.concatenate([np.sqrt(n / counts[row]), share.ravel(), np.full(len(step), 0.3)]))


def sorted_features(texts: list[str], lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Columns and values of the features, text by text, and how many each text has.

    Few texts are taken apart at a time, since their words need far more memory than their features.
    """
    columns, values, sizes, at = [], [], [], 0
    for part in text_batches([pa.array(texts, pa.large_string())]):
        if part:
            row, column, value = features(part, lengths[at:at + len(part)])
            order = np.argsort(row, kind="stable")
            columns.append(column[order].astype(np.int32))
            values.append(value[order])
            sizes.append(np.bincount(row, minlength=len(part)))
            at += len(part)
    return np.concatenate(columns), np.concatenate(values), np.concatenate(sizes)


@dataclass
class FactorisationMachine:
    """Bias, linear weights and one low-rank vector for each feature."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def raw(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of n rows in linear time (half of squared sums less sums of squares), and the factors' sums."""
        part = self.factors[column] * value[:, None]
        sums = np.stack([np.bincount(row, part[:, f], n) for f in range(part.shape[1])], axis=1)
        squares = np.bincount(row, (part**2).sum(axis=1), n)
        linear = np.bincount(row, self.linear[column] * value, n)
        return self.bias + linear + 0.5 * ((sums**2).sum(axis=1) - squares), sums

    def score(self, texts: list[str], lengths: list[int]) -> np.ndarray:
        raw, _ = self.raw(*features(texts, lengths), len(texts))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_machine(texts: list[str], lengths: list[int], labels: np.ndarray, rank: int = 6, rounds: int = 12,
                rate: float = 0.15, shrink: float = 1e-5, seed: int = 0) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the log loss; both labels weigh the same in all."""
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(WIDTH), rng.normal(0, 0.02, (WIDTH, rank)))
    if not len(texts) or labels.min() == labels.max():
        model.bias = 4.0 if not len(texts) or labels[0] else -4.0
        return model
    column, value, sizes = sorted_features(texts, lengths)
    ends = np.append(0, np.cumsum(sizes))
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    seen, seen_linear, seen_bias = np.full((WIDTH, rank), 1e-3), np.full(WIDTH, 1e-3), 1e-3
    for _ in range(rounds):
        drawn = rng.permutation(len(texts))
        for at in range(0, len(texts), 64):
            part = drawn[at:at + 64]
            size = ends[part + 1] - ends[part]
            own = np.repeat(ends[part] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            r, c, x = np.repeat(np.arange(len(part)), size), column[own], value[own]
            raw, sums = model.raw(r, c, x, len(part))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[part]) * weight[part] / len(part)
            used, place = np.unique(c, return_inverse=True)
            slope = (error[r] * x)[:, None] * (sums[r] - model.factors[c] * x[:, None])
            by_factor = np.stack([np.bincount(place, slope[:, f]) for f in range(rank)], axis=1)
            by_factor += shrink * model.factors[used]
            by_linear = np.bincount(place, error[r] * x) + shrink * model.linear[used]
            seen[used] += by_factor**2
            seen_linear[used] += by_linear**2
            seen_bias += error.sum() ** 2
            model.factors[used] -= rate * by_factor / np.sqrt(seen[used])
            model.linear[used] -= rate * by_linear / np.sqrt(seen_linear[used])
            model.bias -= rate * error.sum() / np.sqrt(seen_bias)
    return model


def learn_quality(labelled: DataFrame, text: str = "text", length: str = "n_chars",
                  label: str = "quality") -> FactorisationMachine:
    """Fit on a bounded sample of labelled rows, which the driver gets.  Rows without a label are left out."""
    rows = labelled.where(F.col(label).isNotNull()).select(F.coalesce(text, F.lit("")), length, label).collect()
    return fit_machine([r[0] for r in rows], [r[1] for r in rows], np.array([r[2] for r in rows], np.float64))


def score_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text", length: str = "n_chars",
                  score: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that a text is good.

    Whole texts are scored in linear time.  A null text counts as empty and is
    scored by its statistics; a null length is no feature.  Repeated rows get the same
    score, an empty table stays empty, and an input column named ``score`` is replaced.
    """

    @F.arrow_udf("double")
    def scored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lengths in batches:
            done, at, sizes = [], 0, lengths.to_pylist()
            for part in text_batches([texts]):
                if part:
                    done.append(model.score(part, sizes[at:at + len(part)]))
                    at += len(part)
            yield pa.array(np.concatenate(done) if done else np.zeros(0))

    return docs.withColumn(score, scored(F.col(text), F.col(length)))
