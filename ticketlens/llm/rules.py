"""Quality rules: an isolation forest over rule statistics, with a threshold from labelled rows."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import split_words, text_batches

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
MARKS = re.compile(r"[!?.,;:]")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OTHERS = ("n_lines", "n_upper", "n_marks", "n_distinct")


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A code from 0 for each distinct pair."""
    return np.unique(a * (b.max(initial=0) + 1) + b, return_inverse=True)[1]


def rule_statistics(texts: list[str]) -> np.ndarray:
    """A row of :data:`COUNTS` and :data:`OTHERS` for each text."""
    code, _, counts = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    out = np.zeros((len(texts), len(COUNTS) + len(OTHERS)), np.int64)
    out[:, 0] = counts
    if len(code) >= 3:
        same = owner[2:] == owner[:-2]
        window = _pairs(_pairs(_pairs(code[:-2], code[1:-1]), code[2:])[same], owner[2:][same])
        twice = np.flatnonzero(same)[np.bincount(window)[window] > 1] if len(window) else window
        repeated = np.zeros(len(code), bool)
        for step in range(3):
            repeated[twice + step] = True
        out[:, 4] = np.bincount(owner[repeated], minlength=len(texts))
    out[:, 8] = np.bincount(np.unique(owner * (code.max(initial=0) + 1) + code) // (code.max(initial=0) + 1),
                            minlength=len(texts)) if len(code) else 0
    for i, text in enumerate(texts):
        lines = [line for line in text.split("\n") if line.strip(BLANKS)]
        out[i, 1] = len(text) - sum(map(text.count, BLANKS))
        out[i, 2] = sum(map(text.count, SYMBOLS))
        out[i, 3] = len(lines) - len(set(lines))
        out[i, 5:8] = len(lines), len(UPPER.findall(text)), len(MARKS.findall(text))
    return out


def ratios(statistics: np.ndarray) -> np.ndarray:
    """What the forest splits on: the counts in relation to the text's length, which itself is no anomaly."""
    n, chars, symbols, dup, repeat, lines, upper, marks, _ = statistics.astype(np.float64).T
    words = np.maximum(n, 1)
    return np.stack([chars / words, symbols / words, dup / np.maximum(lines, 1), repeat / words,
                     upper / np.maximum(chars, 1), marks / words], axis=1)


def base_failed(statistics: np.ndarray) -> np.ndarray:
    """Under 50 words, or over half of them in windows of three words that occur twice or more."""
    return (statistics[:, 0] < 50) | (100 * statistics[:, 4] > 50 * statistics[:, 0])


def _usual_depth(n: float) -> float:
    """Mean path length of an unsuccessful search among n points."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else max(0.0, n - 1.0)


def beyond(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far each statistic lies outside its usual range, in widths of that range, on a log scale."""
    return np.log1p(np.maximum(np.maximum(low - points, points - high), 0) / np.maximum(high - low, 0.01))


@dataclass
class IsolationForest:
    """Trees as arrays (tree, node): the feature (-1: leaf), the value to split at, the path length of a leaf."""

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray
    usual: float
    low: np.ndarray
    high: np.ndarray
    threshold: float = 1.0

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """0 to 1; short paths give high values."""
        points = beyond(points, self.low, self.high)
        total = np.zeros(len(points))
        every = np.arange(len(points))
        for feature, value, path in zip(self.feature, self.value, self.path):
            node = np.zeros(len(points), np.int64)
            while (inner := feature[node] >= 0).any():
                down = 2 * node + 1 + (points[every, feature[node]] >= value[node])
                node = np.where(inner, down, node)
            total += path[node]
        return 2 ** (-total / len(self.feature) / self.usual)


def fit_forest(points: np.ndarray, usual: np.ndarray, trees: int = 100, sample: int = 64,
               seed: int = 0) -> IsolationForest:
    """Random splits over samples of the given points, measured against the range of the ``usual`` ones."""
    rng = np.random.default_rng(seed)
    bounds = np.quantile(usual, [0.002, 0.998], axis=0)
    points = beyond(points, *bounds)
    sample = min(sample, len(points))
    depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
    size = 2 ** (depth + 1) - 1
    feature, value, path = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
    for t in range(trees):
        todo = [(0, 0, points[rng.choice(len(points), sample, replace=False)])]
        while todo:
            node, level, held = todo.pop()
            low, high = (held.min(axis=0), held.max(axis=0)) if len(held) else (np.zeros(1), np.zeros(1))
            varied = np.flatnonzero(high > low)
            if level == depth or len(held) <= 1 or not len(varied):
                path[t, node] = level + _usual_depth(len(held))
                continue
            f = rng.choice(varied)
            cut = rng.uniform(low[f], high[f])
            feature[t, node], value[t, node] = f, cut
            right = held[:, f] >= cut
            todo += [(2 * node + 1, level + 1, held[~right]), (2 * node + 2, level + 1, held[right])]
    return IsolationForest(feature, value, path, max(_usual_depth(sample), 1.0), *bounds)


def calibrate(forest: IsolationForest, good: np.ndarray, bad: np.ndarray, keep: float = 0.998) -> IsolationForest:
    """Set the threshold between good and bad points, so that at least ``keep`` of the good ones stay below it."""
    a, b = np.sort(forest.anomaly(good)), np.sort(forest.anomaly(bad))
    floor = a[min(len(a) - 1, int(np.ceil(keep * len(a))) - 1)] if len(a) else 1.0
    cuts = np.unique(np.concatenate([[floor, 1.0], b[b > floor]]))
    right = np.searchsorted(a, cuts, "right") / max(len(a), 1) - np.searchsorted(b, cuts, "right") / max(len(b), 1)
    forest.threshold = float(cuts[np.argmax(right)])
    return forest


def learn_rules(labelled: DataFrame, text: str = "text", label: str = "quality") -> IsolationForest:
    """Fit the forest on a bounded sample of labelled rows and set its threshold between good and bad ones.

    The driver gets the sample's texts.  Rows that fail the base rules take no part.
    Without good rows, nothing is anomalous.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(F.coalesce(text, F.lit("")), label).collect()
    statistics = rule_statistics([r[0] for r in rows])
    good = np.array([r[1] == 1 for r in rows], bool)
    points, passed = ratios(statistics), ~base_failed(statistics)
    if not (good & passed).any():
        return fit_forest(np.zeros((2, points.shape[1])), np.zeros((2, points.shape[1])))
    forest = fit_forest(points[passed], points[good & passed])
    return calibrate(forest, points[good & passed], points[~good & passed])


def apply_rules(docs: DataFrame, forest: IsolationForest, text: str = "text") -> DataFrame:
    """Add the statistics, ``base_failed``, ``anomaly`` (0 to 1) and ``kept`` to every row.

    ``base_failed``: under 50 words, or over half of the words in three-word windows
    that occur twice or more.  ``kept``: not failed and not above the forest's
    threshold.  A null or empty text has no words and fails.  Repeated rows stay, an
    empty table stays empty, and input columns with the new names are replaced.
    """
    kind = pa.struct([(c, pa.int64()) for c in COUNTS] + [("anomaly", pa.float64())])

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", anomaly double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        done = []
        for texts in text_batches(batches):
            if texts:
                done.append(rule_statistics(texts))
                continue
            all_rows = np.concatenate(done) if done else np.zeros((0, len(COUNTS) + len(OTHERS)), np.int64)
            columns = [pa.array(all_rows[:, i]) for i in range(len(COUNTS))]
            yield pa.StructArray.from_arrays([*columns, pa.array(forest.anomaly(ratios(all_rows)))], fields=list(kind))
            done = []

    added = (*COUNTS, "base_failed", "anomaly", "kept")
    judged = docs.select(*[c for c in docs.columns if c not in added], judge(F.col(text)).alias("_judged"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (judged.select("*", "_judged.*").drop("_judged").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= forest.threshold)))
