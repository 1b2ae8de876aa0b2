"""Language of code-switched text: a linear-chain conditional random field labels every word.

Emissions come from hashed features of a word: affixes, character n-grams and
the word itself (the lexicon).  Learned transitions carry the context from word to
word; forward-backward gives each word's posterior, whose mean names the text's language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import split_words, text_batches

SLOTS = 1 << 17
# Fractions, superscripts and other numerals count as word characters, but are no letters.
NUMERALS = "".join(c for c in map(chr, range(0x1F200)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
NOT_LETTERS = re.compile(rf"[^\w\n]|[\d_{NUMERALS}]")
UNKNOWN = "und"
START, END = 2, 3


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features as (word, slot).  Words without a letter have none; case and other characters don't count."""
    letters = NOT_LETTERS.sub("", "\n".join(words).lower()).split("\n") if words else []
    length = np.fromiter(map(len, letters), np.int64, len(letters))
    rows, slots = [], []
    for width in sorted({int(n - 1).bit_length() for n in np.unique(length) if n}):
        own = np.flatnonzero((length > 0) & (np.ceil(np.log2(np.maximum(length, 1))) == width))
        size = 2**width
        grid = np.array([letters[i] for i in own], f"U{size}").view(np.uint32).reshape(len(own), size)
        c = np.zeros((len(own), size + 2), np.uint32)
        c[:, 0], c[:, 1:-1] = START, grid
        n = length[own]
        c[np.arange(len(own)), n + 1] = END
        whole = np.zeros(len(own), np.uint32)
        for order in range(1, 5):
            if order > c.shape[1]:
                break
            h = np.full((len(own), c.shape[1] - order + 1), order * 0x9E3779B1 & 0xFFFFFFFF, np.uint32)
            for k in range(order):
                h = (h ^ c[:, k:c.shape[1] - order + 1 + k]) * np.uint32(0x01000193)
            h ^= h >> np.uint32(15)
            h *= np.uint32(0x85EBCA6B)
            row, at = np.nonzero(np.arange(h.shape[1]) + order <= n[:, None] + 2)
            rows.append(own[row])
            slots.append(h[row, at] >> np.uint32(15))
        for k in range(c.shape[1]):
            whole = np.where(k < n + 2, (whole ^ c[:, k]) * np.uint32(0x01000193) + np.uint32(k), whole)
        rows.append(own)
        slots.append((whole * np.uint32(0x85EBCA6B)) >> np.uint32(15))
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(slots).astype(np.int64)


def posteriors(emission: np.ndarray, counts: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Forward-backward over many sequences at once.

    ``emission`` (words, labels) holds factors over 0, the sequences one after the
    other; ``move`` the factors of transitions.  Every step works on all sequences
    that are still running.
    """
    order = np.argsort(-counts, kind="stable")
    length = counts[order]
    first = (np.cumsum(counts) - counts)[order]
    forward = np.empty_like(emission)
    running = np.searchsorted(-length, -np.arange(int(length.max(initial=0))), "left")
    alpha = np.ones((len(order), emission.shape[1]))
    for t, n in enumerate(running.tolist()):
        alpha = (alpha[:n] @ move if t else alpha[:n]) * emission[first[:n] + t]
        alpha /= alpha.sum(axis=1, keepdims=True)
        forward[first[:n] + t] = alpha
    beta = np.ones((len(order), emission.shape[1]))
    for t in range(len(running) - 2, -1, -1):
        n = int(running[t + 1])
        at = first[:n] + t
        beta[:n] = (beta[:n] * emission[at + 1]) @ move.T
        beta[:n] /= beta[:n].sum(axis=1, keepdims=True)
        forward[at] *= beta[:n]
    return forward / forward.sum(axis=1, keepdims=True)


@dataclass
class LanguageField:
    """Labels, feature weights (slot, label) and log transition weights (label, label)."""

    labels: list[str]
    weight: np.ndarray
    move: np.ndarray

    def emissions(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log emission of each distinct word, and whether it has a letter."""
        row, slot = word_features(words)
        size = np.bincount(row, minlength=len(words))
        total = np.stack([np.bincount(row, self.weight[slot, k], len(words)) for k in range(len(self.labels))], axis=1)
        return total / np.sqrt(np.maximum(size, 1))[:, None], size > 0

    def label_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's posterior (words, labels), whether it has a letter, and each text's number of words."""
        code, words, counts = split_words(texts)
        score, lettered = self.emissions(words)
        factor = np.exp(np.clip(score - score.max(axis=1, keepdims=True), -20, 0)) if len(words) else score
        return posteriors(factor.astype(np.float32)[code], counts, np.exp(self.move).astype(np.float32)), lettered[code], counts

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's language, its mean posterior over the words with letters, and the mean of each word's best."""
        if not self.labels:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        posterior, lettered, counts = self.label_words(texts)
        owner = np.repeat(np.arange(len(texts)), counts)[lettered]
        sums = np.stack([np.bincount(owner, posterior[lettered, k], len(texts)) for k in range(len(self.labels))], axis=1)
        n = np.bincount(owner, minlength=len(texts))
        best = sums.argmax(axis=1)
        score = np.clip(sums[np.arange(len(texts)), best] / np.maximum(n, 1), 0, 1)
        sure = np.bincount(owner, posterior[lettered].max(axis=1), len(texts)) / np.maximum(n, 1)
        return [self.labels[b] if k else UNKNOWN for b, k in zip(best.tolist(), n.tolist())], score, np.clip(sure, 0, 1)


def fit_field(texts: list[str], languages: list[str], window: int = 48, span: int = 12, rounds: int = 3,
              rate: float = 0.2, seed: int = 0) -> LanguageField:
    """Fit on texts in one language each.

    Their words are cut into spans of random length, which are shuffled and
    joined to windows; so the field learns to switch between languages, and how rarely.
    """
    labels = sorted(set(languages))
    k = len(labels)
    field = LanguageField(labels, np.zeros((SLOTS, k)), np.zeros((k, k)))
    code, words, counts = split_words(texts)
    if k < 2 or len(code) < window:
        return field
    rng = np.random.default_rng(seed)
    label = np.repeat([labels.index(x) for x in languages], counts)
    row, slot = word_features(words)
    size = np.bincount(row, minlength=len(words))
    begin = np.cumsum(size) - size
    slot = slot[np.argsort(row, kind="stable")]
    seen, seen_move = np.full((SLOTS, k), 1e-2), np.full((k, k), 1e-2)
    for _ in range(rounds):
        cuts = np.unique(np.append(np.cumsum(rng.geometric(1 / span, 2 * len(code) // span + 2)), [0, len(code)]))
        cuts = cuts[cuts <= len(code)]
        parts = rng.permutation(len(cuts) - 1)
        n = np.diff(cuts)[parts]
        drawn = np.repeat(cuts[parts] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        drawn = drawn[:len(drawn) // window * window].reshape(-1, window)
        for at in range(0, len(drawn), 64):
            own = drawn[at:at + 64]
            used, place = np.unique(code[own].ravel(), return_inverse=True)
            m = size[used]
            features = slot[np.repeat(begin[used] - (np.cumsum(m) - m), m) + np.arange(m.sum())]
            by = np.repeat(np.arange(len(used)), m)
            scale = 1 / np.sqrt(np.maximum(m, 1))
            score = np.stack([np.bincount(by, field.weight[features, j], len(used)) for j in range(k)], axis=1)
            score *= scale[:, None]
            emission = np.exp(score - score.max(axis=1, keepdims=True))[place].reshape(*own.shape, k)
            want, move = np.eye(k)[label[own]], np.exp(field.move)
            error, moves = _expected(emission, move)
            slope = np.stack([np.bincount(place, (error - want)[:, :, j].ravel(), len(used)) for j in range(k)], axis=1)
            slope = (slope * scale[:, None])[by] / len(own)
            touched, where = np.unique(features, return_inverse=True)
            step = np.stack([np.bincount(where, slope[:, j]) for j in range(k)], axis=1)
            seen[touched] += step**2
            field.weight[touched] -= rate * step / np.sqrt(seen[touched])
            step = (moves - np.einsum("bti,btj->ij", want[:, :-1], want[:, 1:])) / len(own)
            seen_move += step**2
            field.move -= rate * step / np.sqrt(seen_move)
    return field


def _expected(emission: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posteriors of windows (window, word, label) and the expected number of each transition."""
    forward, backward = np.empty_like(emission), np.ones_like(emission)
    for t in range(emission.shape[1]):
        now = (forward[:, t - 1] @ move if t else 1) * emission[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(emission.shape[1] - 2, -1, -1):
        now = (backward[:, t + 1] * emission[:, t + 1]) @ move.T
        backward[:, t] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    pair = forward[:, :-1, :, None] * move * (emission * backward)[:, 1:, None, :]
    return both / both.sum(axis=2, keepdims=True), (pair / pair.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageField:
    """Fit on a bounded sample of rows with text and language, which the driver gets."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang).collect()
    return fit_field([r[0] for r in rows], [r[1] for r in rows])


def predict_language(docs: DataFrame, field: LanguageField, text: str = "text", lang: str = "lang_pred",
                     score: str = "score", certainty: str | None = None) -> DataFrame:
    """Add each whole text's language and its score (0 to 1, the words' mean posterior).

    ``certainty`` names a further column: how sure the field is of each word's language on average,
    which stays high where a text changes between languages.

    A text that is null, empty or without letters gets ``und`` and 0.  Repeated rows
    get the same result, an empty table stays empty, and input columns with the names
    of the new ones are replaced.
    """

    @F.arrow_udf("lang string, score double, sure double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, scores = [], [np.zeros((2, 0))]
        for texts in text_batches(batches):
            if texts:
                found, *numbers = field.predict(texts)
                names += found
                scores.append(np.stack(numbers))
                continue
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), *map(pa.array, np.concatenate(scores, axis=1))],
                                             names=["lang", "score", "sure"])
            names, scores = [], [np.zeros((2, 0))]

    new = {lang: "lang", score: "score"} | ({certainty: "sure"} if certainty else {})
    taken = {name.lower() for name in new}
    found = docs.select(*[c for c in docs.columns if c.lower() not in taken], predicted(F.col(text)).alias("_found"))
    return found.select("*", *[F.col(f"_found.{own}").alias(name) for name, own in new.items()]).drop("_found")
