"""Encode texts with a public tokenizer file inside Spark tasks.

The file's content travels with the task, so executors need no copy of it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A byte-level tokenizer never joins a space to the visible character before
# it, so a text may be cut there without changing its ids.  Without blanks
# before spaces, that is every space.
SAFE_CUT = re.compile(r"(?<=\S)(?= )")
SPACE_AFTER_BLANK = re.compile(r"\s ")

SEGMENT_CHARS = 1_000_000
BATCH_CHARS = 8_000_000
MEMORY_BYTES = 80_000_000  # of each of two generations


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's content: ``.json`` for tokenizers, ``.model`` for sentencepiece."""

    name: str
    content: bytes


def load_tokenizer(path: str) -> TokenizerFile:
    with open(path, "rb") as f:
        return TokenizerFile(os.path.basename(path), f.read())


def _cuts_are_safe(config: dict) -> bool:
    pre = config.get("pre_tokenizer") or {}
    plain = all(not (t["single_word"] or t["lstrip"] or t["rstrip"]) and not re.search(r"\s", t["content"])
                for t in config.get("added_tokens", []))
    return (pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
            and not config.get("normalizer") and not config.get("truncation") and plain)


class Encoder:
    """Texts to ids, in batches.

    Where cuts are safe, a batch is split at them and only its distinct pieces
    are encoded; their ids are remembered for later batches, up to a memory bound.
    """

    def __init__(self, file: TokenizerFile):
        self.memory: dict[str, bytes] = {}  # by the text after a piece's leading space
        self.older: dict[str, bytes] = {}  # the generation before; what is met again moves up
        self.held = 0
        self.safe = False
        if file.name.endswith(".model"):
            from sentencepiece import SentencePieceProcessor
            model = SentencePieceProcessor(model_proto=file.content)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task owns one core
            from tokenizers import Tokenizer
            model = Tokenizer.from_str(file.content.decode())
            model.no_truncation()
            model.no_padding()
            config = json.loads(file.content)
            self.safe = _cuts_are_safe(config)
            self._encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            if self.safe:
                self.width = np.zeros(model.get_vocab_size() + 1, np.int64)  # bytes of each token
                for token, i in config["model"]["vocab"].items():
                    self.width[i] = len(token)
                for token in config["added_tokens"]:
                    self.width[token["id"]] = len(token["content"].encode())

    def _learn(self, words: list[str]) -> None:
        """Encode new pieces (given without their leading space), many in one string where they stay apart."""
        joined = [w for w in words if w and w == w.strip()]
        apart = [w for w in words if w != w.strip() or not w]
        for at in range(0, len(joined), 500):
            part = joined[at:at + 500]
            ids = np.array(self._encode([" " + " ".join(part)])[0], np.uint32)
            ends = np.cumsum([len(w.encode()) + 1 for w in part])
            reached = np.cumsum(self.width[ids])
            cuts = np.searchsorted(reached, ends) + 1
            if not np.array_equal(reached[np.minimum(cuts - 1, len(ids) - 1)], ends):
                apart += part
                continue
            data, start = ids.astype("<u4").tobytes(), 0
            for word, end in zip(part, (4 * cuts).tolist()):
                self.memory[word] = data[start:end]
                start = end
        for word, ids in zip(apart, self._encode([" " + w for w in apart])):
            self.memory[word] = np.array(ids, "<u4").tobytes()
        self.held += sum(map(len, words)) + 200 * len(words)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and how many belong to each text."""
        if not self.safe:
            each = self._encode(texts)
            return np.array([i for ids in each for i in ids], np.uint32), np.array([len(ids) for ids in each], np.int64)
        if self.held > MEMORY_BYTES:
            self.older, self.memory, self.held = self.memory, {}, 0
        loose = [bool(SPACE_AFTER_BLANK.search(t)) for t in texts]
        pieces = pc.split_pattern(pa.array(["" if x else t for x, t in zip(loose, texts)], pa.large_string()), " ")
        if any(loose):
            pieces = pa.array([[p[bool(i):] for i, p in enumerate(SAFE_CUT.split(t))] if x else own
                               for x, t, own in zip(loose, texts, pieces.to_pylist())], pa.large_list(pa.large_string()))
        counts = np.diff(pieces.offsets.to_numpy())
        heads = np.cumsum(counts) - counts
        coded = pieces.flatten().dictionary_encode()
        code, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
        first = [words[i] for i in code[heads]]  # these have no leading space
        code[heads] = len(words) + np.arange(len(texts))
        known = list(map(self.memory.get, words))
        if None in known:
            new = [w for w, k in zip(words, known) if k is None]
            again = [(w, k) for w, k in zip(new, map(self.older.get, new)) if k is not None]
            self.memory.update(again)
            self.held += 200 * len(again)
            self._learn([w for w in new if w not in self.memory] if again else new)
            known = list(map(self.memory.__getitem__, words))
        known += [np.array(ids, "<u4").tobytes() for ids in self._encode(first)]
        values = np.frombuffer(b"".join(known), "<u4")
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        place, n = (np.cumsum(size) - size)[code], size[code]
        at = np.repeat(place - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return values[at], np.add.reduceat(n, heads)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Each text's ids as uint32; a null text has none."""
        kept = []
        for batch in _batches(texts, SEGMENT_CHARS if self.safe else None):
            ids, n = self._ids([segment for segment, _ in batch])
            ends = np.cumsum(n)
            for (_, last), start, end in zip(batch, (ends - n).tolist(), ends.tolist()):
                kept.append(ids[start:end])
                if last:
                    yield np.concatenate(kept) if len(kept) > 1 else kept[0]
                    kept = []


def _batches(texts: Iterable[str | None], longest: int | None) -> Iterator[list[tuple[str, bool]]]:
    """(segment, is its text's last) in lists of balanced size; longer texts are cut where it is safe."""
    held, size = [], 0
    for text in texts:
        text, start = text or "", 0
        while start is not None:
            cut = SAFE_CUT.search(text, start + longest) if longest and len(text) - start > longest else None
            segment = text[start:cut.start()] if cut else text[start:]
            if held and size + len(segment) > BATCH_CHARS:
                yield held
                held, size = [], 0
            held.append((segment, cut is None))
            size += len(segment)
            start = cut.start() if cut else None
    if held:
        yield held


@lru_cache(maxsize=2)
def encoder(file: TokenizerFile) -> Encoder:
    """One encoder per worker process and file; it lives on over tasks."""
    return Encoder(file)
