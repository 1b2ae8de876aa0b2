"""Exact SentencePiece encoding and decoding, without the library's encoder.

Merge-type models join the neighbouring symbols whose union has the best score,
again and again.  The same ids are found from left to right: an Aho-Corasick
automaton lists the longest piece at every position, a piece may follow another only if
merging the two texts anew gives just these two pieces, and where nothing fits, the search
goes back to a shorter piece.  A field of failed positions keeps any from being tried twice.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokenizer import SAFE_CUT, TokenizerFile

SPACE = "▁"  # stands for a space in pieces
LETTER, OTHER = r"[^\W\d_¹²³]", r"[\W\d_¹²³]"
SEGMENT_CHARS = 1_000_000
REMEMBERED = 500_000  # chunks and pairs of pieces


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each_byte", _each_byte)


class PieceModel:
    """A merge-type SentencePiece model with byte fallback and plain text (no normalisation but the space before it)."""

    def __init__(self, file: TokenizerFile):
        from sentencepiece import sentencepiece_model_pb2
        model = sentencepiece_model_pb2.ModelProto.FromString(file.content)
        how, kinds = model.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback
                or how.precompiled_charsmap or how.remove_extra_whitespaces or not how.escape_whitespaces
                or model.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError(f"{file.name} is not a merge-type model of plain text with byte fallback")
        self.prefix = " " if how.add_dummy_prefix else ""
        self.pieces = [p.piece for p in model.pieces]
        self.scores = [p.score for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if any(c not in self.ids for piece in self.ids for c in piece):
            raise ValueError(f"{file.name} has pieces with characters that are no pieces")
        if any(p.type == kinds.USER_DEFINED for p in model.pieces) or any(
                re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError(f"{file.name} has pieces that cross spaces or are never merged")
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.surface = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in model.pieces]
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.silent = {i for i, p in enumerate(model.pieces) if p.type == kinds.CONTROL}
        for i, p in enumerate(model.pieces):
            if p.type == kinds.UNKNOWN:
                self.surface[i] = (model.trainer_spec.unk_surface or " ⁇ ").encode()
        if "\n" in self.ids:
            raise ValueError(f"{file.name} has pieces with line breaks")
        # A chunk begins with its spaces.  Blanks that no piece holds stand alone, and letters are kept
        # apart from other characters where no piece has both.
        apart = "".join(c for c in "\t\n\v\f\r" if c not in self.ids)
        mixed = re.compile(f"{LETTER}{OTHER}|(?!{SPACE}){OTHER}{LETTER}")
        if any(map(mixed.search, self.ids)):
            self.chunk = re.compile(f"[{apart}]| *[^ {apart}]+| +")
        else:
            self.chunk = re.compile(f" *{LETTER}+|[{apart}]| *(?:(?![ {apart}]){OTHER})+| +")
        self.found = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.found.add_word(piece, (len(piece) - 1, i))
        self.found.make_automaton()
        self.shorter = [next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), -1)
                        for piece in self.pieces]
        by_score = sorted(self.ids, key=lambda piece: -self.scores[self.ids[piece]])
        self.rank = {piece: place for place, piece in enumerate(by_score)}
        self.fitting: dict[int, bool] = {}
        self.sizes = list(map(len, self.pieces))
        self.blanks = {c: np.array([self.bytes[b] for b in c.encode()], "<i4").tobytes() for c in apart}
        self.known = dict(self.blanks)

    def merge(self, text: str) -> list[int]:
        """Ids of a short text by merging the best pair of neighbours, the first of equals, until none is left."""
        parts, rank = list(text), self.rank
        while True:
            best, at = len(rank), -1
            for i in range(len(parts) - 1):
                place = rank.get(parts[i] + parts[i + 1], best)
                if place < best:
                    best, at = place, i
            if at < 0:
                return [self.ids[part] for part in parts]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, before: int, piece: int) -> bool:
        """Whether ``piece`` may follow ``before`` (-1: begin): merging their joined text gives both back."""
        if len(self.fitting) >= REMEMBERED:
            self.fitting.clear()
        own = [piece] if before < 0 else [before, piece]
        fits = self.merge("".join([self.pieces[i] for i in own])) == own
        self.fitting[before * len(self.pieces) + piece] = fits
        return fits

    def _encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        """The ids of each chunk.  The chunks are searched as one text, with line breaks between them."""
        text = "\n".join([*chunks, ""]).replace(" ", SPACE)
        longest = [-1] * len(text)
        for end, (back, i) in self.found.iter(text):  # by ascending end, so the longest is the last
            longest[end - back] = i
        fitting, sizes, shorter, n = self.fitting, self.sizes, self.shorter, len(self.pieces)
        ids, cuts, failed, first = [], [0], bytearray(len(text)), 0  # ids before ``first`` stay
        at, before, piece = 0, -1, longest[0]
        while at < len(text):
            if longest[at] < 0:  # no piece begins here
                if text[at] == "\n":
                    cuts.append(len(ids))
                else:
                    ids += [self.bytes[b] for b in text[at].encode()]
                at, before, first = at + 1, -1, len(ids)
                piece = longest[at] if at < len(text) else -1
                continue
            while piece >= 0:
                end = at + sizes[piece]
                if not failed[end]:
                    fits = fitting.get(before * n + piece)
                    if self._fits(before, piece) if fits is None else fits:
                        break
                piece = shorter[piece]
            if piece >= 0:
                ids.append(piece)
                at, before, piece = end, piece, longest[end]
            else:
                failed[at] = 1
                last = ids.pop()
                at, before, piece = at - sizes[last], ids[-1] if len(ids) > first else -1, shorter[last]
        data = np.array(ids, "<i4").tobytes()
        return (data[4 * start:4 * end] for start, end in zip(cuts, cuts[1:]))

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of a whole text.  Long texts are taken in segments that end before a space after a word."""
        if not text:
            return np.zeros(0, np.int32)
        text, start, ids = self.prefix + text.replace(SPACE, " "), 0, []
        while start < len(text):
            cut = SAFE_CUT.search(text, start + SEGMENT_CHARS)
            end = cut.start() if cut else len(text)
            chunks = self.chunk.findall(text, start, end)
            found = list(map(self.known.get, chunks))
            if None in found:
                if len(self.known) > REMEMBERED:
                    self.known = dict(self.blanks)
                new = list({c for c, f in zip(chunks, found) if f is None})
                self.known.update(zip(new, self._encode_chunks(new)))
                found = [self.known[c] if f is None else f for c, f in zip(chunks, found)]
            ids += found
            start = end
        return np.frombuffer(b"".join(ids), "<i4")

    def decode(self, ids: list[int]) -> str:
        """The text of ids.  Bytes that are no UTF-8 each give the replacement character."""
        stretches = [ids] if self.silent.isdisjoint(ids) else [
            list(part) for silent, part in groupby(ids, self.silent.__contains__) if not silent]
        text = "".join([b"".join(map(self.surface.__getitem__, part)).decode(errors="each_byte") for part in stretches])
        begun = self.prefix and text and self.pieces[stretches[0][0]].startswith(SPACE)
        return text[1:] if begun else text


@lru_cache(maxsize=1)
def piece_model(file: TokenizerFile) -> PieceModel:
    """One model per worker process; it lives on over tasks."""
    return PieceModel(file)


def _lists(each: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, each)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int32), *each]))


def encode_pieces(docs: DataFrame, file: TokenizerFile, text: str = "text", ids: str = "ids",
                  decoded: str | None = None) -> DataFrame:
    """Add the SentencePiece ids of each whole text as ``ids``, without begin or end ids.

    With ``decoded``, the text that the ids stand for is added in the same pass.  A null or
    empty text has no ids.  Repeated rows stay, an empty table gives an empty result, and input
    columns named like the new ones are replaced.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(file)
        for batch in batches:
            each = [model.encode(value.as_py()) for value in batch]
            back = [model.decode(own.tolist()) if decoded else None for own in each]
            yield pa.StructArray.from_arrays([_lists(each), pa.array(back, pa.string())], ["ids", "decoded"])

    both = docs.withColumn("_coded", coded(F.col(text)))
    added = {ids: F.col("_coded.ids")} | ({decoded: F.col("_coded.decoded")} if decoded else {})
    return both.withColumns(added).drop("_coded")


def decode_pieces(docs: DataFrame, file: TokenizerFile, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that stored ``ids`` stand for as ``decoded``; null or no ids give an empty text."""

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(file)
        for batch in batches:
            yield pa.array([model.decode(own.as_py() or []) for own in batch], pa.string())

    return docs.withColumn(decoded, text_of(F.col(ids)))
