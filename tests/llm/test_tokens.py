"""Token counts, token-id files and packing against direct encoding, with odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticketlens.llm import pfor
from ticketlens.llm.packing import pack_sequences
from ticketlens.llm.token_counts import count_tokens
from ticketlens.llm.token_files import read_token_files, write_token_files
from ticketlens.llm.tokenizer import Encoder, load_tokenizer
from ticketlens.session import fresh_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Texts made up for the tests: blanks of every kind, special strings, no spaces at all.
TEXTS = ["", None, " ", "a  b   c\n\n d \n  e", "\t x  y \r\n z  ", "It's <|endoftext|> here <|endoftext|>", "x" * 5000,
         "Größe, 42 % … 漢字 😀 end ", "same text", "same text", "one two three " * 3000, "\n \n\n  \n x", "a\x1c b  c"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def direct(tokenizer, text) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 9 else 8, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(None, "no key", "clash")], "doc_id long, text string, n_tokens string").repartition(3)


def test_pieces_give_the_ids_of_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr("ticketlens.llm.tokenizer.SEGMENT_CHARS", 50)
    own = Encoder(load_tokenizer(PATH))
    assert own.safe
    assert [ids.tolist() for ids in own.encode(TEXTS)] == [direct(tokenizer, text) for text in TEXTS]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_encode_whole_texts(name):
    own = Encoder(load_tokenizer(os.path.join(os.path.dirname(PATH), name)))
    two, none = own.encode(["two words", None])
    assert not own.safe and len(two) >= 2 and not len(none)


def test_counts(docs, tokenizer):
    for row in count_tokens(docs, load_tokenizer(PATH), limit=5).collect():
        n = len(direct(tokenizer, row["text"]))
        assert (row["n_tokens"], row["over_limit"]) == (n, n > 5)
        assert row["n_bytes"] == len((row["text"] or "").encode())


def test_blocks_round_trip_and_random_access():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0), np.array([7]), np.full(300, 2**32 - 1), rng.integers(0, 50_257, 1000),
                np.where(rng.random(5000) < 0.02, 2**31, rng.integers(5, 9, 5000))):
        data = pfor.pack(ids.astype(np.uint32))
        assert pfor.unpack(data).tolist() == ids.tolist()
        assert pfor.unpack(data, 130, 270).tolist() == ids[130:270].tolist()


def test_outliers_do_not_widen_a_block():
    ids = np.arange(128, dtype=np.uint32) % 4
    ids[5] = 50_000
    assert len(pfor.pack(ids)) < 80


def test_token_files_round_trip(spark, docs, tokenizer):
    path = fresh_dir(spark, "test-token-files")
    write_token_files(docs, path, load_tokenizer(PATH), end_id=2)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    at = 0
    for row in rows:
        assert row["start"] == at
        at += row["n_tokens"]
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in docs.collect()), key=lambda k: (k is not None, k))
    want = sorted(direct(tokenizer, r["text"]) + [2] for r in docs.collect())
    assert sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in rows) == want


def test_every_id_is_packed_once(spark, docs, tokenizer):
    packed = pack_sequences(docs.where("doc_id <> 8"), load_tokenizer(PATH), end_id=1, length=64, open_windows=3).collect()
    whole = {r["doc_id"]: direct(tokenizer, r["text"]) + [1] for r in docs.collect()}
    got = {}
    assert len({r["sequence_id"] for r in packed}) == len(packed)
    for row in packed:
        ids, at = np.frombuffer(row["ids"], "<u4").tolist(), 0
        assert len(ids) == row["n_tokens"] <= 64
        for p in row["pieces"]:
            assert p["offset"] == at and p["doc_tokens"] == len(whole[p["doc_id"]])
            got.setdefault(p["doc_id"], []).append((p["start"], ids[at:at + p["length"]]))
            at += p["length"]
        assert at == len(ids)
    assert {k: [i for _, part in sorted(v) for i in part] for k, v in got.items()} == {
        k: v for k, v in whole.items() if k not in (8, None)}
    assert sum(64 - r["n_tokens"] for r in packed) < 0.05 * 64 * len(packed)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert count_tokens(none, load_tokenizer(PATH)).count() == 0
    assert pack_sequences(none, load_tokenizer(PATH), end_id=1).count() == 0
    path = fresh_dir(spark, "test-token-files")
    write_token_files(none, path, load_tokenizer(PATH), end_id=2)
    assert read_token_files(spark, path).count() == 0


def test_checksum_is_unsigned_and_little_endian(spark):
    data = np.array([1, 70_000], "<u4").tobytes()
    row = spark.createDataFrame([(bytearray(data),)], "ids binary").selectExpr("crc32(ids) AS c").first()
    assert row["c"] == zlib.crc32(data)
