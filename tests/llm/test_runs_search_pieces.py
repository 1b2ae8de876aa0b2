"""Periodic runs, ranked search and SentencePiece coding against plain versions, with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from ticketlens.llm import search
from ticketlens.llm.pieces import PieceModel, decode_pieces, encode_pieces
from ticketlens.llm.queries import RANKED_DOCUMENTS_SQL, ranked_documents
from ticketlens.llm.runs import find_runs
from ticketlens.llm.search import build_index, search_index
from ticketlens.llm.words import small_batches
from ticketlens.llm.tokenizer import load_tokenizer
from ticketlens.session import fresh_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(draw: random.Random) -> str:
    """Random words, periodic stretches and few-letter noise, one after the other."""
    words = []
    for _ in range(draw.randint(1, 5)):
        period = [draw.choice("abcdefgh"[:draw.randint(1, 8)]) for _ in range(draw.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 33, 40]))]
        words += draw.choice([(period * 200)[:draw.randint(10, 200)], [draw.choice("ab") for _ in range(40)],
                              [str(draw.random()) for _ in range(30)]])
    return draw.choice([" ", "\n", " \t "]).join(words)


def test_runs_are_those_of_trying_every_period(spark):
    draw = random.Random(5)
    texts = [made_up_text(draw) for _ in range(150)] + ["x " * 3000 + "y", "", None, " ", "a b c"]
    rows = [(i, text, "clash") for i, text in enumerate(texts + texts[:3])] + [(None, texts[0], None)]
    got = find_runs(spark.createDataFrame(rows, "doc_id long, text string, RUNS string").repartition(5)).collect()
    assert len(got) == len(rows) and got[0].__fields__ == ["doc_id", "text", "runs", "collapsed"]
    for row in got:
        words = (row["text"] or "").split()
        expected = plain_runs(words)
        assert [tuple(run) for run in row["runs"]] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_an_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "text string")).count() == 0


def plain_ranking(docs: dict, query: str, k: int) -> list[tuple[int, int]]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    counts = {i: Counter(terms(text)) for i, text in docs.items() if terms(text)}
    total = sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    scores = {}
    for i, own in counts.items():
        m = 75 + 25 * sum(own.values()) * len(counts) // total
        scores[i] = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                        for t in terms(query) if t in own)
    return sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda r: (-r[1], r[0]))[:k]


@pytest.mark.parametrize("cells", [7, 500_000])
def test_search_ranks_as_scoring_every_document(spark, monkeypatch, cells):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 3)
    monkeypatch.setattr(search, "CELLS", cells)
    draw = random.Random(2)
    words = ["Haus", "haus", "ÉTÉ", "été", "a1", "b", "漢字", "x", "y_z", "½"]
    docs = {i: " ".join(draw.choices(words, k=draw.choice([1, 3, 10, 40]))) for i in range(200)}
    docs |= {200: None, 201: "", 202: "...", 203: docs[5], 204: docs[5]}
    queries = {1: "HAUS, a1 a1", 2: "été ½", 3: None, 4: "unknown", 5: "b x y z 漢字 " * 5, 6: "", 7: "x"}
    path = fresh_dir(spark, "index")
    build_index(spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, n int").repartition(4), path)
    got = search_index(spark, path, spark.createDataFrame(list(queries.items()), "item_id long, text string"), k=10).collect()
    for item, query in queries.items():
        own = sorted((r["rank"], r["doc_id"], r["score"]) for r in got if r["item_id"] == item)
        assert own == [(i + 1, *row) for i, row in enumerate(plain_ranking(docs, query, 10))]


def test_search_of_nothing(spark):
    path = fresh_dir(spark, "index")
    build_index(spark.createDataFrame([], "doc_id long, text string"), path)
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_index(spark, path, some).count() == 0
    assert search_index(spark, path, some.limit(0)).count() == 0


def test_ranked_documents_match_their_sql(spark, data_root):
    base = f"{data_root}/sf0.001"
    db = duckdb.connect()
    for name in ("documents", "benchmark"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{base}/{name}.parquet'")
    assert sorted(map(tuple, ranked_documents(spark, base).collect())) == sorted(db.execute(RANKED_DOCUMENTS_SQL).fetchall())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_piece_ids_are_those_of_the_library(library, monkeypatch):
    monkeypatch.setattr("ticketlens.llm.pieces.SEGMENT_CHARS", 30)
    monkeypatch.setattr("ticketlens.llm.pieces.REMEMBERED", 500)
    own, draw = PieceModel(load_tokenizer(MODEL)), random.Random(4)
    letters, pieces = "abcdefgh  ▁\n\t éßж漢😀ﬁ½019.,'-theinganderonst\x00", [p.replace("▁", " ") for p in own.ids]
    for turn in range(6000):
        text = "".join(draw.choices(letters if turn % 2 else pieces, k=draw.randint(0, 25)))
        ids = own.encode(text).tolist()
        assert ids == library.encode(text)
        assert own.decode(ids) == library.decode(ids)
        some = [draw.choice([draw.randint(0, 258), draw.randint(0, 31999)]) for _ in range(draw.randint(0, 6))]
        assert own.decode(some) == library.decode(some)


def test_piece_columns(spark, library):
    texts = [None, "", " ", "a  b", "same", "same", "word " * 20000, "é\n\n  x"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, IDS string")
    file = load_tokenizer(MODEL)
    coded = decode_pieces(encode_pieces(docs.repartition(3), file), file)
    assert coded.columns == ["doc_id", "text", "ids", "decoded"]
    at_once = encode_pieces(docs, file, decoded="decoded")
    assert sorted(map(str, at_once.collect())) == sorted(map(str, coded.collect()))
    for row in coded.collect():
        assert row["ids"] == library.encode(row["text"] or "") and row["decoded"] == library.decode(row["ids"])
    assert encode_pieces(docs.limit(0), file).count() == 0


def test_wide_rows_are_read_in_small_batches(spark):
    names = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    before = [spark.conf.get(name) for name in names]
    with small_batches(spark, 7):
        assert [spark.conf.get(name) for name in names] == ["7", "7"]
    assert [spark.conf.get(name) for name in names] == before
