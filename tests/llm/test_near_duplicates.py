"""Near-duplicate classes against a comparison of all pairs, and the alignment against plain dynamic programming."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ticketlens.llm.components import components
from ticketlens.llm.near_duplicates import (aligned_similarity, aligned_words, drop_near_duplicates, joining_links,
                                            label_near_duplicates, possible_pairs, shared_words, word_bins)


def plain_alignment(a, b) -> int:
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    return row[-1]


def made_up(rng, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def edited(rng, words: list[str], edits: int) -> list[str]:
    """``words`` with some replaced by up to two made-up ones."""
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = made_up(rng, rng.randint(0, 2))
    return words


def test_alignment_matches_plain_dynamic_programming():
    rng = random.Random(4)
    found = 0
    for _ in range(60):
        words = [w.encode() for w in rng.choices(made_up(rng, 40), k=rng.randint(1, 300))]
        other = [w if isinstance(w, bytes) else w.encode() for w in edited(rng, words, rng.randint(0, len(words) // 3))]
        want = plain_alignment(words, other)
        assert aligned_words(words, other, 300) == want
        share = want / max(len(words), len(other))
        found += share >= 0.8
        assert aligned_similarity(words, other, 0.8) == (pytest.approx(share) if share >= 0.8 else 0.0)
    assert 20 < found < 60
    assert aligned_similarity([], [], 0.8) == aligned_similarity([b"a"], [], 0.8) == 0.0


def test_word_counts_leave_out_no_pair_that_is_alike():
    """Made-up texts of few different words: most pairs are left out unaligned, and none that would reach 0.8."""
    rng = random.Random(6)
    stock = made_up(rng, 60)
    texts = [rng.choices(stock, k=rng.randint(60, 90)) for _ in range(40)]
    texts += [edited(rng, text, 8) for text in texts[:20]]
    rows = pd.DataFrame({"key": range(60), "words": map(len, texts), "label": [i % 50 for i in range(60)],
                         "bins": [word_bins(" ".join(text)) for text in texts]})
    words = [[w.encode() for w in text] for text in texts]
    alike = {(i, j) for i in range(60) for j in range(i + 1, 60) if i % 50 != j % 50 and aligned_similarity(words[i], words[j], 0.8)}
    for i in range(60):
        for j in range(i):
            assert plain_alignment(words[i], words[j]) <= shared_words(Counter(words[i]), Counter(words[j]))
    among = possible_pairs(rows, None, 0.8)
    between = possible_pairs(rows[:30], rows[30:], 0.8)
    assert len(alike) >= 20 and alike <= set(zip(among["a"], among["b"])) and len(among) < 400
    assert {(i, j) for i, j in alike if i < 30 <= j} <= set(zip(between["a"], between["b"]))
    assert not len(possible_pairs(rows[:1], None, 0.8)) and (among["a_label"] != among["b_label"]).all()


def test_a_word_repeated_very_often_does_not_make_texts_alike():
    """Made-up texts that share 500 of 800 words, all the same one: no pair can reach 0.8."""
    rng = random.Random(7)
    texts = [" ".join(made_up(rng, 300) + ["again"] * 500) for _ in range(12)]
    rows = pd.DataFrame({"key": range(12), "words": 800, "label": range(12), "bins": [word_bins(text) for text in texts]})
    assert not len(possible_pairs(rows, None, 0.8))
    assert len(possible_pairs(rows, None, 0.6)) == 66


def test_links_of_a_crowded_bucket_grow_with_its_texts_and_not_with_its_pairs():
    """Made-up texts: 60 near copies of one original have 1,770 pairs alike, and 59 links join them all."""
    rng = random.Random(9)
    original = made_up(rng, 100)
    texts = [" ".join(edited(rng, original, 4)) for _ in range(60)] + [" ".join(made_up(rng, 100)) for _ in range(20)]
    rows = pd.DataFrame({"words": [len(text.split()) for text in texts], "label": [b"%d" % i for i in range(80)], "text": texts,
                         "band": 1, "values": [np.array([i, 0]) for i in range(80)]})
    for links in (joining_links(rows, None, 0.8), joining_links(rows[:1], rows[1:60], 0.8)):
        assert len(links) == 59 and {*links["a"], *links["b"]} == {b"%d" % i for i in range(60)}
    met_before = rows.assign(values=[np.array([7, 0])] * 80)
    assert not len(joining_links(met_before, None, 0.8))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, chains of near copies, a shared passage in unlike texts, and odd rows."""
    rng = random.Random(8)
    texts, passage = [], made_up(rng, 40)
    for group in range(12):
        words = made_up(rng, 150)
        for copy in range(1 if group % 3 else 9):
            texts.append(" ".join(words))
            if copy % 3 == 1:
                texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(150)] = f"edit{copy}"
    texts += [" ".join(made_up(rng, 60) + passage) for _ in range(20)] + ["", "", None, None, " \n", "two words", "two words", "two word"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash"), (None, "only a text without an id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, class_size string").repartition(4)


def test_classes_match_all_pairs(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    words = [(t or "").encode().split() for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if aligned_similarity(words[i], words[j], 0.8):
                root[find(i)] = find(j)
    want = {}
    for i, row in enumerate(rows):
        want.setdefault(find(i), []).append(row)
    want = sorted(sorted(map(str, members)) for members in want.values())
    got = {}
    for r in label_near_duplicates(docs).collect():
        alone = r["text"] is None or not r["text"].split()
        got.setdefault((r["class_id"], r["text"] if r["class_id"] is None or alone else ""), []).append((r["doc_id"], r["text"]))
    assert sorted(sorted(map(str, members)) for members in got.values()) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(want)


def test_near_copies_are_found_among_many_texts_that_share_a_passage(spark):
    """Made-up texts: 150 hold one long passage, 30 of them have a near copy, and 80 more are edits of one original."""
    rng = random.Random(2)
    passage, original = made_up(rng, 90), made_up(rng, 150)
    unlike = [made_up(rng, 45) + passage for _ in range(150)]
    near = [edited(rng, text, 8) for text in unlike[:30]]
    copies = [original] + [edited(rng, original, 12) for _ in range(80)]
    texts = [" ".join(words) for words in unlike + near + copies]
    got = {r["doc_id"]: r["class_id"] for r in label_near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {i: i for i in range(150)} | {150 + i: i for i in range(30)} | {180 + i: 180 for i in range(81)}


def test_near_copies_that_meet_in_crowded_buckets_alone_are_found(spark):
    """Made-up texts: 150 hold one long passage; 30 have a near copy that shares no other five words in a row with them."""
    rng = random.Random(3)
    passage = made_up(rng, 90)
    own = [made_up(rng, 45) for _ in range(150)]
    near = [[word if at % 2 else made_up(rng, 1)[0] for at, word in enumerate(words)] for words in own[:30]]
    texts = [" ".join(words + passage) for words in own + near]
    got = {r["doc_id"]: r["class_id"] for r in label_near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {i: i for i in range(150)} | {150 + i: i for i in range(30)}


def test_one_text_stays_of_near_copies_that_meet_in_crowded_buckets_alone(spark):
    """Made-up texts: 60 hold one long passage, and 20 of them have a near copy."""
    rng = random.Random(5)
    passage = made_up(rng, 90)
    own = [made_up(rng, 45) for _ in range(60)]
    near = [[word if at % 2 else made_up(rng, 1)[0] for at, word in enumerate(words)] for words in own[:20]]
    docs = spark.createDataFrame([(i, " ".join(words + passage)) for i, words in enumerate(own + near)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in drop_near_duplicates(docs).collect()) == list(range(60))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}


def test_nothing_to_compare(spark, docs):
    assert label_near_duplicates(docs.where("false")).count() == 0
    assert label_near_duplicates(docs.where("text IS NULL")).count() == 2


def test_long_texts_use_a_narrow_band():
    words = [b"w%d" % i for i in range(50_000)]
    assert aligned_similarity(words, [b"new"] + words[:100] + words[200:] + [b"end"], 0.8) > 0.99
    assert aligned_similarity(words, words[::-1], 0.8) == 0.0
