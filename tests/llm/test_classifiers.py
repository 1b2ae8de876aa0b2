"""Language, rule and quality models: brute-force statistics, held-out accuracy and odd rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens.llm.language import posteriors
from ticketlens.llm.quality import FactorisationMachine, features, sorted_features
from ticketlens.llm.queries import (held_out, language_labels, language_sample, quality_sample, quality_scores,
                                    rule_verdicts)
from ticketlens.llm.language import learn_languages, predict_language
from ticketlens.llm.quality import learn_quality, score_quality
from ticketlens.llm.rules import apply_rules, learn_rules, rule_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made up for the tests: repeats, symbols, blanks of several kinds and no words at all.
TEXTS = ["", " \t\n", "a b c a b c d", "one", "x y x y x y", "same line\nsame line\n\n\nother #*$%&|<>\nsame line", "é\x85ü\xa0ß\x1cq r",
         "a b c\nd e f\n" * 40, "word " * 20_000]


def counted(text: str) -> list[int]:
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_rule_statistics_match_a_plain_count():
    assert rule_statistics(TEXTS)[:, :5].tolist() == [counted(t) for t in TEXTS]


def test_posteriors_match_all_paths():
    rng = np.random.default_rng(5)
    counts, move = np.array([3, 0, 4, 1]), rng.random((2, 2)) + 0.1
    emission = rng.random((8, 2)) + 0.1
    got, at = posteriors(emission, counts, move), 0
    for n in counts:
        want = np.zeros((n, 2))
        for path in product(range(2), repeat=int(n)):
            weight = np.prod([emission[at + i, s] for i, s in enumerate(path)] + [move[a, b] for a, b in zip(path, path[1:])])
            for i, s in enumerate(path):
                want[i, s] += weight
        if n:
            assert np.allclose(got[at:at + n], want / want.sum(axis=1, keepdims=True))
        at += n


def test_machine_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 3)))
    x = np.array([0, 0.5, 0, 1.5, 0, 0, 0.2, 0, 1])
    pairs = sum(model.factors[i] @ model.factors[j] * x[i] * x[j] for i in range(9) for j in range(i))
    raw, _ = model.raw(np.zeros(9, int), np.arange(9), x, 1)
    assert raw[0] == pytest.approx(0.3 + model.linear @ x + pairs)


def test_languages_held_out(spark, data_root):
    base = f"{data_root}/sf0.01"
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = [r for r in language_labels(spark, base).collect() if r["held_out"]]
    assert len(rows) > 100
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in rows]) > 0.97


def test_languages_of_many_long_texts_are_predicted_a_few_texts_at_a_time(spark):
    """Made-up texts of 400,000 characters: a task holds the words of about a million characters at once."""

    class Field:
        def predict(self, texts):
            held = np.full(len(texts), float(sum(map(len, texts))))
            return ["x"] * len(texts), held, held

    texts = spark.range(9).repartition(1).select(F.repeat(F.lit("word "), 80_000).alias("text"))
    assert {r["score"] for r in predict_language(texts, Field()).collect()} == {800_000.0, 400_000.0}


def test_features_of_many_texts_are_those_of_each_text():
    texts = TEXTS * 12  # over a million characters, so they are taken apart in several lists
    lengths = [None if i % 5 == 0 else i for i in range(len(texts))]
    column, value, sizes = sorted_features(texts, lengths)
    start = 0
    for text, length, size in zip(texts, lengths, sizes):
        _, want, numbers = features([text], [length])
        assert column[start:start + size].tolist() == want.tolist() and value[start:start + size] == pytest.approx(numbers)
        start += size
    assert start == len(column) == len(value)


def test_quality_held_out(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = [r for r in quality_scores(spark, base).collect() if r["held_out"] and r["doc_id"] in labels]
    good = [r["predicted"] for r in rows if labels[r["doc_id"]] == 1]
    bad = [r["predicted"] for r in rows if labels[r["doc_id"]] == 0]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.05


def test_rules_keep_good_and_drop_bad(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{base}/labels.parquet").where(held_out()).collect()}
    rows = [r for r in rule_verdicts(spark, base).collect() if r["doc_id"] in labels and not r["base_failed"]]
    assert np.mean([r["kept"] for r in rows if labels[r["doc_id"]] == 1]) > 0.98
    assert np.mean([r["kept"] for r in rows if labels[r["doc_id"]] == 0]) < 0.1


def test_odd_rows(spark, data_root):
    base = f"{data_root}/odd"
    rows = [(i, t, None if i % 2 else len(t), "clash", 1.0) for i, t in enumerate(TEXTS)] + [(None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kept string, score double")
    field = learn_languages(language_sample(spark.read.parquet(f"{base}/documents.parquet")))
    sample = quality_sample(spark, base)
    forest, model = learn_rules(sample), learn_quality(sample)
    named = predict_language(docs, field).collect()
    assert [r["lang_pred"] for r in named if not re.search(r"[^\W\d_]", r["text"] or "")] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in named) and len(named) == len(rows)
    judged = apply_rules(docs, forest).collect()
    assert all(r["kept"] is False for r in judged if r["n_words"] < 50) and len(judged) == len(rows)
    assert all(0 <= r["score"] <= 1 for r in score_quality(docs, model).collect())
    none = docs.where("false")
    assert not predict_language(none, field).count() + apply_rules(none, forest).count() + score_quality(none, model).count()


def test_models_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string, n_chars long, lang string, quality int")
    one = spark.createDataFrame([(1, "a text", 6)], "doc_id long, text string, n_chars long")
    assert predict_language(one, learn_languages(none)).first()["lang_pred"] == "und"
    assert apply_rules(one, learn_rules(none)).first()["base_failed"]
    assert score_quality(one, learn_quality(none)).first()["score"] > 0.7
