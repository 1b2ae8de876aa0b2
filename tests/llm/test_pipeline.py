"""The whole corpus pipeline on odd rows and on empty tables."""

from __future__ import annotations

import corpus_pipeline
from ticketlens.llm.language import fit_field


def test_odd_rows_reach_their_sequences_once(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/odd").collect()
    known = {r[0] for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").where("trim(text) <> ''").select("doc_id").collect()}
    pieces = [piece for row in packed for piece in row["pieces"]]
    assert pieces and {p["doc_id"] for p in pieces} <= known
    assert all(len(r["ids"]) == 4 * r["n_tokens"] == 4 * sum(p["length"] for p in r["pieces"]) <= 4 * 2048 for r in packed)


def test_empty_tables_give_no_sequences(spark, data_root, scratch):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_numerals_are_no_letters_and_mixed_texts_are_certain():
    # Two languages made up for the test.
    one, two = "bala kala mala sala", "itri ostri umpri ektri"
    field = fit_field([f"{one} " * 30, f"{two} " * 30] * 20, ["aa", "bb"] * 20)
    names, score, sure = field.predict(["½ ² 12", " ".join([one] * 5 + [two] * 5)])
    assert names[0] == "und" and score[0] == sure[0] == 0
    assert 0.3 < score[1] < 0.7 < 0.8 < sure[1]
