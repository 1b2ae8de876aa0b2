"""Named jobs ``(spark, base_dir) -> DataFrame`` over the text tables below a folder.

The tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from .language import learn_languages, predict_language
from .mixing import mix_sources
from .near_duplicates import label_near_duplicates
from .neighbours import nearest_neighbours
from .packing import pack_sequences
from .pieces import encode_pieces
from .quality import learn_quality, score_quality
from .rules import apply_rules, learn_rules
from .runs import find_runs
from .search import build_index, search_index
from .sharding import interleave_shards
from .token_counts import count_tokens
from .token_files import read_token_files, write_token_files
from .tokenizer import load_tokenizer
from .words import bounded_sample

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def byte_bpe():
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE))


def piece_bpe():
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_BPE))


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as packed token-id files, read them back and report each document's place and checksum."""
    path = fresh_dir(spark, "token-files")
    write_token_files(documents(spark, base_dir), path, byte_bpe(), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens and report every piece's place and checksum."""
    packed = pack_sequences(documents(spark, base_dir), byte_bpe(), end_id=1, length=2048)
    return (packed.select("sequence_id", "ids", F.explode("pieces").alias("piece"))
            .select("piece.doc_id", "piece.start", "piece.length",
                    F.expr("crc32(substring(ids, CAST(piece.offset * 4 + 1 AS INT), CAST(piece.length * 4 AS INT)))")
                    .alias("ids_crc32"), "piece.doc_tokens", "sequence_id", "piece.offset"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return count_tokens(documents(spark, base_dir), byte_bpe()).select("doc_id", "n_bytes", "n_tokens", "over_limit")

def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents' words by source weights 5, 2, 1 in turn and report how many words each document gives."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = documents(spark, base_dir).select("doc_id", "source", words.alias("size"))
    mixed = mix_sources(sized, lambda place: (5, 2, 1)[place % 3])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def mixture_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into 24 shards that each hold the sources' mixture, with row counts at most one apart."""
    digests = documents(spark, base_dir).select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return interleave_shards(digests, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, by their ids, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_sample(spark: SparkSession, base_dir: str, most: int = 2000) -> DataFrame:
    """Texts with a quality label: about ``most`` of each label, none held out."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    drawn = bounded_sample(labels.where(~held_out()), "quality", most)
    return documents(spark, base_dir).join(F.broadcast(drawn), "doc_id").limit(4 * most)


def language_sample(docs: DataFrame, most: int = 300) -> DataFrame:
    """About ``most`` texts of each language, none held out."""
    return bounded_sample(docs.where(~held_out() & F.col("text").isNotNull()).select("doc_id", "text", "lang"), "lang", most)


def language_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from a sample of those whose language is known."""
    docs = documents(spark, base_dir)
    field = learn_languages(language_sample(docs))
    return predict_language(docs, field).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it passes the base rules and the isolation forest."""
    forest = learn_rules(quality_sample(spark, base_dir))
    return apply_rules(documents(spark, base_dir), forest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that a document is of good quality, learned from a sample of labelled ones."""
    model = learn_quality(quality_sample(spark, base_dir))
    return score_quality(documents(spark, base_dir), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of copies and near copies (0.8 of their words aligned) that every document belongs to."""
    return label_near_duplicates(documents(spark, base_dir)).select("doc_id", "class_id", "class_size")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, "vec_id % 100 = 0", k=10)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the one with most repeats, and checksums of all runs and of the rest."""
    found = find_runs(docs)
    runs = F.col("runs")
    # Runs go by start, then period, so the first of equals stays.
    most = F.aggregate(runs, F.get(runs, 0), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), most.alias("most"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item, from an index of all documents."""
    path = fresh_dir(spark, "text-index")
    build_index(documents(spark, base_dir), path)
    return search_index(spark, path, spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet"), k=20)


# The same ranking as one DuckDB statement.
RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
  SELECT 'd' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'q', item_id, text FROM benchmark),
words AS (
  SELECT kind, id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts),
counts AS (SELECT kind, id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT id AS doc_id, sum(tf)::BIGINT AS n FROM counts WHERE kind = 'd' GROUP BY id),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
normal AS (SELECT doc_id, 75 + (25 * n * docs) // terms AS m FROM lengths, total),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, total WHERE kind = 'd' GROUP BY term, docs),
scores AS (
  SELECT q.id AS item_id, doc_id, sum(q.tf * w * ((1000000000 * d.tf) // (1000 * d.tf + 12 * m)))::BIGINT AS score
  FROM counts q JOIN weights USING (term) JOIN counts d ON d.kind = 'd' AND d.term = q.term JOIN normal ON doc_id = d.id
  WHERE q.kind = 'q' GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20"""


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and the checksum of the text they decode to."""
    coded = encode_pieces(documents(spark, base_dir), piece_bpe(), decoded="decoded")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
