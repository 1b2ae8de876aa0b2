"""From raw documents to packed training sequences: quality, language, near duplicates, mixture, packing.

Every stage takes the documents that the one before kept, as a written table, and all
but the last return documents with their columns unchanged.
Null and empty texts have no words and leave with the language stage at the latest.  Repeated rows are near
duplicates of each other, so one stays.  Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import queries
from ticketlens.llm.language import learn_languages, predict_language
from ticketlens.llm.mixing import mix_sources
from ticketlens.llm.near_duplicates import drop_near_duplicates
from ticketlens.llm.packing import pack_sequences
from ticketlens.llm.quality import learn_quality, score_quality
from ticketlens.session import fresh_dir

GOOD = 0.7
SURE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose probability of good quality is under 0.7."""
    model = learn_quality(queries.quality_sample(spark, base_dir))
    return score_quality(docs, model, score="_score").where(F.col("_score") >= GOOD).drop("_score")


def keep_known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose words are of no known language with a certainty of half."""
    field = learn_languages(queries.language_sample(queries.documents(spark, base_dir)))
    named = predict_language(docs, field, lang="_lang", score="_score", certainty="_sure")
    return named.where(F.col("_sure") >= SURE).drop("_lang", "_score", "_sure")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of copies and near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents by source weights 5, 2, 1 in turn; one that the mix takes several times has as many rows."""
    sized = docs.withColumn("_size", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    taken = mix_sources(sized, lambda place: (5, 2, 1)[place % 3], size="_size").where("repeats > 0")
    return taken.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the mixture's tokens into sequences of 2048."""
    return pack_sequences(docs, queries.byte_bpe(), end_id=1, length=2048)


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_language),
    ("near duplicates", keep_one_of_each),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``base_dir``; each result is written and read again."""
    docs = queries.documents(spark, base_dir)
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
