"""From raw documents to training tokens: the stages and their order.

Each stage takes the documents that the one before it kept, and its result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.bpe import round_trip
from funnelkit.llm.decontamination import remove_contaminated
from funnelkit.llm.language import UNKNOWN, identify_language, train
from funnelkit.llm.ngram_join import keep_one_of_each
from funnelkit.llm.pii import personal_data, redact
from funnelkit.llm.queries import vocab_file
from funnelkit.session import fresh_dir, read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letters, which have no language; fill in languages that are missing.

    If no document names its language, there is nothing to learn from and languages stay null.
    """
    found = identify_language(docs, train(docs), to="_found").withColumn("_found", F.nullif(F.col("_found.lang"), F.lit(UNKNOWN)))
    kept = found.where(F.col("_found").isNotNull() | F.col("text").rlike(r"\p{L}"))
    return kept.withColumn("lang", F.coalesce("lang", "_found")).drop("_found")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy ten or more words in a row from a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = personal_data(docs).select("doc_id", F.concat("formed", "learned").alias("_spans")).where(F.size("_spans") > 0)
    marked = docs.join(found, "doc_id", "left").withColumn("text", redact(F.col("text"), F.col("_spans")))
    return marked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    coded = round_trip(docs.select("doc_id", "lang", "source", "text"), vocab_file(), back="_back")
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), (F.col("_back") == F.col("text")).alias("intact"))


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is a table in a new folder below ``spark.checkpoint.dir``."""
    folder, docs = fresh_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
