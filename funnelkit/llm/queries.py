"""The corpus jobs over a folder of tables: each applies one operator to its whole table and digests the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.bpe import round_trip
from funnelkit.llm.chat import read_turns, unescape
from funnelkit.llm.cover_tree import near_duplicates
from funnelkit.llm.decontamination import find_overlaps, words_hit
from funnelkit.llm.html_text import extract_text, train_weights
from funnelkit.llm.language import identify_language, in_test_fold, train
from funnelkit.llm.ngram_join import similar_texts
from funnelkit.llm.pii import KINDS, personal_data
from funnelkit.llm.prefix_trie import joined_digests, prefix_trie
from funnelkit.llm.sharding import kd_shards
from funnelkit.llm.token_counts import count_tokens
from funnelkit.llm.vector_search import nearest_vectors
from funnelkit.session import read_table

TOKEN_LIMIT = 512


def vocab_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, vocab_file())
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: the number of tokens and digests of ids and decoded text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return round_trip(docs, vocab_file()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; the held-out quarter of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", in_test_fold("doc_id"))
    model = train(docs.where(~F.col("held_out")))
    found = identify_language(docs.drop("lang"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that it shares with benchmark items in runs of ten, and which items those are."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_overlaps(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", "overlap")
    items = F.col("overlap.items")
    return found.select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), words_hit(F.col("overlap.hits")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("overlap.hits") > 0).alias("contaminated"), F.col("overlap.longest").alias("longest_copy"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes that keep neighbouring ids, sizes and sources together."""
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.crc32("source").alias("source"))
    placed = kd_shards(rows, "doc_id", "size", [F.col("doc_id"), F.col("size"), F.col("source")], 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def digest_examples(examples: DataFrame) -> DataFrame:
    """Read formatted examples back: turns, trained text and size of each conversation."""
    turns = read_turns(F.col("text"))
    digest = F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
    reply = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.select(
        "conv_id", "example", F.length("text").cast("long").alias("chars"), reply.alias("reply"),
        F.when(F.col("whole"), F.struct(F.size(turns).cast("long").alias("n"), digest.alias("sha"))).alias("turns"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"]), "")
    out = read.groupBy("conv_id").agg(F.max("turns").alias("turns"), joined.alias("loss"), F.sum("chars").alias("formatted_chars"))
    return out.select("conv_id", F.col("turns.n").alias("n_turns"), F.col("turns.sha").alias("turns_sha256"),
                      F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def trie_nodes(talks: DataFrame) -> DataFrame:
    """All shared beginnings of conversations (see ``ordered_turns``), with a digest of the conversations that end there."""
    nodes, members = prefix_trie(talks)
    ended = joined_digests(members, "ends", "conv_id").withColumnRenamed("ends", "_ends")
    nothing = F.sha2(F.lit(""), 256)
    key = F.coalesce("ends", F.concat_ws(" ", F.lit("no end at the node"), "conv", "depth").cast("binary"))
    return nodes.join(ended, key == F.col("_ends"), "left").select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"), F.coalesce("sha256", nothing).alias("ends_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = extract_text(pages, train_weights(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates (same label, cosine of 0.98 or more) of every embedding, and which one of it to keep."""
    found = near_duplicates(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to: at least 80% of five-word shingles in common."""
    return similar_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind of those of known form, all spans as ``kind:start:end``, and how many
    of them only their context gave away."""
    found = personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    every = F.concat("formed", "learned")
    of_kind = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    by_kind = F.concat(*[F.sort_array(of_kind(every, k)) for k in KINDS])
    counts = [F.size(of_kind("formed", k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("formed")), 256).alias("base_sha256"), written(by_kind).alias("spans"),
                        F.size("learned").cast("long").alias("n_learned"))
