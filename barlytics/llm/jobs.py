"""One job per corpus operator: (spark, tables_dir) -> DataFrame over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.llm import (decontaminate, exact_dedup, hard_negatives, katz, language_id, lexical_search, licenses, mixing,
                           piece_codec, repeats, similar_texts, token_counts, training_order)
from barlytics.llm.tables import read_table


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and the digest of its text."""
    found = exact_dedup.exact_copies(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words and benchmark items that it shares with the benchmark."""
    found = decontaminate.shared_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"))


#: The longest text, in tokens, that a training sequence holds whole.
TOKEN_LIMIT = 4096


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its size in bytes and tokens."""
    found = token_counts.token_counts(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def piece_encoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, and whether they decode to the same text."""
    found = piece_codec.encode(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.size("pieces").cast("long").alias("n_pieces"), "pieces", "restored")


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the near-copy component that it belongs to."""
    found = similar_texts.similar_texts(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def held_out(share: int, rest: int):
    """Whether a document is kept from training: the checksum of its id leaves ``rest`` when divided by ``share``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == rest


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_id.identify(docs, language_id.train(docs, ~held_out(4, 2)))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out(4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


#: Another key gives another training order.
ORDER_KEY = 20240229


def training_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token shards in training order."""
    return training_order.training_shards(read_table(spark, tables_dir, "documents"), ORDER_KEY)


def license_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licence notices in its text."""
    return licenses.license_notices(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def repeated_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what is left of it without strings that also stand elsewhere."""
    found = repeats.repeated_spans(read_table(spark, tables_dir, "documents"))
    length = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, x: a + x)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", (length("ends") - length("starts")).alias("n_removed"),
                        F.size("starts").cast("long").alias("n_spans"), "kept_sha256")


def text_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under single words and word pairs, learned from four fifths of the corpus."""
    found = katz.score_texts(read_table(spark, tables_dir, "documents"), ~held_out(5, 1))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: Weights of the sources in order of their names, over and over.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that a weighted mix of all sources takes of it."""
    docs = read_table(spark, tables_dir, "documents")
    # One row per source, sorted in one task.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS) + 1).cast("int"))
    found = mixing.mix_sources(docs, docs.select("source").distinct().withColumn("weight", weight))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "passes", "last_words")


def hard_negatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. One label in seven is moved on by one, as a test of wrong labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read_table(spark, tables_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)


def document_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    index = lexical_search.build_index(read_table(spark, tables_dir, "documents"))
    found = lexical_search.search(index, read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
