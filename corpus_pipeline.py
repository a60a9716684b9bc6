"""From raw documents to encoded training text, stage by stage.

Every stage takes the documents that the stage before it kept, and what it drops is gone for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import decontaminate, exact_dedup, language_id, piece_codec, similar_texts
from barlytics.llm.tables import read_table, store


def keep_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without text in any language go."""
    return language_id.drop_undetermined(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each component of near copies stays: 80 % of their five-word sequences are shared."""
    return similar_texts.drop_near_copies(docs, words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that consist of benchmark passages to one word in twenty or more go."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as vocabulary pieces: doc_id, pieces, restored."""
    return piece_codec.encode(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_language),
    ("exact_copies", keep_one_copy),
    ("near_copies", keep_one_near_copy),
    ("benchmark", keep_uncontaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each result is stored and read again by the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name)
    return docs
