"""Steps that several corpus operators share: reading documents, size-checked joins, keeping rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.session import materialize, run_folder

#: A table of keys is sent whole to every executor only up to this many rows (about 16 bytes each).
BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id and the text, as ``id`` and ``text``; a missing text counts as empty."""
    return docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table under the cluster's shared checkpoint folder and read it back."""
    return materialize(df, f"{run_folder(df.sparkSession, 'corpus')}/{name}")


@contextmanager
def stored_by(df: DataFrame, name: str, key: str) -> Iterator[DataFrame]:
    """Like ``store``, with rows in buckets of ``key``: joins on it shuffle the other side only.

    Spark keeps the buckets in its catalog, so the table has an entry there until the block ends.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    # As many buckets as a shuffle has partitions; with fewer, Spark would shuffle both sides.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", f"{run_folder(spark, 'corpus')}/{name}").saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def small_side(keys: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``keys`` (a stored table) marked for broadcast if it has at most ``rows`` rows, else as it is.

    Beyond the bound the join shuffles both sides, and adaptive execution splits skewed keys.
    """
    return F.broadcast(keys) if keys.count() <= rows else keys


def keep_rows(docs: DataFrame, kept: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, all columns, whose id is in the stored one-column table ``kept``.

    Rows that share an id are one document: they stay or go together. A null id matches a null id.
    """
    kept = small_side(kept.toDF("__kept_id"))
    return docs.join(kept, docs[id_column].eqNullSafe(kept["__kept_id"]), "left_semi")
