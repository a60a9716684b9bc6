"""Loading uploaded bar files into a bars table, once per file.

Layout under the target folder::

    bars/batch=<id>/    typed bars of the files that passed
    status/batch=<id>/  one status row per file of the batch (rejected files
                        keep their status and detail: the quarantine list)

A batch's status rows are written last and act as its commit mark: readers
only see bars of batches that have status rows. A batch replaces its own two
folders, so one that was stopped between the writes, or after them, can be run
again under its id and gives the same tables. Files that another batch has
recorded are skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from barlytics.sources import bar_files


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_status(spark: SparkSession, folder: str) -> DataFrame | None:
    return _read_or_none(spark, f"{folder}/status")


def committed_bars(spark: SparkSession, folder: str) -> DataFrame:
    bars = spark.read.parquet(f"{folder}/bars")
    done = spark.read.parquet(f"{folder}/status").select("batch").distinct()
    return bars.join(done, "batch", "left_semi").drop("batch")


def ingest_batch(spark: SparkSession, lines: DataFrame, folder: str, batch: str | None = None) -> int:
    """Validate and load every file of ``lines`` not yet recorded in ``folder``.

    Returns the number of newly recorded files.
    """
    batch = batch or f"b{uuid.uuid4().hex[:16]}"
    done = committed_status(spark, folder)
    if done is not None:
        # A replayed batch loads its own files again, whatever it had recorded before.
        lines = lines.join(done.where(F.col("batch") != batch).select("file_path"), "file_path", "left_anti")
    status = bar_files.statuses(bar_files.file_checks(lines), require_volume=False)
    bar_files.ingest_bar_files(lines, status).write.mode("overwrite").parquet(f"{folder}/bars/batch={batch}")
    status.write.mode("overwrite").parquet(f"{folder}/status/batch={batch}")
    return spark.read.parquet(f"{folder}/status/batch={batch}").count()


def ingest_to_tables(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Load all files of ``lines`` into ``folder`` and return the committed bars."""
    ingest_batch(spark, lines, folder)
    return committed_bars(spark, folder).select("file_path", "ts", "symbol", "open", "high", "low",
                                                "close", "volume")
