"""Structured Streaming jobs over arriving files.

All jobs read Parquet files as they land in a folder, keep their progress in
a checkpoint folder, and write through ``foreachBatch`` into tables laid out
as ``<table>/batch=<id>``. A micro-batch overwrites only its own batch
partition, so replaying a batch after a failure rewrites the same rows instead
of adding them again, and the checkpoint makes a restarted query resume at the
first uncommitted batch.

* ``bar_upsert``: each batch becomes a load of the curated bars table, which merges the
  versions of a bar when it is read. No state is kept and there is no watermark: a bar
  loaded months late still replaces its key.
* ``run_counts``: a streaming aggregation keeps the number of runs per (day, symbol); each
  batch writes the counts that it changed, and the last one written of a key is valid.
* ``bar_file_ingest``: each batch validates and loads the uploaded files it
  carries; files already recorded are skipped, so a file arriving twice under
  one path is loaded once.
* ``latest_snapshot``: each batch keeps the loaded bars that it brings, works out anew the months
  that they fall in, and from one short row per month the snapshots of the symbols that it touched.
  Symbols that became unusable get a removal marker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlytics.functions.columns import from_epoch_micros
from barlytics.operators import curated, runs, signals
from barlytics.operators.clean import LOAD_COLUMNS
from barlytics.sources import ingest as ingest_mod
from barlytics.sources.store import Store
from barlytics.streaming import tails

BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "source_file", "loaded_at")


def _source(spark: SparkSession, folder: str, schema: StructType, glob: str | None,
            max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
         output_mode: str = "append") -> None:
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(handler).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_per_key(table: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the highest batch for each key of a batch-partitioned table."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return table.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


# ---------------------------------------------------------------- bar upsert

def bar_upsert(spark: SparkSession, source: str, folder: str, schema: StructType,
               glob: str | None = None, max_files: int | None = None) -> None:
    """Run the streaming upsert of loaded bars until the source folder is drained."""
    bars = _source(spark, source, schema, glob, max_files)
    _run(bars, f"{folder}/_checkpoint", lambda df, bid: curated.load_bars(df, f"{folder}/curated", f"stream {bid}"))


def curated_bars(spark: SparkSession, folder: str) -> DataFrame:
    return curated.curated_bars(spark, f"{folder}/curated").select("symbol", "ts", *BAR_VALUE_COLUMNS)


# ---------------------------------------------------------------- run counts

def run_counts(spark: SparkSession, source: str, folder: str, schema: StructType,
               glob: str | None = None, max_files: int | None = None) -> None:
    logs = _source(spark, source, schema, glob, max_files)
    counts = (logs.select(F.to_date(F.substring("analysis_date", 1, 10)).alias("day"),
                          runs.normalized_symbol().alias("symbol"))
              .groupBy("day", "symbol").agg(F.count(F.lit(1)).alias("runs")))
    _run(counts, f"{folder}/_checkpoint", lambda df, bid: _write_batch(df, f"{folder}/counts", bid), "update")


def current_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(f"{folder}/counts"), ["day", "symbol"]).select("day", "symbol", "runs")


# ---------------------------------------------------------------- file ingest

def bar_file_ingest(spark: SparkSession, source: str, folder: str, schema: StructType,
                    glob: str | None = None, max_files: int | None = None) -> None:
    lines = _source(spark, source, schema, glob, max_files)

    def handle(df: DataFrame, batch_id: int) -> None:
        ingest_mod.ingest_batch(df.sparkSession, df, f"{folder}/tables", batch=f"b{batch_id:08d}")

    _run(lines, f"{folder}/_checkpoint", handle)


def ingested_bars(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_mod.committed_bars(spark, f"{folder}/tables").select(
        "file_path", "ts", "symbol", "open", "high", "low", "close", "volume")


def ingested_status(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/tables/status").drop("batch")


# ---------------------------------------------------------------- live snapshot

SNAPSHOT_COLUMNS = ("symbol", "ts", "close", "ma20", "ma50", "rsi", "volatility", "momentum", "trend", "rsi_zone")


def tail_series(months: DataFrame) -> DataFrame:
    """The last bars of every usable symbol, numbered as in its clean series, from its months' tails."""
    whole, newest = Window.partitionBy("symbol"), Window.partitionBy("symbol").orderBy(F.col("t").desc())
    totals = months.withColumns({c: F.sum(c).over(whole) for c in ("bars", "bad", "without_volume")})
    usable = totals.where((F.col("bad") == 0) & F.col("without_volume").isin(F.lit(0), F.col("bars")))
    bars = (usable.select("symbol", "bars", F.inline(F.arrays_zip(F.col("times").alias("t"), F.col("closes").alias("close"))))
            .withColumn("back", F.row_number().over(newest)).where(F.col("back") <= tails.TAIL))
    return bars.select("symbol", from_epoch_micros(F.col("t")).alias("ts"), "close", F.col("bars").alias("_bars"),
                       (F.col("bars") - F.col("back") + 1).alias("n"), F.lead("close").over(newest).alias("_prev_close"))


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest micro-batch for each key."""
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), "micro_batch").alias("row")).select("row.*")


def latest_snapshot(spark: SparkSession, source: str, folder: str, schema: StructType,
                    glob: str | None = None, max_files: int | None = None) -> None:
    """Keep every symbol's market snapshot current as bars arrive."""
    versions, months, snapshots = (Store(spark, f"{folder}/{name}") for name in ("versions", "months", "snapshots"))

    def handle(df: DataFrame, batch_id: int) -> None:
        load, number = f"stream {batch_id}", F.lit(batch_id).alias("micro_batch")
        # Sorted by month, so that a later batch reads little more than the months it needs.
        versions.add(load, {"versions": df.where(F.col("symbol").isNotNull()).select(*LOAD_COLUMNS, tails.month_of("ts").alias("month"), number)
                            .sortWithinPartitions("month")})
        if not months.has(load):
            bars = versions.read("versions")
            brought = bars.where(F.col("micro_batch") == batch_id).select("symbol", "month").distinct()
            if batch_id:
                span = brought.agg(F.min("month"), F.max("month")).first()
                bars = bars.where(F.col("month").between(*span)).join(brought, ["symbol", "month"], "left_semi")
            months.add(load, {"months": tails.month_tails(bars).select("*", number)})
        months.merge("months", lambda rows: latest_rows(rows, ["symbol", "month"]))
        known = latest_rows(months.read("months"), ["symbol", "month"])
        touched = months.read("months").where(F.col("micro_batch") == batch_id).select("symbol").distinct()
        snap = signals.market_snapshot(signals.latest_snapshot(tail_series(known.join(touched, "symbol", "left_semi"))))
        # A touched symbol without a snapshot is no longer usable.
        rows = touched.join(snap.withColumn("usable", F.lit(True)), "symbol", "left").withColumn("micro_batch", F.lit(batch_id))
        snapshots.add(load, {"snapshots": rows})
        snapshots.merge("snapshots", lambda rows: latest_rows(rows, ["symbol"]))
        # Only now: merging drops repeats, and with them the mark of the batch that brought them.
        versions.merge("versions", lambda rows: rows.dropDuplicates(list(LOAD_COLUMNS)).sortWithinPartitions("month"))

    _run(_source(spark, source, schema, glob, max_files), f"{folder}/_checkpoint", handle)


def current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return latest_rows(Store(spark, f"{folder}/snapshots").read("snapshots"), ["symbol"]).where("usable").select(*SNAPSHOT_COLUMNS)
