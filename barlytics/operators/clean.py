"""From loaded bars to clean, numbered series.

``price_bars`` holds every load of every bar: exact repeats, revisions with a
later ``loaded_at``, late arrivals and a few broken series. Everything else in
the library works on the *clean series*: one winning row per (symbol, ts),
only symbols whose prices are complete and finite, bars numbered ``n`` from 1
in time order.

Scale design. A symbol can be far larger than one task (the one-second index
feed is the hot key), so no step here partitions by symbol alone:

* each symbol's time span is cut into buckets of roughly ``rows_per_bucket``
  rows (a small per-symbol aggregate decides the width);
* the data is shuffled once by (symbol, bucket); de-duplication and per-bucket
  counts run inside that partitioning;
* a tiny bucket table turns counts into running offsets, so
  ``n = offset + row_number()`` within the bucket, and it carries the last bar
  of the previous bucket so the first bar of a bucket still sees its
  predecessor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.columns import epoch_micros, is_finite, not_finite

PRICES = ("open", "high", "low", "close")
BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume")
LOAD_COLUMNS = (*BAR_COLUMNS, "source_file", "loaded_at")

WINNER_COLUMNS = ("loaded_at", "source_file", "close", "volume", "open", "high", "low")

DEFAULT_ROWS_PER_BUCKET = 1_000_000


def winner_key() -> Column:
    """Ordering that picks the surviving version of a bar.

    Latest ``loaded_at``, then greatest ``source_file``, ``close`` and
    ``volume``; struct ordering puts NULL lowest and NaN highest. The other
    prices only make the choice deterministic among otherwise equal rows.
    """
    return F.struct(*WINNER_COLUMNS)


def time_buckets(df: DataFrame, key: str, order_col: str,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 bucket_col: str = "_bucket") -> DataFrame:
    """Add ``bucket_col``: a contiguous time range of ``order_col`` within ``key``.

    The number of buckets of a key is ceil(rows / rows_per_bucket), so buckets
    hold about that many rows whatever the key's size; the width is uniform
    over the key's span. Equal times always share a bucket and buckets are
    ordered like the times they hold.
    """
    t = epoch_micros(order_col)
    # Only keys with several buckets are looked up: a table far shorter than one row per ``rows_per_bucket`` rows.
    span = (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.min(t).alias("_t0"), F.max(t).alias("_t1"))
            .where(F.col("_rows") > rows_per_bucket)
            .select(key, "_t0", "_t1", F.ceil(F.col("_rows") / F.lit(rows_per_bucket)).alias("_nb")))
    out = df.where(F.col(key).isNotNull()).join(F.broadcast(span), key, "left")
    frac = (epoch_micros(order_col) - F.col("_t0")).cast("double") / \
        (F.col("_t1") - F.col("_t0") + F.lit(1)).cast("double")
    bucket = F.when(F.col("_nb").isNull(), F.lit(0)).otherwise(
        F.least(F.col("_nb") - 1, F.floor(frac * F.col("_nb")))).cast("long")
    return out.withColumn(bucket_col, bucket).drop("_t0", "_t1", "_nb")


def latest_versions(price_bars: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One winning row per (symbol, ts), with the bucket it falls in.

    Shuffles once by (symbol, bucket), so the hot symbol is spread over many
    tasks and later per-bucket steps reuse the same partitioning. One sort puts
    the versions of a bar side by side, the winner first, and leaves the bars in time order.
    """
    rows = time_buckets(price_bars.select(*LOAD_COLUMNS), "symbol", "ts", rows_per_bucket)
    # Spark sees here that the bucket is never NULL, so every reader of these rows asks for the same shuffle and Spark runs it once.
    rows = rows.withColumn("_bucket", F.coalesce("_bucket", F.lit(0))).repartition("symbol", "_bucket")
    versions = Window.partitionBy("symbol", "_bucket").orderBy("ts", *[F.col(c).desc() for c in WINNER_COLUMNS])
    won = rows.withColumn("_before", F.lag(F.struct("ts")).over(versions))
    return (won.where(F.col("_before").isNull() | ~F.col("_before.ts").eqNullSafe(F.col("ts")))
            .select("symbol", "_bucket", "ts", "open", "high", "low", "close", "volume", "source_file", "loaded_at"))


def clean_series(price_bars: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The clean, numbered series with bookkeeping columns.

    Columns: symbol, ts, n, open, high, low, close, volume, plus
    ``_bucket``, ``_bars`` (bars of the symbol), ``_has_volume`` and
    ``_prev_ts`` / ``_prev_close`` (bar n-1's values, NULL on bar 1).

    A symbol is dropped when any kept bar has a NULL, NaN or infinite price,
    when any volume is NaN or infinite, or when only some volumes are NULL.
    A symbol whose volumes are all NULL is kept without volume.
    """
    won = latest_versions(price_bars, rows_per_bucket)
    bad_price = F.lit(False)
    for c in PRICES:
        bad_price = bad_price | not_finite(c)
    vol = F.col("volume")
    buckets = (won.groupBy("symbol", "_bucket")
               .agg(F.count(F.lit(1)).alias("_cnt"),
                    F.count_if(bad_price).alias("_bad_price"),
                    F.count_if(vol.isNull()).alias("_null_vol"),
                    F.count_if(vol.isNotNull() & ~is_finite(vol)).alias("_bad_vol"),
                    F.max_by(F.struct(F.col("ts"), F.col("close")), F.col("ts")).alias("_last")))
    whole = Window.partitionBy("symbol")
    before = Window.partitionBy("symbol").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prev = Window.partitionBy("symbol").orderBy("_bucket")
    buckets = (buckets
               .withColumn("_bars", F.sum("_cnt").over(whole))
               .withColumn("_bad", F.sum(F.col("_bad_price") + F.col("_bad_vol")).over(whole))
               .withColumn("_nulls", F.sum("_null_vol").over(whole))
               .withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
               .withColumn("_carry", F.lag("_last").over(prev))
               .where((F.col("_bad") == 0) & ((F.col("_nulls") == 0) | (F.col("_nulls") == F.col("_bars"))))
               .select("symbol", "_bucket", "_off", "_bars",
                       (F.col("_nulls") == 0).alias("_has_volume"),
                       F.col("_carry.ts").alias("_carry_ts"), F.col("_carry.close").alias("_carry_close")))
    in_bucket = Window.partitionBy("symbol", "_bucket").orderBy("ts")
    out = (won.drop("source_file", "loaded_at")
           .join(buckets, ["symbol", "_bucket"])
           .withColumn("n", F.col("_off") + F.row_number().over(in_bucket))
           .withColumn("_prev_ts", F.coalesce(F.lag("ts").over(in_bucket), F.col("_carry_ts")))
           .withColumn("_prev_close", F.when(F.col("n") > 1, F.coalesce(F.lag("close").over(in_bucket),
                                                                          F.col("_carry_close")))))
    return out.select("symbol", "ts", "n", "open", "high", "low", "close", "volume",
                      "_bucket", "_bars", "_has_volume", "_prev_ts", "_prev_close")


def clean_bars(series: DataFrame) -> DataFrame:
    """The public columns of the clean series."""
    return series.select("symbol", "ts", "n", "open", "high", "low", "close", "volume")


def series_span(series: DataFrame) -> DataFrame:
    """Bar count and first and last bar time per symbol."""
    return series.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"),
                                        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def bar_gaps(series: DataFrame, min_days: float = 4.0) -> DataFrame:
    """Consecutive bars further apart than ``min_days`` calendar days."""
    gap = (epoch_micros("ts") - epoch_micros("_prev_ts")) / F.lit(86_400_000_000.0)
    return (series.where(F.col("_prev_ts").isNotNull())
            .select("symbol", F.col("_prev_ts").alias("prev_ts"), "ts", gap.alias("gap_days"))
            .where(F.col("gap_days") > F.lit(min_days)))


def upsert_bars(price_bars: DataFrame) -> DataFrame:
    """Merge every load of a bar into one row per (symbol, ts).

    The winner is the row the cleaning step keeps. ``versions`` counts the
    distinct whole rows of the key. Because the winner is a maximum under a
    total order, merging all loads at once or batch by batch in any split
    gives the same table.
    """
    rows = price_bars.select(*LOAD_COLUMNS).repartition("symbol", "ts")
    distinct_rows = rows.dropDuplicates()
    merged = distinct_rows.groupBy("symbol", "ts").agg(
        F.max(winner_key()).alias("_w"), F.count(F.lit(1)).alias("versions"))
    return merged.select("symbol", "ts",
                         *[F.col(f"_w.{c}").alias(c) for c in ("open", "high", "low", "close", "volume",
                                                               "source_file", "loaded_at")],
                         "versions")


def bar_quality_audit(price_bars: DataFrame, series: DataFrame) -> DataFrame:
    """Per loaded symbol: repeats, revisions, bad prices, volume gaps, inverted bars, usability."""
    rows = price_bars.select(*LOAD_COLUMNS)
    bad_price = F.lit(False)
    for c in PRICES:
        bad_price = bad_price | not_finite(c)
    raw = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_price).alias("bad_price_rows"),
        F.count_if(F.col("volume").isNull()).alias("null_volume_rows"),
        F.count_if(F.col("volume") == 0).alias("zero_volume_rows"),
        F.count_if(is_finite("high") & is_finite("low") & (F.col("high") < F.col("low"))).alias("inverted_rows"))
    per_bar = (rows.repartition("symbol", "ts").dropDuplicates()
               .groupBy("symbol", "ts").agg(F.count(F.lit(1)).alias("_v")))
    bars = per_bar.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.sum("_v").alias("_distinct_rows"),
        F.count_if(F.col("_v") >= 2).alias("revised_bars"))
    usable = series.select("symbol").distinct().withColumn("usable", F.lit(True))
    return (raw.join(bars, "symbol").join(usable, "symbol", "left")
            .select("symbol", "rows", "bars",
                    (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
                    "revised_bars", "bad_price_rows", "null_volume_rows", "zero_volume_rows",
                    "inverted_rows", F.coalesce(F.col("usable"), F.lit(False)).alias("usable")))


def late_bar_arrivals(price_bars: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Bars loaded after a newer bar of the same symbol had already been loaded.

    ``ahead_ts`` is the greatest ts among the symbol's rows with a strictly
    earlier ``loaded_at``. It is a running maximum in load order, computed per
    load-time bucket plus a carry from earlier buckets, so a symbol is never
    gathered into one task.
    """
    d = price_bars.select("symbol", "ts", "loaded_at").distinct()
    d = time_buckets(d, "symbol", "loaded_at", rows_per_bucket, "_lb")
    d = d.withColumn("_la", epoch_micros("loaded_at"))
    per_bucket = d.groupBy("symbol", "_lb").agg(F.max("ts").alias("_bmax"))
    carry = per_bucket.withColumn(
        "_carry", F.max("_bmax").over(Window.partitionBy("symbol").orderBy("_lb")
                                      .rowsBetween(Window.unboundedPreceding, -1))).drop("_bmax")
    earlier = Window.partitionBy("symbol", "_lb").orderBy("_la").rangeBetween(Window.unboundedPreceding, -1)
    ahead = F.greatest(F.max("ts").over(earlier), F.col("_carry"))
    out = d.join(carry, ["symbol", "_lb"]).withColumn("ahead_ts", ahead)
    return (out.where(F.col("ahead_ts") > F.col("ts"))
            .select("symbol", "ts", "loaded_at", "ahead_ts",
                    ((epoch_micros("ahead_ts") - epoch_micros("ts")) / F.lit(86_400_000_000.0)).alias("behind_days")))
