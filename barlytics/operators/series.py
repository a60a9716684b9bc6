"""Partitioning helpers that keep one large symbol from landing in one task.

``chunked`` cuts every numbered series into chunks of ``chunk_rows`` bars and
copies the last ``back`` bars of each chunk into the next one (and the first
``forward`` bars into the previous one). A window function whose frame reaches
at most ``back`` bars back and ``forward`` bars ahead then gives exactly the
same value when evaluated over (symbol, chunk) as over the whole symbol.
Copies are marked ``_own = False`` and dropped after the windows run.

``value_positions`` places the distinct values of a group in ascending order,
range by range, so exact quantiles and order statistics of a group of any size
are computed without collecting the group in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1_000_000
RANGES_PER_E = 1000    # ranges of values per factor of e
RANGE_SHIFT = 746      # above -log of the smallest positive double, so range numbers of positive values are positive
RANK_BLOCK = 100_000   # ranks of one value that a task writes out at a time


def chunked(series: DataFrame, back: int, forward: int = 0,
            chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Assign ``_part`` (chunk, with halo copies) and ``_own`` to numbered bars.

    Needs ``n`` (1-based bar number) and ``_bars`` (bars of the symbol).
    """
    if forward > chunk_rows:
        raise ValueError("forward halo larger than a chunk")
    c = F.col("n") - 1
    own = F.floor(c / chunk_rows).cast("long")
    last = F.floor((F.col("_bars") - 1) / chunk_rows).cast("long")
    lo = F.when((c % chunk_rows < forward) & (own > 0), own - 1).otherwise(own)
    hi = F.least(F.floor((c + back) / chunk_rows).cast("long"), last)
    return (series.withColumn("_chunk", own)
            .withColumn("_part", F.explode(F.sequence(lo, hi)))
            .withColumn("_own", F.col("_part") == F.col("_chunk"))
            .drop("_chunk"))


def chunk_window() -> Window:
    return Window.partitionBy("symbol", "_part").orderBy("n")


def trailing(k: int) -> Window:
    """Frame of the last ``k`` bars, the current one included."""
    return chunk_window().rowsBetween(1 - k, 0)


def value_range(value: str) -> Column:
    """Number of the narrow range that a value falls in: greater values never get a smaller number.

    Ranges are 0.1 % wide on either side of zero and depend on the value alone, so every
    evaluation of a plan puts a value into the same one.
    """
    x = F.col(value).cast("double")
    size = F.floor((F.log(F.abs(x)) + RANGE_SHIFT) * RANGES_PER_E).cast("long")
    return (F.when(F.isnan(x), F.lit(2**62)).when(F.abs(x) == float("inf"), F.signum(x).cast("long") * 2**61)
            .when(x > 0, size).when(x < 0, -size).otherwise(F.lit(0)))


def value_positions(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per distinct ``value`` of a group, with its place in ascending order.

    ``_count`` rows hold the value, ``_before`` rows of the group hold a smaller one, and the
    group has ``_n`` rows. Equal values are counted before the shuffle, and distinct values are
    ordered within narrow ranges, so neither a frequent value nor a large group fills one task.
    Rows with NULL ``value`` should be removed first.
    """
    counts = (df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
              .withColumn("_range", value_range(value)))
    smaller = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counts.groupBy(*keys, "_range").agg(F.sum("_count").alias("_rows"))
              .withColumn("_off", F.coalesce(F.sum("_rows").over(smaller), F.lit(0)))
              .withColumn("_n", F.sum("_rows").over(Window.partitionBy(*keys)))
              .drop("_rows"))
    inside = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.join(ranges, [*keys, "_range"])
            .withColumn("_before", F.col("_off") + F.coalesce(F.sum("_count").over(inside), F.lit(0)))
            .drop("_range", "_off"))


def rank_within(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The keys and ``value`` of every row with ``_rank``, its 0-based position in ascending order, and ``_n``.

    The ranks of a frequent value are dealt out in blocks, so many tasks share them.
    """
    last = F.col("_before") + F.col("_count") - 1
    blocks = (value_positions(df, keys, value)
              .withColumn("_last", last)
              .withColumn("_from", F.explode(F.sequence("_before", "_last", F.lit(RANK_BLOCK))))
              .repartition(*keys, "_from"))
    to = F.least(F.col("_from") + RANK_BLOCK - 1, F.col("_last"))
    return blocks.select(*keys, value, "_n", F.explode(F.sequence("_from", to)).alias("_rank"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact linear-interpolated quantiles of ``value`` per group.

    Quantile p is the value at 0-based position p * (count - 1) of the sorted
    values, interpolated between neighbours; columns are named by ``probs``.
    Groups with no non-null value are absent.
    """
    placed = value_positions(df.where(F.col(value).isNotNull()), keys, value)

    def at(pos: Column) -> Column:
        return (F.col("_before") <= pos) & (pos < F.col("_before") + F.col("_count"))

    position = {name: F.lit(p) * (F.col("_n") - 1) for name, p in probs.items()}
    picks = [F.max("_n").alias("_n")]
    for name, pos in position.items():
        low = F.floor(pos).cast("long")
        picks += [F.max(F.when(at(low), F.col(value))).alias(f"_{name}_lo"),
                  F.max(F.when(at(low + 1), F.col(value))).alias(f"_{name}_hi")]
    out = []
    for name, pos in position.items():
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    return placed.groupBy(*keys).agg(*picks).select(*keys, *out)


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition by ``keys`` into the configured number of shuffle partitions.

    Used before grouped Python passes: their cost is CPU per group, not bytes,
    so the partition count must not be coalesced down by data size, and at
    least four partitions per core keep one expensive group from queueing
    many others behind it in the same task.
    """
    spark = df.sparkSession
    p = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return df.repartition(p, *keys)
