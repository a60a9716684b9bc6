"""What decides about a symbol's live snapshot: one short row per month of its bars.

A month's row counts its bars and the faults that make a series unusable, and holds its last bars. It is
worked out from all loaded versions of that month's bars, so late and revised bars need no treatment of
their own, and a symbol with very many bars is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.columns import epoch_micros, is_finite, not_finite
from barlytics.operators.clean import PRICES, WINNER_COLUMNS

TAIL = 51     # the snapshot's bars and the one before them


def month_of(ts: str) -> Column:
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit(""))


def month_tails(versions: DataFrame) -> DataFrame:
    """symbol, month, bars, bad, without_volume, and times and closes of the last bars, from loaded bars with their month."""
    # One sort puts the winning version of a bar first, and the newest bars of a month before the others.
    newest = Window.partitionBy("symbol", "month").orderBy(F.col("ts").desc())
    ranked = Window.partitionBy("symbol", "month").orderBy(F.col("ts").desc(), *[F.col(c).desc() for c in WINNER_COLUMNS])
    marked = versions.repartition("symbol", "month").withColumn("_before", F.lag(F.struct("ts")).over(ranked))
    won = (marked.where(F.col("_before").isNull() | ~F.col("_before.ts").eqNullSafe(F.col("ts")))
           .withColumn("_back", F.row_number().over(newest)))
    bad = F.col("volume").isNotNull() & ~is_finite("volume")
    for c in PRICES:
        bad = bad | not_finite(c)
    last = F.sort_array(F.collect_list(F.when(F.col("_back") <= TAIL, F.struct(epoch_micros("ts").alias("t"), "close"))))
    return (won.groupBy("symbol", "month")
            .agg(F.count(F.lit(1)).alias("bars"), F.count_if(bad).alias("bad"), F.count_if(F.col("volume").isNull()).alias("without_volume"), last.alias("_last"))
            .select("symbol", "month", "bars", "bad", "without_volume", F.col("_last.t").alias("times"), F.col("_last.close").alias("closes")))
