"""Figures across symbols: the index at daily scale, betas, market breadth and the worth of signals.

The index feed has one bar a second and a large share of all rows; it is reduced to minutes and days by
aggregates that Spark combines before the shuffle. What remains of it, one row a day, is joined to the stocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.columns import above, below, epoch_micros, epoch_seconds_to_ntz, pearson
from barlytics.operators.indicators import bounded_indicators
from barlytics.operators.series import DEFAULT_CHUNK_ROWS
from barlytics.operators.signals import zone_expr

INDEX_SYMBOL = "IDXALL"
DAILY_BAR_SECOND = 6 * 3600     # daily bars carry the time 06:00
HORIZONS = (5, 20)


def _period_start(seconds: int) -> Column:
    return epoch_seconds_to_ntz(F.floor(epoch_micros("ts") / (seconds * 1_000_000)).cast("long") * seconds)


def _roll_up(bars: DataFrame, start: Column, count: Column) -> DataFrame:
    return bars.groupBy(start.alias("_start")).agg(
        F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"), F.sum("volume").alias("volume"), F.sum(count).alias("bars"),
    ).withColumnRenamed("_start", "ts")


def minute_bars(series: DataFrame, index: str = INDEX_SYMBOL) -> DataFrame:
    """The index's bars per minute; minutes without a bar give no row."""
    return _roll_up(series.where(F.col("symbol") == index), _period_start(60), F.lit(1))


def day_bars(minutes: DataFrame) -> DataFrame:
    """Minute bars rolled up to days, at the time that daily bars carry."""
    days = _roll_up(minutes, _period_start(86_400), F.col("bars"))
    return days.withColumn("ts", F.timestamp_add("SECOND", F.lit(DAILY_BAR_SECOND), F.col("ts")))


def intraday_index_bars(series: DataFrame, index: str = INDEX_SYMBOL) -> DataFrame:
    """Minute and day bars of the index in one table, told apart by ``scale``."""
    minutes = minute_bars(series, index)
    both = minutes.withColumn("scale", F.lit("minute")).unionByName(day_bars(minutes).withColumn("scale", F.lit("day")))
    return both.select("scale", "ts", "open", "high", "low", "close", "volume", "bars")


def as_loaded_bars(days: DataFrame, symbol: str = INDEX_SYMBOL) -> DataFrame:
    """Day bars shaped like loaded price bars, so that cleaning turns them into a series like any stock's."""
    return days.select(F.lit(symbol).alias("symbol"), "ts", "open", "high", "low", "close", "volume",
                       F.lit("day bars").alias("source_file"), F.col("ts").alias("loaded_at"))


def index_beta(series: DataFrame, days: DataFrame, index: str = INDEX_SYMBOL) -> DataFrame:
    """Beta and correlation of each stock's returns with the index over the same days."""
    stocks = (series.where(F.col("symbol") != index)
              .select("symbol", F.to_date("ts").alias("day"), F.to_date("_prev_ts").alias("prev_day"),
                      (F.try_divide("close", "_prev_close") - 1).alias("_stock")))
    closes = days.select(F.to_date("ts").alias("day"), F.col("close").alias("_now"))
    before = closes.select(F.col("day").alias("prev_day"), F.col("_now").alias("_then"))
    pairs = (stocks.join(closes, "day", "left").join(before, "prev_day", "left")
             .withColumn("_index", F.try_divide("_now", "_then") - 1))
    spread = F.regr_sxx("_stock", "_index")
    return pairs.groupBy("symbol").agg(
        F.regr_count("_stock", "_index").alias("pairs"),
        F.when((F.regr_count("_stock", "_index") >= 2) & (spread > 0),
               F.try_divide(F.regr_sxy("_stock", "_index"), spread)).alias("beta"),
        pearson("_index", "_stock").alias("corr"))


def market_breadth(bounded: DataFrame, index: str = INDEX_SYMBOL) -> DataFrame:
    """Per day, how many stocks rose, fell, stood above their 50-bar average or left the neutral RSI zone."""
    close, previous = F.col("close"), F.col("_prev_close")
    return bounded.where(F.col("symbol") != index).groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("stocks"),
        F.count_if(close > previous).alias("advancers"), F.count_if(close < previous).alias("decliners"),
        F.count("ma50").alias("with_ma50"), F.count_if(above("close", F.col("ma50"))).alias("above_ma50"),
        F.count_if(above("rsi", 70)).alias("overbought"), F.count_if(below("rsi", 30)).alias("oversold"))


def signal_outcomes(series: DataFrame, index: str = INDEX_SYMBOL, horizons: tuple[int, ...] = HORIZONS,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """How prices moved after average crosses and RSI alerts, over all stocks; ``any`` is every bar."""
    bars = bounded_indicators(series.where(F.col("symbol") != index), chunk_rows=chunk_rows, later=horizons)
    flag, old_flag = F.col("trend_flag"), F.col("_prev_flag")
    zone, old_zone = zone_expr(F.col("rsi")), zone_expr(F.col("_prev_rsi"))
    entered = (F.col("n") >= 2) & (zone != old_zone)
    signals = {"golden": (old_flag == -1) & (flag == 1), "death": (old_flag == 1) & (flag == -1),
               "overbought": entered & (zone == "overbought"), "oversold": entered & (zone == "oversold"),
               "any": F.lit(True)}
    figures, rows = [], []
    for h in horizons:
        change = (F.try_divide(F.col(f"close_{h}_later"), F.col("close")) - 1) * 100
        for name, given in signals.items():
            outcome, key = F.when(given, change), f"{name}_{h}"
            figures += [F.count(outcome).alias(f"{key}_events"), F.avg(outcome).alias(f"{key}_mean"),
                        F.avg((outcome > 0).cast("double")).alias(f"{key}_up")]
            rows.append(F.struct(F.lit(name).alias("signal"), F.lit(h).alias("horizon"),
                                 F.col(f"{key}_events").alias("events"), F.col(f"{key}_mean").alias("mean_return"),
                                 F.col(f"{key}_up").alias("share_up")))
    return bars.agg(*figures).select(F.inline(F.array(*rows)))
