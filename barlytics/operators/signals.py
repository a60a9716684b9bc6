"""Latest-bar snapshot and the rule-based verdicts of the report.

Rules are tried in order, comparisons are strict, and an undefined input
falls to the last branch (``when`` treats NULL as false). Values count as
different only beyond a relative 1e-10, so that floating-point noise in an
average cannot flip a verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.columns import above, below
from barlytics.operators.indicators import MOMENTUM_LAG, RSI_PERIODS, rsi_zone_expr

SNAPSHOT_TAIL = 50  # bars needed to evaluate every snapshot figure on the last bar


def latest_snapshot(series: DataFrame) -> DataFrame:
    """Close, MA20, MA50, RSI, 20-bar volatility and momentum of each symbol's last bar.

    Only the last ``SNAPSHOT_TAIL`` bars of a symbol can influence these
    figures, so the windows run over that bounded tail (grouped by symbol, at
    most 50 rows each) instead of the whole history. Warm-up rules use the
    global bar number, and the previous close comes with the clean series.
    """
    n = F.col("n")
    tail = series.where(n > F.col("_bars") - SNAPSHOT_TAIL)
    w = Window.partitionBy("symbol").orderBy("n")

    def last(k: int) -> Window:
        return w.rowsBetween(1 - k, 0)

    ret = (F.try_divide(F.col("close"), F.col("_prev_close")) - 1) * 100
    d = F.when(n == 1, F.lit(0.0)).otherwise(F.col("close") - F.col("_prev_close"))
    tail = tail.withColumns({"_ret": ret, "_d": d})
    gain = F.sum(F.greatest(F.col("_d"), F.lit(0.0))).over(last(RSI_PERIODS))
    loss = F.sum(F.greatest(-F.col("_d"), F.lit(0.0))).over(last(RSI_PERIODS))
    out = tail.withColumns({
        "ma20": F.when(n >= 20, F.avg("close").over(last(20))),
        "ma50": F.when(n >= 50, F.avg("close").over(last(50))),
        "rsi": F.when(n >= RSI_PERIODS, F.try_divide(100 * gain, gain + loss)),
        "vol20": F.when(F.count("_ret").over(last(20)) == 20, F.stddev_samp("_ret").over(last(20))),
        "momentum": F.when(n > MOMENTUM_LAG,
                           F.try_divide(F.col("close"), F.lag("close", MOMENTUM_LAG).over(w)) - 1),
    })
    return (out.where(n == F.col("_bars"))
            .select("symbol", "ts", "close", "ma20", "ma50", "rsi", "vol20", "momentum"))


def trend5_expr(close: F.Column, ma20: F.Column, ma50: F.Column) -> F.Column:
    c, a, b = close, ma20, ma50
    return (F.when(above(c, a) & above(a, b), F.lit("strong_up"))
            .when(above(c, a), F.lit("up"))
            .when(below(c, a) & below(a, b), F.lit("strong_down"))
            .when(below(c, a), F.lit("down"))
            .otherwise(F.lit("flat")))


def trend3_expr(close: F.Column, ma20: F.Column) -> F.Column:
    c, a = close, ma20
    return F.when(above(c, a), F.lit("up")).when(below(c, a), F.lit("down")).otherwise(F.lit("flat"))


def zone_expr(rsi: F.Column) -> F.Column:
    """The zone of the latest bar: an RSI within rounding noise of 70 or 30 is neutral."""
    return F.when(above(rsi, 70) | below(rsi, 30), rsi_zone_expr(rsi)).otherwise(F.lit("neutral"))


def market_snapshot(snapshot: DataFrame) -> DataFrame:
    """The snapshot with its five-state trend and RSI zone."""
    return snapshot.select(
        "symbol", "ts", "close", "ma20", "ma50", "rsi", F.col("vol20").alias("volatility"), "momentum",
        trend5_expr(F.col("close"), F.col("ma20"), F.col("ma50")).alias("trend"),
        zone_expr(F.col("rsi")).alias("rsi_zone"))


def trend_state(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("symbol",
                           trend5_expr(F.col("close"), F.col("ma20"), F.col("ma50")).alias("trend5"),
                           trend3_expr(F.col("close"), F.col("ma20")).alias("trend3"))


def rsi_zone(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("symbol", "rsi", zone_expr(F.col("rsi")).alias("zone"))


def volume_deviation_expr(ratio: F.Column) -> F.Column:
    """How far the last volume is from normal, in percent; NULL when within 0.5 to 1.5 of the mean."""
    r = ratio
    return F.when(above(r, 1.5), (ratio - 1) * 100).when(below(r, 0.5), (1 - ratio) * 100)


def volume_regime(ratio: DataFrame) -> DataFrame:
    r = F.col("ratio")
    regime = F.when(above(r, 1.5), F.lit("high")).when(below(r, 0.5), F.lit("low")).otherwise(F.lit("normal"))
    return ratio.select("symbol", "ratio", regime.alias("regime"),
                        volume_deviation_expr(F.col("ratio")).alias("deviation_pct"))


def stationarity_verdict(adf: DataFrame) -> DataFrame:
    p = F.col("pvalue")
    verdict = F.when(p.isNull(), F.lit(None).cast("string")).when(p > 0.05, F.lit("non_stationary")) \
        .otherwise(F.lit("stationary"))
    return adf.select("symbol", "pvalue", verdict.alias("verdict"))


def normality_verdict(k2: DataFrame) -> DataFrame:
    p = F.col("pvalue")
    verdict = F.when(p.isNull(), F.lit(None).cast("string")).when(p < 0.05, F.lit("non_normal")) \
        .otherwise(F.lit("normal"))
    reliability = F.when(p.isNull(), F.lit(None).cast("string")).when(p > 0.05, F.lit("reliable")) \
        .otherwise(F.lit("caution"))
    return k2.select("symbol", "pvalue", verdict.alias("verdict"), reliability.alias("reliability"))


def autocorr_strength_expr(autocorr: F.Column) -> F.Column:
    a = F.abs(autocorr)
    return F.when(above(a, 0.7), F.lit("strong")).when(above(a, 0.3), F.lit("moderate")).otherwise(F.lit("weak"))


def autocorr_strength(ac: DataFrame) -> DataFrame:
    return ac.select("symbol", "autocorr", autocorr_strength_expr(F.col("autocorr")).alias("strength"))


def sharpe_grade_expr(sharpe: F.Column) -> F.Column:
    s = sharpe
    return F.when(above(s, 1), F.lit("high")).when(above(s, 0), F.lit("medium")).otherwise(F.lit("low"))


def sharpe_grade(sh: DataFrame) -> DataFrame:
    return sh.select("symbol", "sharpe", sharpe_grade_expr(F.col("sharpe")).alias("grade"))


def drawdown_grade_expr(max_drawdown: F.Column) -> F.Column:
    a = F.abs(max_drawdown)
    return F.when(above(a, 0.3), F.lit("high")).when(above(a, 0.15), F.lit("medium")).otherwise(F.lit("low"))


def drawdown_grade(md: DataFrame) -> DataFrame:
    return md.select("symbol", "max_drawdown", drawdown_grade_expr(F.col("max_drawdown")).alias("grade"))


def band_expr(av: F.Column) -> F.Column:
    v = av
    return F.when(above(v, 30), F.lit("high")).when(above(v, 20), F.lit("medium")).otherwise(F.lit("low"))


def position_expr(band: F.Column) -> F.Column:
    return (F.when(band == "high", F.lit("at_most_5_10_pct"))
            .when(band == "medium", F.lit("10_20_pct")).otherwise(F.lit("heavier_ok")))


def volatility_band(av: DataFrame) -> DataFrame:
    band = band_expr(F.col("annual_volatility"))
    return av.select("symbol", "annual_volatility", band.alias("band"),
                     F.coalesce(above(F.col("annual_volatility"), 30), F.lit(False)).alias("above_market"),
                     position_expr(band).alias("position"))


def surely_above(x: F.Column, limit: float) -> F.Column:
    """Whether ``x`` is above the limit; a NULL isn't."""
    return F.coalesce(above(x, limit), F.lit(False))


def risk_level_expr(annual_volatility: F.Column, sharpe: F.Column) -> F.Column:
    v, s = annual_volatility, F.abs(sharpe)
    return (F.when(surely_above(v, 30) | surely_above(s, 2), F.lit("high"))
            .when(surely_above(v, 20) | surely_above(s, 1), F.lit("medium")).otherwise(F.lit("low")))


def risk_level(av_sharpe: DataFrame) -> DataFrame:
    level = risk_level_expr(F.col("annual_volatility"), F.col("sharpe"))
    return av_sharpe.select("symbol", "annual_volatility", "sharpe", level.alias("level"))


def performance_grade_expr(sharpe: F.Column) -> F.Column:
    return F.when(above(sharpe, 1), F.lit("strong")).when(below(sharpe, 0), F.lit("weak")).otherwise(F.lit("medium"))


def performance_grade(sh: DataFrame) -> DataFrame:
    return sh.select("symbol", "sharpe", performance_grade_expr(F.col("sharpe")).alias("grade"))


def recommendations(inputs: DataFrame) -> DataFrame:
    """Stance, position size, stop-loss and RSI action.

    ``inputs``: symbol, trend, strength, position, var95, zone.
    """
    strong = F.coalesce(above(F.col("strength"), 20), F.lit(False))
    stance = F.when(strong, F.concat(F.lit("strong_"), F.col("trend"))).otherwise(F.col("trend"))
    action = (F.when(F.col("zone") == "overbought", F.lit("take_profit"))
              .when(F.col("zone") == "oversold", F.lit("buy_opportunity")).otherwise(F.lit("follow_trend")))
    return inputs.select("symbol", stance.alias("stance"), "position",
                         F.col("var95").alias("stop_loss_pct"), action.alias("rsi_action"))


def key_findings(inputs: DataFrame) -> DataFrame:
    """Seven findings per symbol in report order.

    ``inputs``: symbol, strength, trend, autocorr30, cyclical, rsi, zone,
    annual_volatility, normality_pvalue, var95, sharpe.
    """
    av = F.col("annual_volatility")
    p = F.col("normality_pvalue")
    rows = [
        ("trend", F.col("strength"), F.col("trend")),
        ("cyclicality", F.col("autocorr30"),
         F.when(F.col("cyclical"), F.lit("cyclical")).otherwise(F.lit("not_cyclical"))),
        ("rsi", F.col("rsi"), F.col("zone")),
        ("volatility", av, F.when(F.coalesce(above(av, 30), F.lit(False)), F.lit("above_market"))
         .otherwise(F.lit("below_market"))),
        ("normality", p, F.when(F.coalesce(p > 0.05, F.lit(False)), F.lit("reliable")).otherwise(F.lit("caution"))),
        ("var95", F.col("var95"), F.lit(None).cast("string")),
        ("sharpe", F.col("sharpe"), F.lit(None).cast("string")),
    ]
    arr = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(t).alias("topic"),
                             v.cast("double").alias("value"), verdict.alias("verdict"))
                    for i, (t, v, verdict) in enumerate(rows)])
    return inputs.select("symbol", F.inline(arr))
