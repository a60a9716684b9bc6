"""Per-symbol return statistics, risk figures and the drawdown curve.

Every figure here is a reduction over a symbol's bars. They are written as
algebraic aggregates (count, sums, moments, min/max) that Spark combines
map-side before the shuffle, so a symbol of any size costs one partial
aggregate per task plus a merge. The two exceptions are handled without
gathering a symbol in one place: exact quantiles use
``operators.series.exact_quantiles`` (distinct values placed range by range), and the
compounded wealth curve is a running product computed per chunk with a carry
from earlier chunks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.columns import is_finite, pearson
from barlytics.operators.indicators import daily_return
from barlytics.operators.series import DEFAULT_CHUNK_ROWS, chunked, exact_quantiles

PERIODS = 252
RISK_FREE = 0.05
FIB_RATIOS = (0.0, 0.236, 0.382, 0.5, 0.618, 0.786, 1.0)  # Fibonacci retracement ratios, low to high


def returns(series: DataFrame) -> DataFrame:
    """symbol, ts, n, ret (percent; NULL on bar 1 and after a zero close)."""
    return series.select("symbol", "ts", "n", daily_return().alias("ret"))


def symbols(series: DataFrame) -> DataFrame:
    return series.select("symbol").distinct()


def symbol_figures(series: DataFrame, rf: float = RISK_FREE, periods: int = PERIODS) -> DataFrame:
    """Every algebraic per-symbol figure in one aggregation pass over the series.

    Queries that need one figure select it (unused aggregates are pruned);
    jobs that need several read the series once.
    """
    ret = daily_return()
    x = ret / 100
    n_, last = F.col("n"), F.col("n") == F.col("_bars")
    g = series.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(ret).alias("n_returns"), F.avg(ret).alias("mean_return"), F.stddev_samp(ret).alias("std_return"),
        F.skewness(ret).alias("_g1"), F.kurtosis(ret).alias("_g2"), F.var_pop(ret).alias("_m2"),
        F.avg(x).alias("_mx"), F.stddev_samp(x).alias("_sdx"),
        F.max(F.when(n_ == 1, F.col("close"))).alias("first_close"),
        F.max(F.when(last, F.col("close"))).alias("last_close"),
        F.max(F.when(last, F.col("volume"))).alias("last_volume"), F.avg("volume").alias("mean_volume"),
        F.max(F.col("_has_volume").cast("int")).alias("_hv"),
        F.max("high").alias("max_high"), F.min("low").alias("min_low"))
    ok = F.col("_m2") > 0
    # Sample sizes are NULL where a figure is undefined, so no formula divides by zero.
    n3 = F.when(ok & (F.col("n_returns") >= 3), F.col("n_returns").cast("double"))
    n4 = F.when(ok & (F.col("n_returns") >= 4), F.col("n_returns").cast("double"))
    sharpe = F.when((F.col("n_returns") >= 2) & (F.col("_sdx") > 0),
                    F.lit(math.sqrt(periods)) * F.try_divide(F.col("_mx") - F.lit(rf / periods), F.col("_sdx")))
    sharpe_compat = F.when((F.col("n_returns") >= 2) & (F.col("std_return") > 0),
                           F.lit(math.sqrt(periods)) * F.try_divide(F.col("mean_return") - F.lit(rf / periods),
                                                                     F.col("std_return")))
    ratio = F.when((F.col("_hv") == 0) | (F.col("mean_volume") <= 0) | F.col("mean_volume").isNull(), F.lit(1.0)) \
        .otherwise(F.try_divide(F.col("last_volume"), F.col("mean_volume")))
    return g.withColumns({
        "skewness": F.col("_g1") * F.sqrt(n3 * (n3 - 1)) / (n3 - 2),
        "kurtosis": ((n4 + 1) * F.col("_g2") + 6) * (n4 - 1) / ((n4 - 2) * (n4 - 3)),
        "annual_volatility": F.col("std_return") * F.lit(math.sqrt(periods)),
        "sharpe": sharpe,
        "sharpe_compat": sharpe_compat,
        "trend": F.when(F.col("last_close") > F.col("first_close"), F.lit("up")).otherwise(F.lit("down")),
        "strength": F.try_divide(F.abs(F.col("last_close") - F.col("first_close")), F.col("first_close")) * 100,
        "ratio": ratio,
    }).drop("_g1", "_g2", "_m2", "_mx", "_sdx", "_hv")


def return_moments(series: DataFrame) -> DataFrame:
    return symbol_figures(series).select("symbol", "n_returns", "mean_return", "std_return")


def return_shape(series: DataFrame) -> DataFrame:
    """Bias-corrected skewness (n >= 3) and excess kurtosis (n >= 4) of returns."""
    return symbol_figures(series).select("symbol", "skewness", "kurtosis")


def value_at_risk(series: DataFrame) -> DataFrame:
    """Exact 5th and 1st percentiles of percent returns (historical VaR 95 / 99)."""
    q = exact_quantiles(returns(series), ["symbol"], "ret", {"var95": 0.05, "var99": 0.01})
    return symbols(series).join(q, "symbol", "left")


def approx_value_at_risk(series: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate VaR 95 / 99 from a mergeable quantile sketch (rank error ~ 1/accuracy)."""
    r = returns(series)
    g = r.groupBy("symbol").agg(F.percentile_approx("ret", [0.05, 0.01], accuracy).alias("_q"))
    return g.select("symbol", F.col("_q")[0].alias("var95"), F.col("_q")[1].alias("var99"))


def sharpe_ratio(series: DataFrame, compat: bool = False) -> DataFrame:
    """Annualised Sharpe ratio; returns as fractions, or as percents with ``compat``."""
    return symbol_figures(series).select("symbol", F.col("sharpe_compat" if compat else "sharpe").alias("sharpe"))


def annual_volatility(series: DataFrame) -> DataFrame:
    return symbol_figures(series).select("symbol", "annual_volatility")


def price_extremes(series: DataFrame) -> DataFrame:
    return symbol_figures(series).select("symbol", "max_high", "min_low")


def fibonacci_levels(extremes: DataFrame) -> DataFrame:
    """Seven retracement levels measured up from the lowest low."""
    lv = F.array(*[F.struct(F.lit(r).alias("ratio"),
                            (F.lit(r) * (F.col("max_high") - F.col("min_low")) + F.col("min_low")).alias("level"))
                   for r in FIB_RATIOS[1:-1]])
    ends = F.array(F.struct(F.lit(0.0).alias("ratio"), F.col("min_low").alias("level")),
                   F.struct(F.lit(1.0).alias("ratio"), F.col("max_high").alias("level")))
    return extremes.select("symbol", F.inline(F.concat(ends, lv)))


def volume_ratio(series: DataFrame) -> DataFrame:
    """Last bar's volume over the mean volume of the whole history (1 without volume)."""
    return symbol_figures(series).select("symbol", "last_volume", "mean_volume", "ratio")


def period_trend(series: DataFrame) -> DataFrame:
    return symbol_figures(series).select("symbol", "first_close", "last_close", "trend", "strength")


def lagged(series: DataFrame, lags: dict[str, tuple[str, int]], columns: tuple[str, ...],
           chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Own bars with ``{name: (column, k)}`` holding that column k bars back."""
    back = max(k for _, k in lags.values())
    w = Window.partitionBy("symbol", "_part").orderBy("n")
    df = chunked(series, back=back, chunk_rows=chunk_rows)
    df = df.withColumns({name: F.lag(c, k).over(w) for name, (c, k) in lags.items()})
    return df.where("_own").select("symbol", "ts", "n", *columns, *lags.keys())


def return_autocorr(series: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Pearson correlation of each return with the previous one, each side centred on its own mean."""
    r = lagged(series.withColumn("ret", daily_return()), {"_prev": ("ret", 1)}, ("ret",), chunk_rows)
    return r.groupBy("symbol").agg(pearson("ret", "_prev").alias("autocorr"))


def price_cyclicality(series: DataFrame, lag: int = 30, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Lag-30 autocorrelation of close; cyclical when its magnitude exceeds 0.7."""
    r = lagged(series, {"_prev": ("close", lag)}, ("close",), chunk_rows)
    g = r.groupBy("symbol").agg(pearson("close", "_prev").alias("autocorr30"))
    return g.select("symbol", "autocorr30",
                    F.coalesce(F.abs(F.col("autocorr30")) > 0.7, F.lit(False)).alias("cyclical"))


CORR_NAMES = ("close", "volume", "ret", "vol20")


def correlation_matrix(vol: DataFrame) -> DataFrame:
    """4x4 Pearson matrix of close, volume, ret and vol20, each pair on its own complete bars.

    ``vol`` is the clean series with ``ret`` and ``vol20``.
    """
    aggs, cells = [], []
    for i, x in enumerate(CORR_NAMES):
        for j, y in enumerate(CORR_NAMES):
            if j < i:
                continue
            name = f"_c{i}{j}"
            aggs.append(pearson(x, y).alias(name))
    g = vol.groupBy("symbol").agg(*aggs)
    for i, x in enumerate(CORR_NAMES):
        for j, y in enumerate(CORR_NAMES):
            a, b = min(i, j), max(i, j)
            v = F.col(f"_c{a}{b}")
            if i == j:
                v = F.when(v.isNotNull(), F.lit(1.0))
            cells.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), v.alias("corr")))
    return g.select("symbol", F.inline(F.array(*cells)))


def drawdown_curve(series: DataFrame, compat: bool = False,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Compounded wealth, its running peak and the drawdown from it, per bar.

    Wealth is the running product of (1 + x) from bar 2, with x the return as
    a fraction (or, with ``compat``, the percent figure itself). Within each
    chunk of bars a window keeps the local running product, maximum and
    minimum; a per-chunk summary carries the product and peak of all earlier
    chunks. A NULL return nulls that bar and every later one; in ``compat``
    mode values that are not finite become NULL.
    """
    x = daily_return() if compat else daily_return() / 100
    n = F.col("n")
    base = series.select("symbol", "ts", "n", F.when(n > 1, 1 + x).alias("_f"),
                         F.when((n > 1) & x.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("_miss"),
                         F.floor((n - 1) / chunk_rows).cast("long").alias("_chunk"))
    w = Window.partitionBy("symbol", "_chunk").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumns({
        "_lp": F.product("_f").over(w),
        "_lmiss": F.sum("_miss").over(w),
    }).withColumns({"_lmax": F.max("_lp").over(w), "_lmin": F.min("_lp").over(w)})
    summ = local.groupBy("symbol", "_chunk").agg(
        F.product("_f").alias("_P"), F.max("_lp").alias("_MX"), F.min("_lp").alias("_MN"),
        F.sum("_miss").alias("_NM"))
    prev = Window.partitionBy("symbol").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summ = summ.withColumn("_Pin", F.coalesce(F.product("_P").over(prev), F.lit(1.0)))
    cand = F.when(F.col("_Pin") >= 0, F.col("_Pin") * F.col("_MX")).otherwise(F.col("_Pin") * F.col("_MN"))
    summ = (summ.withColumn("_cand", cand)
            .withColumn("_PKin", F.max("_cand").over(prev))
            .withColumn("_NMin", F.coalesce(F.sum("_NM").over(prev), F.lit(0)))
            .select("symbol", "_chunk", "_Pin", "_PKin", "_NMin"))
    out = local.join(summ, ["symbol", "_chunk"])
    wealth = F.col("_Pin") * F.col("_lp")
    local_peak = F.when(F.col("_Pin") >= 0, F.col("_Pin") * F.col("_lmax")).otherwise(F.col("_Pin") * F.col("_lmin"))
    peak = F.greatest(F.col("_PKin"), local_peak)
    missing = (F.col("_NMin") + F.col("_lmiss")) > 0
    out = out.withColumns({"wealth": F.when(~missing & (n > 1), wealth)})
    out = out.withColumn("peak", F.when(F.col("wealth").isNotNull(), peak))
    if compat:
        fin_w = is_finite("wealth")
        fin_p = is_finite("peak")
        out = out.withColumns({"wealth": F.when(fin_w & fin_p, F.col("wealth")),
                               "peak": F.when(fin_w & fin_p, F.col("peak"))})
    dd = F.try_divide(F.col("wealth"), F.col("peak")) - 1
    out = out.withColumn("drawdown", F.when(is_finite(dd), dd) if compat else dd)
    return out.select("symbol", "ts", "wealth", "peak", "drawdown")


def max_drawdown(series: DataFrame, compat: bool = False, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    dd = drawdown_curve(series, compat=compat, chunk_rows=chunk_rows)
    return dd.groupBy("symbol").agg(F.min("drawdown").alias("max_drawdown"))


def risk_summary(series: DataFrame) -> DataFrame:
    """VaR 95 and 99, Sharpe ratio and maximum drawdown in one row per symbol."""
    return (value_at_risk(series)
            .join(symbol_figures(series).select("symbol", "sharpe"), "symbol", "left")
            .join(max_drawdown(series), "symbol", "left")
            .select("symbol", "var95", "var99", "sharpe", "max_drawdown"))


def risk_leaderboard(series: DataFrame, top: int = 20, min_returns: int = PERIODS) -> DataFrame:
    """Best Sharpe ratios among symbols with at least a year of returns."""
    cand = (symbol_figures(series).where((F.col("n_returns") >= min_returns) & F.col("sharpe").isNotNull())
            .select("symbol", "sharpe", "annual_volatility")
            .join(max_drawdown(series), "symbol", "left"))
    topk = cand.orderBy(F.col("sharpe").desc(), F.col("symbol").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("sharpe").desc(), F.col("symbol").asc())).cast("int")
    return topk.select(rank.alias("rank"), "symbol", "sharpe", "annual_volatility", "max_drawdown")


DESCRIBED = ("open", "high", "low", "close", "volume")


def describe_bars(series: DataFrame) -> DataFrame:
    """Per symbol and value column: count, mean, sample deviation, min, exact quartiles, max."""
    long = series.select("symbol", *DESCRIBED).unpivot(["symbol"], list(DESCRIBED), "column", "value")
    stats = long.groupBy("symbol", "column").agg(
        F.count("value").alias("cnt"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, ["symbol", "column"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return (stats.join(q, ["symbol", "column"], "left")
            .select("symbol", "column", "cnt", "mean", "std", "min", "p25", "p50", "p75", "max"))


OUTLOOK_LONG, OUTLOOK_SHORT = 20, 5


def volatility_outlook(series: DataFrame) -> DataFrame:
    """Mean 20-bar volatility over the last 20 and last 5 bars; high when the short mean is above.

    Only the last 20 volatility values matter, and each needs the 20 returns
    before it, so the windows run over each symbol's last 40 bars only.
    """
    n = F.col("n")
    tail = series.where(n > F.col("_bars") - (OUTLOOK_LONG + 20)) \
        .withColumn("_ret", daily_return())
    w = Window.partitionBy("symbol").orderBy("n").rowsBetween(-19, 0)
    tail = tail.withColumn("_vol", F.when(F.count("_ret").over(w) == 20, F.stddev_samp("_ret").over(w)))
    back = F.col("_bars") - n
    g = tail.groupBy("symbol").agg(
        F.avg(F.when(back < OUTLOOK_LONG, F.col("_vol"))).alias("vol_long"),
        F.avg(F.when(back < OUTLOOK_SHORT, F.col("_vol"))).alias("vol_short"))
    outlook = F.when(F.col("vol_short") > F.col("vol_long"), F.lit("high")).otherwise(F.lit("normal"))
    return g.select("symbol", "vol_long", "vol_short", outlook.alias("outlook"))
