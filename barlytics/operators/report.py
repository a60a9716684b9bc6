"""The per-symbol analysis report as a long table, and its storage.

A report is a set of rows ``(symbol, section, position, metric, value, text)``:
``value`` holds the number (NULL for verdict-only rows) and ``text`` its
display form or the verdict. Every section is computed for all symbols at
once; per-symbol results are joined into one wide summary row and unpivoted
with ``inline``.

Profiles:
  basic  next-bar forecast, volume scenarios, latest snapshot, return statistics, period trend
  full   basic plus series profile, statistical tests, risk figures and grades,
         Fibonacci levels, key findings and recommendations
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.operators import forecast, risk, signals, stats

# Display formats of the main figures: (metric, format, multiplier).
METRIC_FORMATS = (
    ("close", "%.2f TL", 1.0),
    ("ma20", "%.2f TL", 1.0),
    ("ma50", "%.2f TL", 1.0),
    ("rsi", "%.2f", 1.0),
    ("sharpe", "%.2f", 1.0),
    ("var95", "%.2f%%", 1.0),
    ("var99", "%.2f%%", 1.0),
    ("annual_volatility", "%.2f%%", 1.0),
    ("max_drawdown", "%.2f%%", 100.0),
    ("adf_pvalue", "%.4f", 1.0),
    ("normality_pvalue", "%.4f", 1.0),
    ("autocorr", "%.4f", 1.0),
    ("volume_deviation", "%.1f%%", 1.0),
)


def fmt(value: Column, pattern: str) -> Column:
    """Formatted text, NULL when the value is NULL or not finite."""
    ok = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(ok, F.format_string(pattern, value.cast("double")))


def summary(series: DataFrame, profile: str = "full") -> DataFrame:
    """One wide row per symbol with every figure the report shows."""
    snap = signals.latest_snapshot(series)
    figures = risk.symbol_figures(series)
    regime = signals.volume_regime(figures.select("symbol", "ratio"))
    parts = [
        snap.select("symbol", F.col("ts").alias("last_ts"), "close", "ma20", "ma50", "rsi", "vol20", "momentum",
                    signals.trend5_expr(F.col("close"), F.col("ma20"), F.col("ma50")).alias("trend5"),
                    signals.trend3_expr(F.col("close"), F.col("ma20")).alias("trend3"),
                    signals.zone_expr(F.col("rsi")).alias("zone")),
        figures.select("symbol", "n_returns", "mean_return", "std_return", "skewness", "kurtosis",
                       "annual_volatility", "first_close", "last_close", F.col("trend").alias("period_trend"),
                       "strength", "bars", "first_ts", "max_high", "min_low", "sharpe"),
        regime.select("symbol", F.col("ratio").alias("volume_ratio"), "regime",
                      F.col("deviation_pct").alias("volume_deviation")),
        risk.volatility_outlook(series),
        forecast.forecast_next_bar(series).select("symbol", *forecast.LABELS, F.col("status").alias("forecast_status")),
    ]
    if profile == "full":
        parts += [
            risk.value_at_risk(series),
            risk.max_drawdown(series),
            risk.return_autocorr(series),
            risk.price_cyclicality(series),
            stats.adf_test(series).select("symbol", F.col("stat").alias("adf_stat"), F.col("pvalue").alias("adf_pvalue"),
                                          F.col("used_lag").alias("adf_lag")),
            stats.normality_test(series).select("symbol", F.col("pvalue").alias("normality_pvalue")),
            stats.shapiro_test(series).select("symbol", F.col("w").alias("shapiro_w"),
                                              F.col("pvalue").alias("shapiro_pvalue")),
            forecast.arima_forecast(series).select("symbol", F.col("forecast").alias("arima_forecast"),
                                                   F.col("status").alias("arima_status")),
        ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "symbol", "left")
    return out


def _row(section: str, pos: int, metric: str, value: Column | None, text: Column | None) -> Column:
    return F.struct(F.lit(section).alias("section"), F.lit(pos).alias("position"), F.lit(metric).alias("metric"),
                    (value if value is not None else F.lit(None)).cast("double").alias("value"),
                    (text if text is not None else F.lit(None)).cast("string").alias("text"))


def _num(section: str, pos: int, metric: str, col: str, pattern: str = "%.2f", mult: float = 1.0) -> Column:
    v = F.col(col) * F.lit(mult) if mult != 1.0 else F.col(col)
    return _row(section, pos, metric, F.col(col), fmt(v, pattern))


def _verdict(section: str, pos: int, metric: str, text: Column) -> Column:
    return _row(section, pos, metric, None, text)


def analysis_report(series: DataFrame, profile: str = "full") -> DataFrame:
    """The report in long form: symbol, section, position, metric, value, text."""
    if profile not in ("full", "basic"):
        raise ValueError("profile must be 'full' or 'basic'")
    s = summary(series, profile)
    rows = [
        _num("forecast", 1, "next_open", "next_open", "%.2f TL"),
        _num("forecast", 2, "next_high", "next_high", "%.2f TL"),
        _num("forecast", 3, "next_low", "next_low", "%.2f TL"),
        _num("forecast", 4, "next_close", "next_close", "%.2f TL"),
        _verdict("forecast", 5, "forecast_status", F.col("forecast_status")),
        _num("forecast", 6, "volume_ratio", "volume_ratio"),
        _verdict("forecast", 7, "volume_regime", F.col("regime")),
        _num("forecast", 8, "volume_deviation", "volume_deviation", "%.1f%%"),
        _num("forecast", 9, "volatility_long", "vol_long", "%.2f%%"),
        _num("forecast", 10, "volatility_short", "vol_short", "%.2f%%"),
        _verdict("forecast", 11, "volatility_outlook", F.col("outlook")),
    ]
    pos = 1
    for name, mult in (("high_volume", forecast.HIGH_VOLUME), ("low_volume", forecast.LOW_VOLUME)):
        for c, m in zip(("open", "high", "low", "close"), mult):
            v = F.col(f"next_{c}") * F.lit(m)
            rows.append(_row("scenarios", pos, f"{name}_{c}", v, fmt(v, "%.2f TL")))
            pos += 1
    rows += [
        _num("snapshot", 1, "close", "close", "%.2f TL"),
        _num("snapshot", 2, "ma20", "ma20", "%.2f TL"),
        _num("snapshot", 3, "ma50", "ma50", "%.2f TL"),
        _num("snapshot", 4, "rsi", "rsi"),
        _num("snapshot", 5, "volatility", "vol20"),
        _num("snapshot", 6, "momentum", "momentum", "%.2f%%", 100.0),
        _verdict("snapshot", 7, "trend", F.col("trend5")),
        _verdict("snapshot", 8, "trend_short", F.col("trend3")),
        _verdict("snapshot", 9, "rsi_zone", F.col("zone")),
        _num("returns", 1, "mean_return", "mean_return", "%.2f%%"),
        _num("returns", 2, "std_return", "std_return", "%.2f%%"),
        _num("returns", 3, "skewness", "skewness", "%.4f"),
        _num("returns", 4, "kurtosis", "kurtosis", "%.4f"),
        _num("returns", 5, "annual_volatility", "annual_volatility", "%.2f%%"),
        _num("trend", 1, "first_close", "first_close", "%.2f TL"),
        _num("trend", 2, "last_close", "last_close", "%.2f TL"),
        _verdict("trend", 3, "period_trend", F.col("period_trend")),
        _num("trend", 4, "strength", "strength", "%.2f%%"),
    ]
    if profile == "full":
        band = signals.band_expr(F.col("annual_volatility"))
        zone = F.col("zone")
        p = F.col("normality_pvalue")
        rows += [
            _num("profile", 1, "bars", "bars", "%.0f"),
            _verdict("profile", 2, "first_ts", F.date_format("first_ts", "yyyy-MM-dd HH:mm:ss")),
            _verdict("profile", 3, "last_ts", F.date_format("last_ts", "yyyy-MM-dd HH:mm:ss")),
            _num("profile", 4, "max_high", "max_high", "%.2f TL"),
            _num("profile", 5, "min_low", "min_low", "%.2f TL"),
            _num("tests", 1, "adf_stat", "adf_stat", "%.4f"),
            _num("tests", 2, "adf_pvalue", "adf_pvalue", "%.4f"),
            _verdict("tests", 3, "stationarity", F.when(F.col("adf_pvalue").isNull(), F.lit(None))
                     .when(F.col("adf_pvalue") > 0.05, F.lit("non_stationary")).otherwise(F.lit("stationary"))),
            _num("tests", 4, "normality_pvalue", "normality_pvalue", "%.4f"),
            _verdict("tests", 5, "normality", F.when(p.isNull(), F.lit(None)).when(p < 0.05, F.lit("non_normal"))
                     .otherwise(F.lit("normal"))),
            _num("tests", 6, "shapiro_pvalue", "shapiro_pvalue", "%.4f"),
            _num("tests", 7, "autocorr", "autocorr", "%.4f"),
            _verdict("tests", 8, "autocorr_strength", signals.autocorr_strength_expr(F.col("autocorr"))),
            _num("tests", 9, "arima_forecast", "arima_forecast", "%.2f TL"),
            _verdict("tests", 10, "arima_status", F.col("arima_status")),
            _num("risk", 1, "var95", "var95", "%.2f%%"),
            _num("risk", 2, "var99", "var99", "%.2f%%"),
            _num("risk", 3, "sharpe", "sharpe"),
            _verdict("risk", 4, "sharpe_grade", signals.sharpe_grade_expr(F.col("sharpe"))),
            _num("risk", 5, "max_drawdown", "max_drawdown", "%.2f%%", 100.0),
            _verdict("risk", 6, "drawdown_grade", signals.drawdown_grade_expr(F.col("max_drawdown"))),
            _verdict("risk", 7, "volatility_band", band),
            _verdict("risk", 8, "risk_level", signals.risk_level_expr(F.col("annual_volatility"), F.col("sharpe"))),
            _verdict("risk", 9, "performance_grade", signals.performance_grade_expr(F.col("sharpe"))),
        ]
        for i, r in enumerate(risk.FIB_RATIOS):
            lvl = F.col("min_low") + F.lit(r) * (F.col("max_high") - F.col("min_low"))
            if r == 0.0:
                lvl = F.col("min_low")
            elif r == 1.0:
                lvl = F.col("max_high")
            rows.append(_row("fibonacci", i + 1, f"level_{r:g}", lvl, fmt(lvl, "%.2f TL")))
        findings = [
            ("trend", F.col("strength"), F.col("period_trend")),
            ("cyclicality", F.col("autocorr30"),
             F.when(F.col("cyclical"), F.lit("cyclical")).otherwise(F.lit("not_cyclical"))),
            ("rsi", F.col("rsi"), zone),
            ("volatility", F.col("annual_volatility"),
             F.when(signals.surely_above(F.col("annual_volatility"), 30), F.lit("above_market"))
             .otherwise(F.lit("below_market"))),
            ("normality", p, F.when(F.coalesce(p > 0.05, F.lit(False)), F.lit("reliable")).otherwise(F.lit("caution"))),
            ("var95", F.col("var95"), None),
            ("sharpe", F.col("sharpe"), None),
        ]
        for i, (t, v, verdict) in enumerate(findings):
            rows.append(_row("findings", i + 1, t, v, verdict))
        strong = signals.surely_above(F.col("strength"), 20)
        rows += [
            _verdict("recommendations", 1, "stance",
                     F.when(strong, F.concat(F.lit("strong_"), F.col("period_trend"))).otherwise(F.col("period_trend"))),
            _verdict("recommendations", 2, "position", signals.position_expr(band)),
            _num("recommendations", 3, "stop_loss_pct", "var95", "%.2f%%"),
            _verdict("recommendations", 4, "rsi_action",
                     F.when(zone == "overbought", F.lit("take_profit")).when(zone == "oversold", F.lit("buy_opportunity"))
                     .otherwise(F.lit("follow_trend"))),
            _verdict("recommendations", 5, "levels", F.lit("see_fibonacci")),
        ]
    return s.select("symbol", F.inline(F.array(*rows)))


def chart_rows(ind_bounded: DataFrame) -> DataFrame:
    """The price chart's data in the report's long form (section ``chart``)."""
    from barlytics.operators.indicators import chart_series
    c = chart_series(ind_bounded)
    return c.select("symbol", F.lit("chart").alias("section"), F.lit(0).alias("position"),
                    F.concat(F.col("series"), F.lit("@"), F.date_format("ts", "yyyy-MM-dd HH:mm:ss")).alias("metric"),
                    "value", F.lit(None).cast("string").alias("text"))


def key_findings_table(series: DataFrame) -> DataFrame:
    """The seven key findings per symbol."""
    snap = signals.rsi_zone(signals.latest_snapshot(series))
    figures = risk.symbol_figures(series)
    inputs = (figures.select("symbol", "strength", "trend", "annual_volatility", "sharpe")
              .join(risk.price_cyclicality(series), "symbol", "left")
              .join(snap, "symbol", "left")
              .join(stats.normality_test(series).select("symbol", F.col("pvalue").alias("normality_pvalue")),
                    "symbol", "left")
              .join(risk.value_at_risk(series).select("symbol", "var95"), "symbol", "left"))
    return signals.key_findings(inputs)


def formatted_metrics(series: DataFrame) -> DataFrame:
    """Display text of the main figures per symbol and metric."""
    snap = signals.latest_snapshot(series).select("symbol", "close", "ma20", "ma50", "rsi")
    figures = risk.symbol_figures(series)
    s = (snap.join(figures.select("symbol", "sharpe", "annual_volatility", "ratio"), "symbol", "left")
         .join(risk.value_at_risk(series), "symbol", "left")
         .join(risk.max_drawdown(series), "symbol", "left")
         .join(stats.adf_test(series).select("symbol", F.col("pvalue").alias("adf_pvalue")), "symbol", "left")
         .join(stats.normality_test(series).select("symbol", F.col("pvalue").alias("normality_pvalue")),
               "symbol", "left")
         .join(risk.return_autocorr(series), "symbol", "left")
         .withColumn("volume_deviation", signals.volume_deviation_expr(F.col("ratio"))))
    cells = [F.struct(F.lit(m).alias("metric"),
                      fmt(F.col(m) * F.lit(mult) if mult != 1.0 else F.col(m), pat).alias("text"))
             for m, pat, mult in METRIC_FORMATS]
    return s.select("symbol", F.inline(F.array(*cells)))


def write_reports(report: DataFrame, path: str) -> None:
    """Store reports partitioned by symbol; a rerun replaces only the symbols it writes."""
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("symbol").parquet(path))


def read_reports(spark, path: str, symbols: list[str] | None = None) -> DataFrame:
    """Stored reports, optionally only some symbols (pruned to their partitions)."""
    df = spark.read.parquet(path)
    return df.where(F.col("symbol").isin(symbols)) if symbols else df
