"""Ready-to-run jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as Parquet
(``price_bars.parquet``, ``bar_file_lines.parquet``, ...). Jobs over bars
start from the clean series, so every analytic sees one row per (symbol, ts)
and only usable symbols. Jobs whose purpose includes storing a table write it
under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators import (answers, clean, curated, forecast, indicators, market, refresh, report, risk, runs,
                                 signals, stats)
from barlytics.operators.requests import report_versions, run_requests
from barlytics.session import code_version, input_fingerprint, kept_root, materialize, run_folder, stored
from barlytics.sources import bar_files
from barlytics.sources.ingest import ingest_to_tables
from barlytics.sources.tables import read_table, table_path
from barlytics.streaming import jobs as sj


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_bars")


def series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean, numbered series (internal columns included).

    Built once per version of the input and stored under the checkpoint
    folder, sorted by symbol and bar within files so per-symbol reads skip
    row groups;
    every analytic job then starts from that table instead of re-deriving it.
    """

    src = table_path(tables_dir, "price_bars")

    def build() -> DataFrame:
        # Rows are already partitioned by (symbol, bucket) and in time order inside, which is
        # the order of ``n``: row groups get tight symbol ranges without another shuffle or sort.
        return clean.clean_series(_bars(spark, tables_dir)).sortWithinPartitions("symbol", "_bucket", "ts")

    return stored(spark, "clean_series", input_fingerprint(spark, src), build)


# ---------------------------------------------------------------- loading and cleaning

def clean_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean series, stored partitioned by symbol for per-symbol reads."""
    out = clean.clean_bars(series(spark, tables_dir))
    return materialize(out, run_folder(spark, "clean_bars"), partition_by=["symbol"]) \
        .select("symbol", "ts", "n", "open", "high", "low", "close", "volume")


def kept_folder(spark: SparkSession, name: str, tables_dir: str, *tables: str) -> str:
    """The folder of a job that resumes: the same one as long as its input tables are the same."""
    return f"{kept_root(spark)}/{name}/" + "-".join(
        [code_version(), *(input_fingerprint(spark, table_path(tables_dir, t)) for t in tables)])


def upsert_price_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the bars into the curated table, unless a run before this one did, and return the table."""
    folder, bars = kept_folder(spark, "curated_bars", tables_dir, "price_bars"), _bars(spark, tables_dir)
    curated.load_bars(bars, folder, "all")
    return curated.curated_bars(spark, folder)


def bar_quality_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pb = _bars(spark, tables_dir)
    return clean.bar_quality_audit(pb, clean.clean_series(pb))


def late_bar_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.late_bar_arrivals(_bars(spark, tables_dir))


def bar_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.bar_gaps(series(spark, tables_dir))


def series_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.series_span(series(spark, tables_dir))


# ---------------------------------------------------------------- per-bar indicators

def _bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.bounded_indicators(series(spark, tables_dir))


def daily_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.returns(series(spark, tables_dir)).select("symbol", "ts", "ret")


def rolling_volatility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bounded(spark, tables_dir).select("symbol", "ts", "vol20")


def moving_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bounded(spark, tables_dir).select("symbol", "ts", "ma20", "ma50", "ma200")


def rsi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bounded(spark, tables_dir).select("symbol", "ts", "rsi")


def ema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.ema(series(spark, tables_dir))


def macd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.macd(series(spark, tables_dir))


def bollinger_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bounded(spark, tables_dir).select("symbol", "ts", "bb_middle", "bb_upper", "bb_lower")


def price_momentum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bounded(spark, tables_dir).select("symbol", "ts", "momentum")


def volume_momentum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bounded(spark, tables_dir).select("symbol", "ts", "volume_momentum")


def bar_spreads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = series(spark, tables_dir)
    return s.select("symbol", "ts", (F.col("high") - F.col("low")).alias("high_low"),
                    (F.col("close") - F.col("open")).alias("open_close"),
                    (F.try_divide(F.col("high") - F.col("low"), F.col("close")) * 100).alias("range_pct"))


def ma_trend_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bounded(spark, tables_dir).select("symbol", "ts", "trend_flag")


def indicators_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All indicator columns, stored for reuse by reports."""
    ind = indicators.indicators(series(spark, tables_dir))
    return materialize(ind, run_folder(spark, "indicators"))


def drawdown_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.drawdown_curve(series(spark, tables_dir))


def drawdown_curve_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.drawdown_curve(series(spark, tables_dir), compat=True)


def next_bar_targets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bounded(spark, tables_dir).select("symbol", "ts", "next_open", "next_high", "next_low", "next_close")


def head_bars_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    s = series(spark, tables_dir)
    return s.where(F.col("n") <= k).select("symbol", "n", "ts", "open", "high", "low", "close", "volume")


def tail_bars_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    s = series(spark, tables_dir)
    back = F.col("_bars") - F.col("n") + 1
    return s.where(back <= k).select("symbol", back.alias("back"), "ts", "open", "high", "low", "close", "volume")


def latest_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.latest_snapshot(series(spark, tables_dir))


def market_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.market_snapshot(signals.latest_snapshot(series(spark, tables_dir)))


def chart_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.chart_series(_bounded(spark, tables_dir))


def golden_cross_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.golden_cross_events(_bounded(spark, tables_dir))


def rsi_zone_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.rsi_zone_changes(_bounded(spark, tables_dir))


# ---------------------------------------------------------------- per-symbol figures

def describe_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.describe_bars(series(spark, tables_dir))


def return_moments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.return_moments(series(spark, tables_dir))


def return_shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.return_shape(series(spark, tables_dir))


def value_at_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.value_at_risk(series(spark, tables_dir))


def approx_value_at_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.approx_value_at_risk(series(spark, tables_dir))


def sharpe_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.sharpe_ratio(series(spark, tables_dir))


def sharpe_ratio_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.sharpe_ratio(series(spark, tables_dir), compat=True)


def max_drawdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.max_drawdown(series(spark, tables_dir))


def max_drawdown_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.max_drawdown(series(spark, tables_dir), compat=True)


def annual_volatility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.annual_volatility(series(spark, tables_dir))


def price_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.price_extremes(series(spark, tables_dir))


def correlation_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.correlation_matrix(_bounded(spark, tables_dir))


def return_autocorr_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.return_autocorr(series(spark, tables_dir))


def price_cyclicality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.price_cyclicality(series(spark, tables_dir))


def volume_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.volume_ratio(series(spark, tables_dir))


def volatility_outlook_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.volatility_outlook(series(spark, tables_dir))


def period_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.period_trend(series(spark, tables_dir))


def fibonacci_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.fibonacci_levels(risk.price_extremes(series(spark, tables_dir)))


def risk_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.risk_summary(series(spark, tables_dir))


def risk_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.risk_leaderboard(series(spark, tables_dir))


# ---------------------------------------------------------------- rules

def trend_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.trend_state(signals.latest_snapshot(series(spark, tables_dir)))


def rsi_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.rsi_zone(signals.latest_snapshot(series(spark, tables_dir)))


def volume_regime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.volume_regime(risk.volume_ratio(series(spark, tables_dir)))


def autocorr_strength_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.autocorr_strength(risk.return_autocorr(series(spark, tables_dir)))


def sharpe_grade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.sharpe_grade(risk.sharpe_ratio(series(spark, tables_dir)))


def drawdown_grade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.drawdown_grade(risk.max_drawdown(series(spark, tables_dir)))


def volatility_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.volatility_band(risk.annual_volatility(series(spark, tables_dir)))


def risk_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = series(spark, tables_dir)
    return signals.risk_level(risk.symbol_figures(s).select("symbol", "annual_volatility", "sharpe"))


def performance_grade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.performance_grade(risk.sharpe_ratio(series(spark, tables_dir)))


def recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = series(spark, tables_dir)
    figures = risk.symbol_figures(s).select("symbol", "trend", "strength", "annual_volatility")
    inputs = (figures.withColumn("position", signals.position_expr(signals.band_expr(F.col("annual_volatility"))))
              .join(risk.value_at_risk(s).select("symbol", "var95"), "symbol", "left")
              .join(signals.rsi_zone(signals.latest_snapshot(s)).select("symbol", "zone"), "symbol", "left"))
    return signals.recommendations(inputs)


# ---------------------------------------------------------------- uploaded files

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_file_lines")


def validate_bar_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file status table, stored beside the loaded bars."""
    st = bar_files.validate_bar_files(_lines(spark, tables_dir))
    return materialize(st, run_folder(spark, "bar_file_status"))


def ingest_bar_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_to_tables(spark, _lines(spark, tables_dir), kept_folder(spark, "ingest", tables_dir, "bar_file_lines"))


def missing_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_files.missing_sources(read_table(spark, tables_dir, "analysis_requests"), _lines(spark, tables_dir))


def empty_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_files.empty_files(_lines(spark, tables_dir))


def missing_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_files.missing_columns(_lines(spark, tables_dir))


def bad_time_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_files.bad_time_files(_lines(spark, tables_dir))


def non_numeric_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_files.non_numeric_files(_lines(spark, tables_dir))


# ---------------------------------------------------------------- run log

def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "analysis_runs")


def run_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_history(_runs(spark, tables_dir))


def report_availability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.report_availability(_runs(spark, tables_dir), read_table(spark, tables_dir, "report_files"))


def symbol_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.symbol_popularity(_runs(spark, tables_dir))


def user_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.user_activity(_runs(spark, tables_dir))


def runs_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.runs_per_day(_runs(spark, tables_dir))


def orphan_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.orphan_runs(_runs(spark, tables_dir), read_table(spark, tables_dir, "users"))


def approx_distinct_users_per_symbol_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.approx_distinct_users_per_symbol(_runs(spark, tables_dir))


def stale_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.stale_reports(_runs(spark, tables_dir), read_table(spark, tables_dir, "report_files"))


# ---------------------------------------------------------------- statistical tests

def normality_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = series(spark, tables_dir)
    return stats.with_all_symbols(s, stats.normality_test(s))


def shapiro_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = series(spark, tables_dir)
    res = stats.shapiro_test(s)
    n = risk.return_moments(s).select("symbol", F.col("n_returns").alias("_n"))
    return (n.join(res, "symbol", "left")
            .select("symbol", F.coalesce(F.col("n"), F.col("_n")).alias("n"), "w", "pvalue"))


def adf_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.adf_test(series(spark, tables_dir))


def stationarity_verdict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.stationarity_verdict(adf_test_job(spark, tables_dir))


def normality_verdict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.normality_verdict(normality_test_job(spark, tables_dir))


def arima_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.arima_forecast(series(spark, tables_dir))


def statistical_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = series(spark, tables_dir)
    adf = stats.adf_test(s).select("symbol", F.col("stat").alias("adf_stat"), F.col("pvalue").alias("adf_pvalue"))
    k2 = stats.normality_test(s).select("symbol", F.col("pvalue").alias("normality_pvalue"))
    ac = risk.return_autocorr(s)
    ar = forecast.arima_forecast(s).select("symbol", F.col("forecast").alias("arima_forecast"),
                                           F.col("status").alias("arima_status"))
    return (stats.symbols(s).join(adf, "symbol", "left").join(k2, "symbol", "left")
            .join(ac, "symbol", "left").join(ar, "symbol", "left")
            .select("symbol", "adf_stat", "adf_pvalue", "normality_pvalue", "autocorr", "arima_forecast",
                    F.coalesce(F.col("arima_status"), F.lit("failed")).alias("arima_status")))


# ---------------------------------------------------------------- forecasts

def forecast_training_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_training_rows(series(spark, tables_dir))


def standardize_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.standardize_features(series(spark, tables_dir))


def forecast_next_bar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_next_bar(series(spark, tables_dir))


def forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_backtest(series(spark, tables_dir))


def volume_scenarios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scenarios from each symbol's last bar, standing in for a next-bar forecast."""
    s = series(spark, tables_dir)
    last = s.where(F.col("n") == F.col("_bars")).select("symbol", "open", "high", "low", "close")
    return forecast.volume_scenarios(last)


# ---------------------------------------------------------------- report figures

def key_findings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.key_findings_table(series(spark, tables_dir))


def formatted_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.formatted_metrics(series(spark, tables_dir))


# ---------------------------------------------------------------- reports

def _report_job(spark: SparkSession, tables_dir: str, profile: str) -> DataFrame:
    folder = run_folder(spark, f"report_{profile}")
    # Many report sections read the clean series; compute and store it once.
    s = materialize(series(spark, tables_dir), f"{folder}/series")
    rep = report.analysis_report(s, profile).unionByName(report.chart_rows(indicators.bounded_indicators(s)))
    report.write_reports(rep, f"{folder}/reports")
    return report.read_reports(spark, f"{folder}/reports").select(
        "symbol", "section", "position", "metric", "value", "text")


def analysis_report_full_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full report of every usable symbol, stored partitioned by symbol."""
    return _report_job(spark, tables_dir, "full")


def analysis_report_basic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short report (forecast, scenarios, snapshot, return statistics, trend) of every usable symbol."""
    return _report_job(spark, tables_dir, "basic")


# ---------------------------------------------------------------- batch requests

def run_analysis_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every analysis request, store reports and append the run log."""
    return run_requests(spark, read_table(spark, tables_dir, "analysis_requests"), _lines(spark, tables_dir),
                        run_folder(spark, "requests"))


def _answered(spark: SparkSession, tables_dir: str) -> str:
    """The store of answered requests, with a report for each that could be answered."""
    folder = kept_folder(spark, "answers", tables_dir, "analysis_requests", "bar_file_lines")
    answers.answer_requests(read_table(spark, tables_dir, "analysis_requests"), _lines(spark, tables_dir), folder)
    return folder


def requested_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the figures of its own report."""
    return answers.requested_reports(spark, _answered(spark, tables_dir))


def symbol_report_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the version of its symbol's report that it made, and the one served after it."""
    return report_versions(answers.answered_requests(spark, _answered(spark, tables_dir)))


def nightly_report_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the reports of symbols whose bars changed since their last run; the symbols, with what changed."""
    folder = kept_folder(spark, "refreshed_reports", tables_dir, "price_bars", "analysis_runs")
    refresh.refresh_reports(_bars(spark, tables_dir), series(spark, tables_dir), read_table(spark, tables_dir, "analysis_runs"), folder)
    return refresh.refreshed_symbols(spark, folder)


# ---------------------------------------------------------------- across symbols

def intraday_index_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index per minute and per day; the day bars are also stored as a clean series."""
    folder = run_folder(spark, "index_bars")
    out = materialize(market.intraday_index_bars(series(spark, tables_dir)), f"{folder}/bars")
    days = market.as_loaded_bars(out.where(F.col("scale") == "day"))
    materialize(clean.clean_series(days), f"{folder}/day_series")
    return out


def index_beta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = series(spark, tables_dir)
    return market.index_beta(s, market.day_bars(market.minute_bars(s)))


def market_breadth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_breadth(_bounded(spark, tables_dir))


def signal_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.signal_outcomes(series(spark, tables_dir))


# ---------------------------------------------------------------- streaming

def _stream_args(spark: SparkSession, tables_dir: str, name: str) -> dict:
    schema = read_table(spark, tables_dir, name).schema
    # As a pattern the path may name a single file or a folder of part files; a plain path must be a folder.
    return {"source": f"{table_path(tables_dir, name)[:-1]}[t]", "schema": schema}


def stream_bar_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the loaded bars through the upsert and return the curated table."""
    folder = kept_folder(spark, "stream_bar_upsert", tables_dir, "price_bars")
    sj.bar_upsert(spark, folder=folder, **_stream_args(spark, tables_dir, "price_bars"))
    return sj.curated_bars(spark, folder)


def stream_bar_file_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the uploaded files through validation and loading; return the loaded bars."""
    folder = kept_folder(spark, "stream_bar_file_ingest", tables_dir, "bar_file_lines")
    sj.bar_file_ingest(spark, folder=folder, **_stream_args(spark, tables_dir, "bar_file_lines"))
    return sj.ingested_bars(spark, folder)


def stream_run_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = kept_folder(spark, "stream_run_counts", tables_dir, "analysis_runs")
    sj.run_counts(spark, folder=folder, **_stream_args(spark, tables_dir, "analysis_runs"))
    return sj.current_run_counts(spark, folder)


def stream_latest_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = kept_folder(spark, "stream_latest_snapshot", tables_dir, "price_bars")
    sj.latest_snapshot(spark, folder=folder, **_stream_args(spark, tables_dir, "price_bars"))
    return sj.current_snapshot(spark, folder)
