"""Physical plans: no row-at-a-time Python, no pair-producing joins, no single-partition data flow."""

from __future__ import annotations

import pytest

from barlytics.plans import jobs

# Jobs that only read and compute (no stored output), checked on the smallest tables.
NAMES = [
    "upsert_price_bars", "bar_quality_audit", "late_bar_arrivals", "bar_gaps", "series_span", "daily_returns",
    "rolling_volatility", "moving_averages", "rsi", "ema", "macd", "bollinger_bands", "price_momentum",
    "volume_momentum", "bar_spreads", "ma_trend_flag", "drawdown_curve", "drawdown_curve_compat",
    "next_bar_targets", "head_bars", "tail_bars", "latest_snapshot", "market_snapshot", "chart_series",
    "golden_cross_events", "rsi_zone_changes", "describe_bars", "return_moments", "return_shape",
    "value_at_risk", "approx_value_at_risk", "sharpe_ratio", "max_drawdown", "annual_volatility",
    "correlation_matrix", "return_autocorr", "price_cyclicality", "volume_ratio", "volatility_outlook",
    "period_trend", "fibonacci_levels", "risk_summary", "risk_leaderboard", "recommendations", "key_findings",
    "normality_test", "shapiro_test", "adf_test", "arima_forecast", "forecast_training_rows",
    "standardize_features", "forecast_next_bar", "formatted_metrics", "missing_sources", "empty_files",
    "missing_columns", "bad_time_files", "non_numeric_files", "run_history", "report_availability",
    "symbol_popularity", "user_activity", "runs_per_day", "orphan_runs", "approx_distinct_users_per_symbol",
    "stale_reports",
]
# Ordered positions need the size of every shuffle partition in one place: one row per partition.
SINGLE_PARTITION_ALLOWED = {"run_history"}


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, sf001, name):
    df = getattr(jobs, f"{name}_job")(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan            # no row-at-a-time Python UDF
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in SINGLE_PARTITION_ALLOWED:
        assert "SinglePartition" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = jobs.run_history_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(username), EqualTo(username,batch_scheduler)]" in plan
    snap = jobs.upsert_price_bars_job(spark, sf001).select("symbol", "ts", "close")
    assert "ReadSchema" in snap._jdf.queryExecution().executedPlan().toString()
