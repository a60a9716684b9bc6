"""Every query that has a plain-SQL statement matches it, on real and on odd tables."""

from __future__ import annotations

import pytest

from barlytics.operators import sql_equivalents as Q
from barlytics.plans import jobs
from compare import assert_same, duck

KEYS = {
    "describe_bars": ["symbol", "column"], "fibonacci_levels": ["symbol", "ratio"],
    "chart_series": ["symbol", "ts", "series"], "head_bars": ["symbol", "n"], "tail_bars": ["symbol", "back"],
    "correlation_matrix": ["symbol", "x", "y"], "run_history": ["pos"],
    "report_availability": ["username", "symbol", "analysis_date", "report_path", "status", "report_exists"],
    "symbol_popularity": ["rank"], "user_activity": ["username"], "runs_per_day": ["day"],
    "orphan_runs": ["username"], "stale_reports": ["username", "symbol", "analysis_date", "report_path"],
    "missing_sources": ["request_id"], "empty_files": ["file_path"],
    "standardize_features": ["symbol", "feature"], "volume_scenarios": ["symbol", "scenario"],
    "late_bar_arrivals": ["symbol", "ts", "loaded_at"], "validate_bar_files": ["file_path"],
    "missing_columns": ["file_path"], "bad_time_files": ["file_path"], "non_numeric_files": ["file_path"],
    "ingest_bar_files": ["file_path", "ts"], "risk_leaderboard": ["rank"], "bar_quality_audit": ["symbol"],
    "key_findings": ["symbol", "position"], "stream_run_counts": ["day", "symbol"],
    "stream_bar_file_ingest": ["file_path", "ts"],
    "intraday_index_bars": ["scale", "ts"], "market_breadth": ["day"], "signal_outcomes": ["signal", "horizon"],
    "symbol_report_history": ["request_id"], "nightly_report_refresh": ["symbol"],
}
NAMES = sorted(n[:-4].lower() for n in dir(Q) if n.endswith("_SQL"))


def _check(spark, tables_dir, name):
    got = getattr(jobs, f"{name}_job")(spark, tables_dir).toPandas()
    keys = KEYS.get(name) or (["symbol", "ts"] if "ts" in got.columns else ["symbol"])
    assert_same(got, duck(tables_dir, getattr(Q, f"{name.upper()}_SQL")), keys)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_tables(spark, odd, name):
    _check(spark, odd, name)
