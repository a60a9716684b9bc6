"""Reports and display text agree with the queries they are assembled from."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from barlytics.operators import report, risk, signals
from barlytics.plans import jobs

FULL_SECTIONS = {"forecast", "scenarios", "snapshot", "returns", "trend", "profile", "tests", "risk",
                 "fibonacci", "findings", "recommendations"}
BASIC_SECTIONS = {"forecast", "scenarios", "snapshot", "returns", "trend"}


@pytest.fixture(scope="module")
def series(spark, sf001):
    return jobs.series(spark, sf001)


@pytest.fixture(scope="module")
def full(series):
    return report.analysis_report(series, "full").cache()


def test_sections_by_profile(series, full):
    basic = report.analysis_report(series, "basic")
    assert {r.section for r in full.select("section").distinct().collect()} == FULL_SECTIONS
    assert {r.section for r in basic.select("section").distinct().collect()} == BASIC_SECTIONS
    per_symbol = {r.symbol: r.n for r in full.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(set(per_symbol.values())) == 1          # every symbol gets the same rows
    assert set(per_symbol) == {r.symbol for r in series.select("symbol").distinct().collect()}


def test_report_values_equal_component_queries(series, full):
    rep = {(r.symbol, r.section, r.metric): r for r in full.collect()}
    for r in risk.risk_summary(series).collect():
        assert rep[(r.symbol, "risk", "var95")].value == pytest.approx(r.var95, nan_ok=True) if r.var95 is not None \
            else rep[(r.symbol, "risk", "var95")].value is None
        if r.sharpe is not None:
            assert rep[(r.symbol, "risk", "sharpe")].value == pytest.approx(r.sharpe)
    for r in signals.market_snapshot(signals.latest_snapshot(series)).collect():
        assert rep[(r.symbol, "snapshot", "trend")].text == r.trend
        assert rep[(r.symbol, "snapshot", "rsi_zone")].text == r.rsi_zone
        assert rep[(r.symbol, "snapshot", "close")].text == f"{r.close:.2f} TL"
    wide = risk.risk_summary(series).join(risk.annual_volatility(series).select("symbol", "annual_volatility"), "symbol")
    for rule, metric, column in ((signals.risk_level, "risk_level", "level"), (signals.drawdown_grade, "drawdown_grade", "grade"),
                                 (signals.performance_grade, "performance_grade", "grade")):
        for r in rule(wide).collect():
            assert rep[(r.symbol, "risk", metric)].text == r[column]
    for r in risk.fibonacci_levels(risk.price_extremes(series)).collect():
        key = (r.symbol, "fibonacci", f"level_{r.ratio:g}")
        assert rep[key].value == pytest.approx(r.level)


def test_stored_reports_replace_only_written_symbols(spark, full, tmp_path):
    path = str(tmp_path / "reports")
    report.write_reports(full, path)
    one = full.select("symbol").distinct().orderBy("symbol").first().symbol
    # A rerun for one symbol, with every value changed, replaces that symbol only.
    report.write_reports(full.where(F.col("symbol") == one).withColumn("text", F.lit("rerun")), path)
    stored = report.read_reports(spark, path)
    assert stored.count() == full.count()
    assert {r.text for r in report.read_reports(spark, path, [one]).collect()} == {"rerun"}


def test_formatted_metrics(series):
    rows = report.formatted_metrics(series).collect()
    metrics = {m for m, _, _ in report.METRIC_FORMATS}
    assert {r.metric for r in rows} == metrics
    patterns = {"%.2f TL": r"^-?\d+\.\d{2} TL$", "%.2f": r"^-?\d+\.\d{2}$", "%.2f%%": r"^-?\d+\.\d{2}%$",
                "%.4f": r"^-?\d+\.\d{4}$", "%.1f%%": r"^-?\d+\.\d%$"}
    fmt = {m: f for m, f, _ in report.METRIC_FORMATS}
    for r in rows:
        if r.text is not None:
            assert re.match(patterns[fmt[r.metric]], r.text), (r.metric, r.text)
    dd = {r.symbol: r.max_drawdown for r in risk.max_drawdown(series).collect()}
    for r in rows:
        if r.metric == "max_drawdown" and dd[r.symbol] is not None:
            assert r.text == f"{dd[r.symbol] * 100:.2f}%" or abs(float(r.text[:-1]) - dd[r.symbol] * 100) <= 0.005


def test_statistical_summary_has_every_symbol(spark, sf001, series):
    out = jobs.statistical_summary_job(spark, sf001).collect()
    assert {r.symbol for r in out} == {r.symbol for r in series.select("symbol").distinct().collect()}
    assert all(r.arima_status in ("ok", "failed") for r in out)
    assert all((r.arima_forecast is None) == (r.arima_status == "failed") for r in out)
