"""Figures of a five-bar series worked out by hand from the definitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barlytics.operators import clean, risk
from helpers import bars_from_closes

CLOSES = [100.0, 102.0, 99.96, 104.958, 94.4622]   # returns 2, -2, 5, -10 percent


@pytest.fixture(scope="module")
def series(spark):
    return clean.clean_series(bars_from_closes(spark, {"ABCDE": CLOSES}))


def one(df, col):
    return df.collect()[0][col]


def test_return_moments(series):
    r = risk.return_moments(series).collect()[0]
    assert r.n_returns == 4
    assert r.mean_return == pytest.approx(-1.25, abs=1e-9)
    assert r.std_return == pytest.approx(6.5, abs=1e-9)


def test_return_shape(series):
    r = risk.return_shape(series).collect()[0]
    assert r.skewness == pytest.approx(-0.951297, abs=1e-6)
    assert r.kurtosis == pytest.approx(0.504324, abs=1e-6)


def test_value_at_risk(series):
    r = risk.value_at_risk(series).collect()[0]
    assert r.var95 == pytest.approx(-8.8, abs=1e-9)
    assert r.var99 == pytest.approx(-9.76, abs=1e-9)


def test_sharpe_both_units(series):
    assert one(risk.sharpe_ratio(series), "sharpe") == pytest.approx(-3.101247, abs=1e-6)
    assert one(risk.sharpe_ratio(series, compat=True), "sharpe") == pytest.approx(-3.053275, abs=1e-6)


def test_drawdown_both_units(series):
    assert one(risk.max_drawdown(series), "max_drawdown") == pytest.approx(-0.1, abs=1e-9)
    assert one(risk.max_drawdown(series, compat=True), "max_drawdown") == pytest.approx(-7.0, abs=1e-9)
    curve = risk.drawdown_curve(series, compat=True).orderBy("ts").collect()
    assert curve[0].wealth is None and curve[0].drawdown is None
    assert [round(r.wealth, 6) for r in curve[1:]] == [3.0, -3.0, -18.0, 162.0]
    assert [round(r.drawdown, 6) for r in curve[1:]] == [0.0, -2.0, -7.0, 0.0]


def test_annual_volatility_and_trend(series):
    assert one(risk.annual_volatility(series), "annual_volatility") == pytest.approx(103.184301, abs=1e-6)
    t = risk.period_trend(series).collect()[0]
    assert t.trend == "down"
    assert t.strength == pytest.approx(5.5378, abs=1e-9)


def test_fibonacci_levels(spark):
    ext = spark.createDataFrame([("ABCDE", 200.0, 100.0)], "symbol string, max_high double, min_low double")
    levels = [r.level for r in risk.fibonacci_levels(ext).orderBy("ratio").collect()]
    assert levels == pytest.approx([100, 123.6, 138.2, 150, 161.8, 178.6, 200])


def test_first_close_is_never_a_peak(spark):
    s = clean.clean_series(bars_from_closes(spark, {"ABCDE": [100.0, 50.0, 60.0]}))
    assert one(risk.max_drawdown(s), "max_drawdown") == pytest.approx(0.0)
