"""Warm-up limits, zero divisors, exact thresholds and degenerate series."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barlytics.operators import clean, forecast, indicators, risk, signals
from helpers import bars_from_closes


def test_only_rises_and_only_falls(spark):
    s = clean.clean_series(bars_from_closes(spark, {"UPUPU": [float(i) for i in range(1, 31)],
                                                     "DOWNS": [float(40 - i) for i in range(30)]}))
    snap = {r.symbol: r for r in signals.latest_snapshot(s).collect()}
    assert snap["UPUPU"].rsi == pytest.approx(100.0)
    assert snap["DOWNS"].rsi == pytest.approx(0.0)


def test_constant_close(spark):
    s = clean.clean_series(bars_from_closes(spark, {"FLATT": [10.0] * 60}))
    snap = signals.market_snapshot(signals.latest_snapshot(s)).collect()[0]
    assert snap.rsi is None and snap.rsi_zone == "neutral" and snap.trend == "flat"
    assert risk.sharpe_ratio(s).collect()[0].sharpe is None
    assert risk.return_autocorr(s).collect()[0].autocorr is None
    flags = {r.trend_flag for r in indicators.bounded_indicators(s).select("trend_flag").collect()}
    assert flags == {-1}
    assert risk.period_trend(s).collect()[0].trend == "down"


def test_warm_up_limits(spark):
    s = clean.clean_series(bars_from_closes(spark, {"LONGS": [100.0 + (i % 7) - 3 * (i % 3) for i in range(260)]}))
    b = indicators.bounded_indicators(s)
    first = b.groupBy().agg(*[F.min(F.when(F.col(c).isNotNull(), F.col("n"))).alias(c) for c in
                              ("ret", "momentum", "rsi", "ma20", "bb_upper", "vol20", "ma50", "ma200")]).collect()[0]
    assert first.asDict() == {"ret": 2, "momentum": 6, "rsi": 14, "ma20": 20, "bb_upper": 20, "vol20": 21,
                              "ma50": 50, "ma200": 200}
    assert forecast.forecast_training_rows(s).count() == 60


@pytest.mark.parametrize("bars,rows", [(200, 0), (201, 1)])
def test_training_rows_need_200_bars(spark, bars, rows):
    s = clean.clean_series(bars_from_closes(spark, {"SHORT": [50.0 + (i % 5) for i in range(bars)]}))
    assert forecast.forecast_training_rows(s).count() == rows
    if rows == 0:
        assert forecast.forecast_next_bar(s).collect()[0].status == "insufficient_history"


def test_series_without_volume(spark):
    s = clean.clean_series(bars_from_closes(spark, {"NOVOL": [10.0 + i for i in range(30)]}, volume=None))
    vm = {r.volume_momentum for r in indicators.bounded_indicators(s).select("volume_momentum").collect()}
    assert vm == {0.0}
    assert risk.volume_ratio(s).collect()[0].ratio == 1.0


def test_all_zero_volume(spark):
    s = clean.clean_series(bars_from_closes(spark, {"ZEROV": [10.0 + i for i in range(30)]}, volume=0.0))
    assert risk.volume_ratio(s).collect()[0].ratio == 1.0
    vm = [r.volume_momentum for r in indicators.bounded_indicators(s).where("n > 5").collect()]
    assert all(v is None for v in vm)


def test_exact_thresholds(spark):
    df = spark.createDataFrame([("A", 70.0), ("B", 30.0), ("C", None)], "symbol string, rsi double")
    assert {r.zone for r in signals.rsi_zone(df).collect()} == {"neutral"}
    vr = spark.createDataFrame([("A", 1.5), ("B", 0.5)], "symbol string, ratio double")
    assert {r.regime for r in signals.volume_regime(vr).collect()} == {"normal"}
    sh = spark.createDataFrame([("A", 0.0)], "symbol string, sharpe double")
    assert signals.sharpe_grade(sh).collect()[0].grade == "low"
    assert signals.performance_grade(sh).collect()[0].grade == "medium"


def test_cleaning_keeps_latest_version_and_drops_broken_symbols(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1, 6)
    rows = [
        # made-up loads: an exact repeat, a later revision, and a symbol with a NaN price
        ("AAAAA", t, 1.0, 2.0, 0.5, 1.5, 10.0, "a.csv", t),
        ("AAAAA", t, 1.0, 2.0, 0.5, 1.5, 10.0, "a.csv", t),
        ("AAAAA", t, 1.0, 2.0, 0.5, 1.7, 11.0, "b.csv", t + dt.timedelta(days=1)),
        (" AAAAA", t, 1.0, 2.0, 0.5, 1.5, None, "c.csv", t),
        ("BBBBB", t, 1.0, 2.0, 0.5, float("nan"), 10.0, "d.csv", t),
        ("CCCCC", t, 1.0, 2.0, 0.5, 1.0, None, "e.csv", t),
        ("CCCCC", t + dt.timedelta(days=1), 1.0, 2.0, 0.5, 1.0, 5.0, "e.csv", t),
    ]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, open double, high double, low double, "
                                     "close double, volume double, source_file string, loaded_at timestamp_ntz")
    out = {(r.symbol, r.close) for r in clean.clean_bars(clean.clean_series(df)).collect()}
    assert out == {("AAAAA", 1.7), (" AAAAA", 1.5)}
    up = {r.symbol: r.versions for r in clean.upsert_bars(df).collect() if r.symbol == "AAAAA"}
    assert up == {"AAAAA": 2}


def test_stored_symbol_partitions_stay_strings(spark, tmp_path):
    from barlytics.session import materialize

    # made-up symbols: one looks like a number, one has a leading space
    s = clean.clean_series(bars_from_closes(spark, {"12345": [1.0, 2.0], " ABCD": [3.0, 4.0]}))
    back = materialize(clean.clean_bars(s), str(tmp_path / "clean"), partition_by=["symbol"])
    assert dict(back.dtypes)["symbol"] == "string"
    assert {r.symbol for r in back.collect()} == {"12345", " ABCD"}


def test_verdicts_do_not_depend_on_the_price_scale(spark):
    from barlytics.operators import indicators, signals

    closes = [100 + k * 0.5 for k in range(80)]
    scaled = {f"S{i}": [c * f for c in closes] for i, f in enumerate((1.0, 1e-10, 1e10))}
    s = clean.clean_series(bars_from_closes(spark, scaled))
    states = signals.trend_state(signals.latest_snapshot(s)).collect()
    assert {(r.trend5, r.trend3) for r in states} == {("strong_up", "up")} and len(states) == 3
    last = indicators.bounded_indicators(s).where("n = _bars").select("trend_flag").collect()
    assert [r.trend_flag for r in last] == [1, 1, 1]
