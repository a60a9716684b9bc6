"""Statistical tests and models against direct computations and known behaviour."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from barlytics.operators import clean, stats
from helpers import bars_from_closes
import naive_boosting


def _walks(seed: int, symbols: int, bars: int, normal: bool = True) -> dict[str, list[float]]:
    rng = np.random.default_rng(seed)
    out = {}
    for k in range(symbols):
        steps = rng.normal(0, 0.01, bars) if normal else rng.standard_t(2, bars) * 0.01
        out[f"S{k:04d}"] = [float(v) for v in 100 * np.exp(np.cumsum(steps))]
    return out


@pytest.fixture(scope="module")
def null_series(spark):
    return clean.clean_series(bars_from_closes(spark, _walks(11, 200, 80)))


def test_normality_tests_reject_about_five_percent_of_normal_samples(null_series):
    k2 = [r.pvalue for r in stats.normality_test(null_series).collect()]
    sw = [r.pvalue for r in stats.shapiro_test(null_series).collect()]
    assert 0.0 <= np.mean(np.array(k2) < 0.05) <= 0.13
    assert 0.0 <= np.mean(np.array(sw) < 0.05) <= 0.13
    assert all(0 <= p <= 1 for p in sw)


def test_normality_tests_reject_heavy_tails(spark):
    s = clean.clean_series(bars_from_closes(spark, _walks(5, 20, 300, normal=False)))
    k2 = [r.pvalue for r in stats.normality_test(s).collect()]
    sw = [r.pvalue for r in stats.shapiro_test(s).collect()]
    assert np.mean(np.array(k2) < 0.05) > 0.8
    assert np.mean(np.array(sw) < 0.05) > 0.8


def _adf_direct(y: np.ndarray) -> tuple[float, int, int]:
    n = len(y)
    kmax = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    dy = np.diff(y)

    def design(k, start):
        rows = []
        for t in range(start, n):           # t is a 0-based index of y; dy index t-1
            rows.append([1.0, y[t - 1]] + [dy[t - 1 - j] for j in range(1, k + 1)])
        return np.array(rows), dy[start - 1:]

    best = None
    for k in range(kmax + 1):
        X, z = design(k, kmax + 1)
        beta, *_ = np.linalg.lstsq(X, z, rcond=None)
        ssr = float(((z - X @ beta) ** 2).sum())
        aic = len(z) * math.log(ssr / len(z)) + 2 * (k + 2)
        if best is None or aic < best[0]:
            best = (aic, k)
    k = best[1]
    X, z = design(k, k + 1)
    beta, *_ = np.linalg.lstsq(X, z, rcond=None)
    resid = z - X @ beta
    sigma2 = float(resid @ resid) / (len(z) - X.shape[1])
    cov = sigma2 * np.linalg.inv(X.T @ X)
    return beta[1] / math.sqrt(cov[1, 1]), k, len(z)


def test_adf_agrees_with_direct_least_squares(spark):
    closes = _walks(3, 4, 400)
    closes["MEANR"] = [float(v) for v in 100 + np.random.default_rng(9).normal(0, 1, 400)]
    s = clean.clean_series(bars_from_closes(spark, closes))
    got = {r.symbol: r for r in stats.adf_test(s, chunk_rows=150).collect()}
    for sym, c in closes.items():
        stat, k, nobs = _adf_direct(np.array(c))
        assert got[sym].used_lag == k
        assert got[sym].nobs == nobs
        assert got[sym].stat == pytest.approx(stat, rel=1e-6)
    assert got["MEANR"].pvalue < 0.01


def test_mackinnon_spot_values():
    assert stats.mackinnon_pvalue(-3.43) == pytest.approx(0.0100, abs=2e-4)
    assert stats.mackinnon_pvalue(-2.86) == pytest.approx(0.0502, abs=2e-4)
    assert stats.mackinnon_pvalue(-2.57) == pytest.approx(0.0994, abs=2e-4)


def test_adf_holds_few_regressor_rows_at_a_time():
    """The regressors of all these bars would take 160 MB."""
    n = 200_000
    bars = pd.DataFrame({"symbol": "LONGA", "n": np.arange(1, n + 1), "close": np.random.default_rng(2).normal(size=n).cumsum(),
                         "_own": True, "_K": 97, "_mean": 0.0})
    tracemalloc.start()
    found = stats._gram_chunk(bars)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6
    common = found[(found["kind"] == "G") & (found["i"] == 0) & (found["j"] == 0)]
    assert common["v"].tolist() == [n - 98]


def test_arima_fails_on_a_straight_line(spark):
    from barlytics.operators import forecast

    closes = {"LINEA": [10 + k / 10 for k in range(60)], "FLATA": [7.0] * 60}
    s = clean.clean_series(bars_from_closes(spark, closes))
    for most in (1000, 20):
        got = forecast.arima_forecast(s, max_bars_per_task=most).collect()
        assert {(r.symbol, r.status, r.forecast) for r in got} == {("LINEA", "failed", None), ("FLATA", "failed", None)}


def test_long_series_arima_is_summed_over_chunks(spark):
    from barlytics.operators import forecast

    rng = np.random.default_rng(8)
    e = rng.normal(size=1301)
    d = np.zeros(1300)
    for t in range(1300):
        d[t] = (0.5 * d[t - 1] if t else 0.0) + e[t + 1] - 0.2 * e[t]
    closes = {"LONGA": [float(v) for v in 100 + np.cumsum(d)]}
    s = clean.clean_series(bars_from_closes(spark, closes))
    whole = forecast.arima_forecast(s).collect()[0]
    split = forecast.arima_forecast(s, max_bars_per_task=500, chunk_rows=450).collect()[0]
    assert whole.status == split.status == "ok"
    assert split.forecast == pytest.approx(whole.forecast, abs=1e-6)


def _closes_from_returns(rets):
    closes = [100.0]
    for r in rets:
        closes.append(closes[-1] * (1 + r / 100))
    return closes


def test_shapiro_three_values_closed_form(spark):
    # Returns 1, 2 and 4 percent: W = (sqrt(1/2) * (4 - 1))^2 / sum of squares about the mean.
    s = clean.clean_series(bars_from_closes(spark, {"THREE": _closes_from_returns([1.0, 2.0, 4.0])}))
    r = stats.shapiro_test(s).collect()[0]
    xs = np.array([1.0, 2.0, 4.0])
    w = (math.sqrt(0.5) * 3.0) ** 2 / ((xs - xs.mean()) ** 2).sum()
    p = 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
    assert r.n == 3
    assert r.w == pytest.approx(w, rel=1e-6)
    assert r.pvalue == pytest.approx(p, rel=1e-5)


def test_shapiro_is_null_without_enough_different_returns(spark):
    closes = {"FLATT": [7.0] * 30, "STEADY": _closes_from_returns([1.0] * 30), "TWORE": [1.0, 2.0, 3.0], "ONERE": [1.0, 2.0], "NONER": [1.0]}
    s = clean.clean_series(bars_from_closes(spark, closes))
    found = {r.symbol: r for r in stats.with_all_symbols(s, stats.shapiro_test(s)).collect()}
    assert {k: (r.w, r.pvalue) for k, r in found.items()} == dict.fromkeys(closes, (None, None))
    assert (found["FLATT"].n, found["TWORE"].n) == (29, 2)


def test_shapiro_normal_quantiles_give_w_near_one(spark):
    from statistics import NormalDist

    n = 60
    rets = [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    order = np.random.default_rng(1).permutation(n)            # arrival order must not matter
    s = clean.clean_series(bars_from_closes(spark, {"NORML": _closes_from_returns([rets[i] for i in order])}))
    r = stats.shapiro_test(s).collect()[0]
    assert r.n == n and r.w > 0.99 and r.pvalue > 0.5


def test_forecast_matches_plain_boosting_on_training_rows(spark):
    from barlytics.operators import forecast

    rng = np.random.default_rng(12)
    closes = [float(v) for v in 50 * np.exp(np.cumsum(rng.normal(0, 0.02, 236)))]
    s = clean.clean_series(bars_from_closes(spark, {"WALKS": closes}))
    got = forecast.forecast_next_bar(s, trees=15).collect()[0]
    rows = forecast.forecast_training_rows(s).toPandas()
    scale = forecast.standardize_features(s).toPandas().set_index("feature")
    feats = list(forecast.FEATURES)
    X = (rows[feats] - scale.loc[feats, "mean"].to_numpy()) / scale.loc[feats, "scale"].to_numpy()
    x_last = scale.loc[feats, "last_z"].to_numpy()
    assert len(rows) == 236 - 200 and got.status == "ok"
    for lab in forecast.LABELS:
        want = naive_boosting.fit_predict(X.to_numpy(), rows[lab].to_numpy(), x_last, trees=15)
        assert getattr(got, lab) == pytest.approx(want, rel=1e-9)
