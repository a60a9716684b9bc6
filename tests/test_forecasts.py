"""Boosted-tree forecasts: fits over many tasks, and the errors on bars held out."""

import numpy as np
import pytest
from helpers import bars_from_closes
from barlytics.operators import clean, forecast


def walks(seed, lengths):
    rng = np.random.default_rng(seed)
    return {name: [round(float(v), 2) for v in 50 * np.exp(np.cumsum(rng.normal(0, 0.02, n)))] for name, n in lengths.items()}


def test_forecasts_of_long_series_equal_those_within_a_task(spark):
    s = clean.clean_series(bars_from_closes(spark, walks(4, {"LONGA": 290, "SHORT": 230, "YOUNG": 40})))
    whole = {r.symbol: r for r in forecast.forecast_next_bar(s, trees=4).collect()}
    split = {r.symbol: r for r in forecast.forecast_next_bar(s, trees=4, max_rows_per_task=250).collect()}
    assert set(whole) == set(split) and whole["YOUNG"] == split["YOUNG"] and split["LONGA"].status == "ok"
    for symbol in ("LONGA", "SHORT"):
        assert split[symbol][1:5] == pytest.approx(whole[symbol][1:5], rel=1e-9)
