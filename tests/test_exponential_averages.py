"""Exponential averages are those of the recursion from bar 1, however a series is cut into chunks."""

import numpy as np
import pytest
from helpers import bars_from_closes

from barlytics.operators import clean, indicators


def recursion(closes):
    fast = slow = closes[0]
    signal, out = 0.0, []
    for x in closes:
        fast, slow = fast + 2 / 13 * (x - fast), slow + 2 / 27 * (x - slow)
        signal += 2 / 10 * (fast - slow - signal)
        out.append((fast, slow, fast - slow, signal))
    return out


@pytest.mark.parametrize("chunk_rows", [1, 7, 60, 1000])
def test_averages_equal_the_recursion_for_any_chunk_size(spark, chunk_rows):
    rng = np.random.default_rng(chunk_rows)
    closes = {"LONGA": [float(v) for v in 40 + rng.normal(size=90).cumsum()], "SHORT": [3.0, 4.0, 2.5], "ONEBA": [9.0]}
    series = clean.clean_series(bars_from_closes(spark, closes)).cache()
    found = indicators.ema_indicators(series, chunk_rows=chunk_rows).orderBy("symbol", "ts").collect()
    want = [values for symbol in sorted(closes) for values in recursion(closes[symbol])]
    assert [tuple(r)[2:] for r in found] == [pytest.approx(w, abs=1e-11) for w in want]


def test_all_indicators_come_from_one_shuffle_without_a_join(spark, sf001):
    from barlytics.plans import jobs

    series = jobs.series(spark, sf001)
    plan = indicators.indicators(series)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    whole = indicators.indicators(series).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    split = indicators.indicators(series, chunk_rows=210).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    for c in whole.columns:
        if whole[c].dtype == float:
            np.testing.assert_allclose(split[c], whole[c], rtol=1e-9, atol=1e-9)
        else:
            assert (split[c] == whole[c]).all()
