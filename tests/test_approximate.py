"""Approximate queries stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from barlytics.operators import risk
from barlytics.plans import jobs


def test_approx_var_rank_error(spark, sf01):
    s = jobs.series(spark, sf01)
    approx = {r.symbol: r for r in risk.approx_value_at_risk(s).collect()}
    rets = risk.returns(s).where(F.col("ret").isNotNull()).groupBy("symbol").agg(F.collect_list("ret").alias("r"))
    checked = 0
    for row in rets.collect():   # small test table: every symbol's returns fit in the test process
        xs = np.array(row.r)
        n = len(xs)
        for p, v in ((0.05, approx[row.symbol].var95), (0.01, approx[row.symbol].var99)):
            assert v in set(xs.tolist())
            assert (xs < v).sum() <= math.ceil((p + 0.01) * n)
            assert (xs <= v).sum() >= math.floor((p - 0.01) * n)
            checked += 1
    assert checked > 0
