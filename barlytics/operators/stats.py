"""Normality and unit-root tests per symbol.

* D'Agostino-Pearson K² needs only the sample moments, so it is one
  algebraic aggregate plus column arithmetic.
* Shapiro-Wilk needs the rank of every return. Ranks come from
  ``rank_within`` (distinct values placed range by range), the expected normal order
  statistics from the AS 241 quantile as a column expression, and W from a
  handful of sums and the four extreme order statistics, following Royston's
  AS R94 (1995).
* The augmented Dickey-Fuller test regresses close differences on lagged
  values. The cross-product (Gram) matrix of all candidate regressors is
  summed per chunk of bars in a small NumPy pass and added up per symbol;
  only that matrix, not the series, reaches the per-symbol solve that picks
  the lag by AIC and computes the t-statistic.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.columns import finite_or_null
from barlytics.functions.normal import norm_cdf, norm_ppf_col, norm_sf_udf
from barlytics.operators.indicators import daily_return
from barlytics.operators.series import chunked, rank_within, spread


def _returns(series: DataFrame) -> DataFrame:
    return series.select("symbol", "n", daily_return().alias("ret"))


def symbols(series: DataFrame) -> DataFrame:
    return series.select("symbol").distinct()


# ---------------------------------------------------------------- K-squared

def normality_test(series: DataFrame) -> DataFrame:
    """D'Agostino-Pearson K² on percent returns; NULL below 8 returns or for constant returns."""
    g = _returns(series).groupBy("symbol").agg(
        F.count("ret").alias("n"), F.skewness("ret").alias("_g1"), F.kurtosis("ret").alias("_g2"),
        F.var_pop("ret").alias("_m2"))
    # Each step is its own column so no sub-expression is repeated in the plan.
    # _nn is NULL where the test cannot run, so no formula below ever divides by zero.
    c = F.col
    g = g.withColumn("_nn", F.when((c("n") >= 8) & (c("_m2") > 0), c("n").cast("double")))
    n = c("_nn")
    g = g.withColumns({
        "_y": c("_g1") * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2))),
        "_beta2": 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)),
        "_x": (c("_g2") + 3 - 3 * (n - 1) / (n + 1))
        / F.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))),
        "_sb1": 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))),
    })
    g = g.withColumns({"_w2": F.sqrt(2 * (c("_beta2") - 1)) - 1,
                       "_a": 6 + 8 / c("_sb1") * (2 / c("_sb1") + F.sqrt(1 + 4 / (c("_sb1") * c("_sb1"))))})
    g = g.withColumns({"_z1": F.asinh(c("_y") / F.sqrt(2 / (c("_w2") - 1))) / F.sqrt(0.5 * F.log(c("_w2"))),
                       "_den": 1 + c("_x") * F.sqrt(2 / (c("_a") - 4))})
    g = g.withColumn("_z2", (1 - 2 / (9 * c("_a"))
                             - F.signum(c("_den")) * F.cbrt(F.try_divide(1 - 2 / c("_a"), F.abs(c("_den")))))
                     / F.sqrt(2 / (9 * c("_a"))))
    g = g.withColumn("k2", finite_or_null(F.when(c("_den") != 0, c("_z1") * c("_z1") + c("_z2") * c("_z2"))))
    k2 = c("k2")
    return g.select("symbol", "n", k2.alias("k2"), F.exp(-k2 / 2).alias("pvalue"))


# ---------------------------------------------------------------- Shapiro-Wilk

# Royston (1995) polynomial coefficients, lowest power first.
SW_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)   # a[n] in 1/sqrt(n)
SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)   # a[n-1] in 1/sqrt(n)
SW_C3 = (0.544, -0.39978, 0.025054, -6.714e-4)                       # mean, 4 <= n <= 11, in n
SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)                     # log sd, 4 <= n <= 11, in n
SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)                    # mean, n >= 12, in log n
SW_C6 = (-0.4803, -0.082676, 0.0030302)                              # log sd, n >= 12, in log n
SW_G = (-2.273, 0.459)                                               # gamma bound, n <= 11, in n


def _poly(coef, x):
    acc = F.lit(coef[-1])
    for c in reversed(coef[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def shapiro_test(series: DataFrame) -> DataFrame:
    """Shapiro-Wilk W and p-value of percent returns (AS R94); NULL below 3 returns or if constant."""
    r = _returns(series).where(F.col("ret").isNotNull()).select("symbol", "ret")
    ranked = rank_within(r, ["symbol"], "ret")
    i = F.col("_rank") + 1
    nn = F.col("_n").cast("double")
    m = norm_ppf_col((i - 0.375) / (nn + 0.25))
    x = F.col("ret")
    g = ranked.withColumn("_m", m).groupBy("symbol").agg(
        F.first("_n").alias("n"),
        F.sum(F.col("_m") * F.col("_m")).alias("_M"),
        F.sum(F.col("_m") * x).alias("_S"),
        F.var_pop(x).alias("_vp"),
        *[F.max(F.when(F.col("_rank") == k, F.col(c))).alias(f"_{c}{k}")
          for k in (0, 1) for c in ("ret", "_m")],
        *[F.max(F.when(F.col("_rank") == F.col("_n") - 1 - k, F.col(c))).alias(f"_{c}n{k}")
          for k in (0, 1) for c in ("ret", "_m")])
    # Each step is its own column so no sub-expression is repeated in the plan.
    # n is NULL where the test cannot run, so no formula below ever divides by zero.
    c = F.col
    # Returns that differ by rounding noise only are constant.
    noise = 1e-10 * F.greatest(F.abs("_ret0"), F.abs("_retn0"))
    g = g.withColumn("_nn", F.when((c("n") >= 3) & (c("_retn0") - c("_ret0") > noise), c("n").cast("double")))
    g = g.withColumn("_rsn", 1 / F.sqrt(c("_nn")))
    g = g.withColumns({"_an": _poly(SW_C1, c("_rsn")) + F.try_divide(c("__mn0"), F.sqrt(c("_M"))),
                       "_an1": _poly(SW_C2, c("_rsn")) + F.try_divide(c("__mn1"), F.sqrt(c("_M"))),
                       "_big": c("_nn") > 5,
                       "_d1": c("_retn0") - c("_ret0"),
                       "_d2": c("_retn1") - c("_ret1")})
    g = g.withColumn("_fac", F.when(c("_big"), F.sqrt(F.try_divide(
        c("_M") - 2 * c("__mn0") * c("__mn0") - 2 * c("__mn1") * c("__mn1"),
        1 - 2 * c("_an") * c("_an") - 2 * c("_an1") * c("_an1"))))
        .otherwise(F.sqrt(F.try_divide(c("_M") - 2 * c("__mn0") * c("__mn0"), 1 - 2 * c("_an") * c("_an")))))
    # Sum of m[i] * x[i] over the order statistics that use the plain m[i] / fac weights.
    g = g.withColumn("_mid", F.when(c("_big"), c("_S") - c("__mn0") * c("_d1") - c("__mn1") * c("_d2"))
                     .otherwise(c("_S") - c("__mn0") * c("_d1")))
    g = g.withColumn("_lin", F.when(c("_nn") == 3, F.lit(math.sqrt(0.5)) * c("_d1")).otherwise(
        c("_an") * c("_d1") + F.when(c("_big"), c("_an1") * c("_d2")).otherwise(F.lit(0.0))
        + F.try_divide(c("_mid"), c("_fac"))))
    # least and greatest pass over nulls, so both results say themselves where there is no test.
    g = g.withColumn("w", F.when(c("_nn").isNotNull(), F.least(F.try_divide(c("_lin") * c("_lin"), c("_vp") * c("_nn")), F.lit(1.0))))
    g = g.withColumns({"_w1": F.log(1 - c("w")), "_small": c("_nn") <= 11, "_lnn": F.log(c("_nn")),
                       "_gamma": _poly(SW_G, c("_nn"))})
    g = g.withColumns({
        "_y": F.when(c("_small"), -F.log(c("_gamma") - c("_w1"))).otherwise(c("_w1")),
        "_mu": F.when(c("_small"), _poly(SW_C3, c("_nn"))).otherwise(_poly(SW_C5, c("_lnn"))),
        "_sd": F.when(c("_small"), F.exp(_poly(SW_C4, c("_nn")))).otherwise(F.exp(_poly(SW_C6, c("_lnn")))),
        "_cap": c("_small") & (c("_w1") >= c("_gamma")),
    })
    g = g.withColumn("_z", F.when((c("_nn") > 3) & ~c("_cap"), (c("_y") - c("_mu")) / c("_sd")))
    p3 = F.greatest(F.lit(0.0), F.lit(6 / math.pi) * (F.asin(F.sqrt(c("w"))) - F.lit(math.pi / 3)))
    p = (F.when(c("w").isNull(), F.lit(None).cast("double"))
         .when(c("_nn") == 3, p3)
         .when(c("_cap"), F.lit(1e-99))
         .otherwise(finite_or_null(norm_sf_udf(c("_z")))))
    out = g.withColumn("pvalue", F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))))
    return out.select("symbol", "n", "w", "pvalue")


def with_all_symbols(series: DataFrame, df: DataFrame) -> DataFrame:
    return symbols(series).join(df, "symbol", "left")


# ---------------------------------------------------------------- augmented Dickey-Fuller

def adf_max_lag(n: int) -> int:
    return min(math.ceil(12.0 * (n / 100.0) ** 0.25), n // 2 - 2)


def mackinnon_pvalue(stat: float) -> float:
    """MacKinnon (1994) one-sided p-value approximation, constant-only case."""
    if stat < -18.83:
        return 0.0
    if stat > 2.74:
        return 1.0
    if stat <= -1.61:
        return norm_cdf(2.1659 + 1.4412 * stat + 0.038269 * stat * stat)
    return norm_cdf(1.7339 + 0.93202 * stat - 0.12745 * stat ** 2 - 0.010368 * stat ** 3)


GRAM_ROWS = 8192            # bars whose regressors are held at a time
GRAM_CHUNK_ROWS = 250_000   # bars that a task reads at a time
GRAM_SCHEMA = "symbol string, kind string, t long, i int, j int, v double"


def _gram_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Cross-products of [1, y(t-1), dy(t-1..t-K), dy(t)] over the chunk's own bars.

    Rows with t >= K + 2 (the common sample of every lag order) are summed;
    the first K usable rows are returned one by one so the chosen order can
    be refitted on its full sample.
    """
    pdf = pdf.sort_values("n")
    sym = pdf["symbol"].iloc[0]
    kk = int(pdf["_K"].iloc[0])
    n = pdf["n"].to_numpy()
    y = pdf["close"].to_numpy(dtype="float64") - float(pdf["_mean"].iloc[0])
    dy = np.diff(y, prepend=np.nan)
    lags = np.lib.stride_tricks.sliding_window_view(np.concatenate((np.full(kk + 1, np.nan), dy)), kk + 1)[:, :0:-1]

    def regressors(at: np.ndarray) -> np.ndarray:
        return np.column_stack((np.ones(len(at)), np.where(at > 0, y[at - 1], np.nan), lags[at], dy[at]))

    own = pdf["_own"].to_numpy()
    common = np.flatnonzero(own & (n >= kk + 2))
    out = []
    if len(common):
        # A table of regressors is many times larger than the bars, so it is never built as a whole.
        g = np.zeros((kk + 3, kk + 3))
        for k in range(0, len(common), GRAM_ROWS):
            z = regressors(common[k:k + GRAM_ROWS])
            g += z.T @ z
        ii, jj = np.triu_indices(kk + 3)
        out.append(pd.DataFrame({"symbol": sym, "kind": "G", "t": -1, "i": ii.astype("int32"),
                                 "j": jj.astype("int32"), "v": g[ii, jj]}))
    early = np.flatnonzero(own & (n >= 2) & (n < kk + 2))
    for t_idx, z in zip(early, regressors(early)):
        out.append(pd.DataFrame({"symbol": sym, "kind": "E", "t": int(n[t_idx]),
                                 "i": np.arange(kk + 3, dtype="int32"), "j": np.int32(0),
                                 "v": z}))
    if not out:
        return pd.DataFrame({c: pd.Series(dtype=d) for c, d in
                             [("symbol", "object"), ("kind", "object"), ("t", "int64"), ("i", "int32"),
                              ("j", "int32"), ("v", "float64")]})
    return pd.concat(out, ignore_index=True)


ADF_SCHEMA = "symbol string, stat double, pvalue double, used_lag int, nobs long"


def _solve(g: np.ndarray, cols: list[int], target: int) -> tuple[np.ndarray, float, np.ndarray] | None:
    xtx = g[np.ix_(cols, cols)]
    xty = g[cols, target]
    try:
        beta = np.linalg.solve(xtx, xty)
        inv = np.linalg.inv(xtx)
    except np.linalg.LinAlgError:
        return None
    ssr = float(g[target, target] - beta @ xty)
    return beta, ssr, inv


def _adf_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
    sym = pdf["symbol"].iloc[0]
    kk = int(pdf["_K"].iloc[0])
    n = int(pdf["_bars"].iloc[0])
    none = pd.DataFrame({"symbol": [sym], "stat": [None], "pvalue": [None], "used_lag": [None], "nobs": [None]})
    gpart = pdf[pdf["kind"] == "G"]
    if gpart.empty:
        return none
    size = kk + 3
    g = np.zeros((size, size))
    g[gpart["i"].to_numpy(), gpart["j"].to_numpy()] = gpart["v"].to_numpy()
    g = g + np.triu(g, 1).T
    target = size - 1
    nobs_common = n - 1 - kk
    best = None
    for k in range(kk + 1):
        cols = list(range(k + 2))
        sol = _solve(g, cols, target)
        if sol is None or not np.isfinite(sol[1]) or sol[1] <= 0:
            continue
        aic = nobs_common * math.log(sol[1] / nobs_common) + 2 * (k + 2)
        if best is None or aic < best[0]:
            best = (aic, k)
    if best is None:
        return none
    k = best[1]
    early = pdf[pdf["kind"] == "E"]
    gk = g.copy()
    for t, grp in early.groupby("t"):
        if t >= k + 2:
            v = np.full(size, np.nan)
            v[grp["i"].to_numpy()] = grp["v"].to_numpy()
            sel = list(range(k + 2)) + [target]
            outer = np.outer(v[sel], v[sel])
            gk[np.ix_(sel, sel)] += outer
    cols = list(range(k + 2))
    sol = _solve(gk, cols, target)
    nobs = n - 1 - k
    if sol is None or sol[1] <= 0:
        return none
    beta, ssr, inv = sol
    sigma2 = ssr / (nobs - (k + 2))
    se = math.sqrt(sigma2 * inv[1, 1]) if sigma2 * inv[1, 1] > 0 else float("nan")
    stat = beta[1] / se
    if not math.isfinite(stat):
        return none
    return pd.DataFrame({"symbol": [sym], "stat": [stat], "pvalue": [mackinnon_pvalue(stat)],
                         "used_lag": [k], "nobs": [nobs]})


def adf_test(series: DataFrame, chunk_rows: int = GRAM_CHUNK_ROWS) -> DataFrame:
    """Augmented Dickey-Fuller test on close with a constant and AIC lag choice."""
    per_sym = series.groupBy("symbol").agg(F.count(F.lit(1)).alias("_nb"), F.avg("close").alias("_mean"),
                                           F.min("close").alias("_lo"), F.max("close").alias("_hi"))
    nb = F.col("_nb").cast("double")
    kcol = F.least(F.ceil(12.0 * F.pow(nb / 100.0, 0.25)), F.floor(nb / 2) - 2).cast("int")
    per_sym = per_sym.select("symbol", "_mean", F.col("_nb").alias("_bars"), kcol.alias("_K"),
                             (F.col("_hi") > F.col("_lo")).alias("_varies"))
    # The longest lag order decides the halo; it is one number per job.
    kmax_row = per_sym.agg(F.max("_K")).collect()[0][0]
    kmax = int(kmax_row) if kmax_row is not None else 0
    usable = per_sym.where((F.col("_K") >= 0) & F.col("_varies"))
    s = series.select("symbol", "n", "close").join(usable, "symbol")
    ch = chunked(s, back=max(kmax, 0) + 1, chunk_rows=chunk_rows)
    parts = (spread(ch.select("symbol", "_part", "n", "close", "_own", "_K", "_mean"), ["symbol", "_part"])
             .groupBy("symbol", "_part").applyInPandas(_gram_chunk, GRAM_SCHEMA))
    summed = parts.groupBy("symbol", "kind", "t", "i", "j").agg(F.sum("v").alias("v"))
    res = (spread(summed.join(usable.select("symbol", "_K", "_bars"), "symbol"), ["symbol"])
           .groupBy("symbol").applyInPandas(_adf_symbol, ADF_SCHEMA))
    return symbols(series).join(res, "symbol", "left")
