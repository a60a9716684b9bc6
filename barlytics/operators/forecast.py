"""Next-bar forecasts per symbol.

Training rows are bars where every indicator and all four next-bar labels
are defined (so bars 200 to n-1 of a clean series). Features are standardised
per symbol with the training mean and population deviation, and four
independent boosted-tree models (open, high, low, close) are fitted to each
symbol's own rows inside one grouped task per symbol; only the four
forecasts leave the task. An ARIMA(1,1,1) forecast of close is fitted the same
way on the close differences.

Series up to ``MAX_BARS_PER_TASK`` bars are fitted within a task each. Longer ones
are fitted over many tasks, to the same trees and the same likelihood.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions import arima as arima_kernel
from barlytics.functions import boosting
from barlytics.operators.indicators import bounded_indicators
from barlytics.operators.series import spread
from barlytics.operators.tree_fit import fit_over_tasks
from barlytics.session import materialize, run_folder

FEATURES = ("open", "high", "low", "close", "ret", "vol20", "ma20", "ma50", "rsi",
            "high_low", "open_close", "range_pct", "momentum")
LABELS = ("next_open", "next_high", "next_low", "next_close")
# Every indicator column must be defined on a training row. MACD and its signal
# line are defined from bar 1 on, so they never exclude a row and are not computed here.
REQUIRED = ("open", "high", "low", "close", "ret", "vol20", "ma20", "ma50", "ma200", "rsi",
            "bb_middle", "bb_upper", "bb_lower", "momentum", "volume_momentum",
            "high_low", "open_close", "range_pct", "trend_flag")


def _defined(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def feature_rows(series: DataFrame) -> DataFrame:
    """Every bar with its features, labels, a training flag and a last-bar flag."""
    b = bounded_indicators(series)
    vol_ok = F.col("volume").isNotNull() | ~F.col("_has_volume")
    train = _defined(REQUIRED) & vol_ok & _defined(LABELS)
    return b.select("symbol", "ts", "n", "_bars", *FEATURES, *LABELS, train.alias("_train"),
                    (F.col("n") == F.col("_bars")).alias("_last"))


def forecast_training_rows(series: DataFrame) -> DataFrame:
    return feature_rows(series).where("_train").select("symbol", "ts", *FEATURES, *LABELS)


def standardize_features(series: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Per symbol and feature: training mean and population deviation, and the scaled last bar."""
    fr = rows if rows is not None else feature_rows(series)
    long = fr.where(F.col("_train") | F.col("_last")).select(
        "symbol", "_train", "_last",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                            for f in FEATURES])))
    g = long.groupBy("symbol", "feature").agg(
        F.avg(F.when(F.col("_train"), F.col("value"))).alias("mean"),
        F.stddev_pop(F.when(F.col("_train"), F.col("value"))).alias("_sd"),
        F.count_if(F.col("_train")).alias("_rows"),
        F.max(F.when(F.col("_last"), F.col("value"))).alias("last_value"))
    scale = F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd"))
    return (g.where(F.col("_rows") > 0)
            .select("symbol", "feature", "mean", scale.alias("scale"), "last_value",
                    ((F.col("last_value") - F.col("mean")) / scale).alias("last_z")))


FORECAST_SCHEMA = "symbol string, label string, n long, forecast double"
MAX_TREE_ROWS = 500_000  # a task takes about 1 KB a row while it fits


def _fit_label(pdf: pd.DataFrame, trees: int, depth: int, rate: float) -> pd.DataFrame:
    """One symbol, one label: standardise on the training rows, fit, predict the asked rows."""
    train, asked, feats = pdf[pdf["_train"]], pdf[pdf["_ask"]], list(FEATURES)
    out = asked[["symbol", "label", "n"]].assign(forecast=np.nan)
    known = asked[feats].notna().all(axis=1)
    if len(train) and known.any():
        X = train[feats].to_numpy(dtype="float64")
        mean, sd = X.mean(axis=0), X.std(axis=0)
        sd = np.where(sd == 0, 1.0, sd)
        model = boosting.fit((X - mean) / sd, train["y"].to_numpy(dtype="float64"), trees, depth, rate)
        out.loc[known, "forecast"] = model.predict((asked.loc[known, feats].to_numpy(dtype="float64") - mean) / sd)
    return out


def tree_forecasts(series: DataFrame, rows: DataFrame, trees: int = 100, depth: int = 3, rate: float = 0.1,
                   max_rows_per_task: int = MAX_TREE_ROWS) -> DataFrame:
    """Forecasts of all four labels for the rows flagged ``_ask``, by models fitted on those flagged ``_train``.

    ``rows`` are the feature rows of ``series``. Columns: symbol, label, n, forecast; NULL without training rows or where a
    feature of the asked row is missing. Each (symbol, label) pair is a group, so the four models of a symbol
    train in parallel tasks. Symbols with more bars than ``max_rows_per_task`` are fitted over many tasks.
    """
    used = rows.where(F.col("_train") | F.col("_ask"))
    is_long = F.col("_bars") > max_rows_per_task
    per_label = used.where(~is_long).select("symbol", "n", *FEATURES, "_train", "_ask", F.inline(F.array(
        *[F.struct(F.lit(lab).alias("label"), F.col(lab).alias("y")) for lab in LABELS])))
    found = (spread(per_label, ["symbol", "label"]).groupBy("symbol", "label")
             .applyInPandas(lambda pdf: _fit_label(pdf, trees, depth, rate), FORECAST_SCHEMA))
    if series.where(is_long).isEmpty():
        return found
    stored = materialize(used.where(is_long), f"{run_folder(rows.sparkSession, 'long_series')}/rows")
    train = stored.where("_train")
    # Scaling a feature doesn't change a tree, so long series are fitted on the features as they are.
    models = {} if train.isEmpty() else fit_over_tasks(train, "symbol", list(FEATURES), list(LABELS), trees, depth, rate)

    def predict(parts):
        for pdf in parts:
            for symbol, asked in pdf.groupby("symbol"):
                known = asked[list(FEATURES)].notna().all(axis=1)
                for lab in LABELS:
                    out = asked[["symbol", "n"]].assign(label=lab, forecast=np.nan)
                    if (symbol, lab) in models and known.any():
                        out.loc[known, "forecast"] = models[symbol, lab].predict(asked.loc[known, list(FEATURES)].to_numpy(dtype="float64"))
                    yield out[["symbol", "label", "n", "forecast"]]

    return found.unionByName(stored.where("_ask").mapInPandas(predict, FORECAST_SCHEMA))


def forecast_next_bar(series: DataFrame, trees: int = 100, depth: int = 3, rate: float = 0.1,
                      max_rows_per_task: int = MAX_TREE_ROWS) -> DataFrame:
    """Four boosted-tree forecasts of the next bar per symbol, one row per symbol."""
    found = tree_forecasts(series, feature_rows(series).withColumn("_ask", F.col("_last")), trees, depth, rate, max_rows_per_task)
    known = F.when(~F.isnan("forecast"), F.col("forecast"))
    wide = found.groupBy("symbol").agg(*[F.max(F.when(F.col("label") == lab, known)).alias(lab) for lab in LABELS])
    # Every symbol has a last bar, so every symbol has groups and a row here.
    status = F.when(F.col(LABELS[0]).isNull(), "insufficient_history").otherwise("ok")
    return wide.select("symbol", *LABELS, status.alias("status"))


HELD_OUT_BARS = 20


def forecast_backtest(series: DataFrame, held_out: int = HELD_OUT_BARS, trees: int = 100, depth: int = 3, rate: float = 0.1,
                      max_rows_per_task: int = MAX_TREE_ROWS) -> DataFrame:
    """How far the next-bar forecasts were off on every symbol's last ``held_out`` bars, per price.

    The models see only rows whose next bar comes before those bars; each held-out bar is then forecast from
    the bar before it. ``naive_mae`` is the error of repeating the price of that bar. Where nothing could be
    forecast, ``tested`` is 0 and the errors are NULL.
    """
    rows = (feature_rows(series)
            .withColumn("_train", F.col("_train") & (F.col("n") + 1 <= F.col("_bars") - held_out))
            .withColumn("_ask", F.col("n") >= F.col("_bars") - held_out))
    found = tree_forecasts(series, rows, trees, depth, rate, max_rows_per_task)
    # The last bar is asked for as well, so that every symbol has rows; it has no next bar to compare with.
    actual = rows.where("_ask").select("symbol", "n", F.inline(F.array(*[
        F.struct(F.lit(lab).alias("label"), F.lit(lab.removeprefix("next_")).alias("target"), F.col(lab).alias("actual"),
                 F.col(lab.removeprefix("next_")).alias("previous")) for lab in LABELS])))
    ok = F.col("actual").isNotNull() & F.col("forecast").isNotNull() & ~F.isnan("forecast")
    off, naive = F.col("forecast") - F.col("actual"), F.col("previous") - F.col("actual")
    return (found.join(actual, ["symbol", "label", "n"]).groupBy("symbol", "target")
            .agg(F.count_if(ok).alias("tested"), F.avg(F.when(ok, F.abs(off))).alias("mae"),
                 F.sqrt(F.avg(F.when(ok, off * off))).alias("rmse"), F.avg(F.when(ok, F.abs(naive))).alias("naive_mae")))


ARIMA_SCHEMA = "symbol string, forecast double, status string"
MAX_BARS_PER_TASK = 2_000_000  # longer series are evaluated over several tasks, by the same search


def _arima_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
    close = pdf.sort_values("n")["close"].to_numpy(dtype="float64")
    f = arima_kernel.fit_forecast(np.diff(close), np.abs(close).max())
    return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "forecast": [None if f is None else float(close[-1] + f)],
                         "status": ["failed" if f is None else "ok"]})


TERMS = list(arima_kernel.TERMS)
TERMS_SCHEMA = "symbol string, part long, point int, " + ", ".join(f"{c} double" for c in TERMS)
LONG_SERIES_AT_ONCE = 200  # long series that are searched in the same jobs; the driver holds a few thousand points of each
POINTS_PER_GROUP = 100


def _search_over_tasks(diffs: DataFrame, bars: dict[str, int]) -> dict[str, tuple[float, float] | None]:
    """Searches the differences (symbol, n, part, d) of many long series; each step of all searches is one job."""
    def evaluate(points: dict) -> dict:
        # The series is read once per theta; phi comes in afterwards.
        thetas = {symbol: np.unique(theta, return_inverse=True) for symbol, (_, theta) in points.items()}

        def part_terms(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("n")
            symbol = pdf["symbol"].iloc[0]
            own = thetas[symbol][0]
            terms = arima_kernel.series_terms(pdf["d"].to_numpy(), int(pdf["n"].iloc[0]) - 2, np.zeros_like(own), own)
            return pd.DataFrame(dict(zip(TERMS, terms))).assign(symbol=symbol, part=pdf["part"].iloc[0], point=np.arange(len(terms[0])))

        def joined(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(["part", "point"])
            point = pdf["point"].unique()
            terms = pdf[TERMS].to_numpy().reshape(-1, len(point), len(TERMS)).transpose(2, 0, 1)
            return pd.DataFrame(arima_kernel.join_terms(terms).T, columns=TERMS).assign(symbol=pdf["symbol"].iloc[0], part=0, point=point)

        # The work is in the points, not in the bytes, so small parts have to be kept in tasks of their own.
        parts = (spread(diffs.where(F.col("symbol").isin(list(points))), ["symbol", "part"])
                 .groupBy("symbol", "part").applyInPandas(part_terms, TERMS_SCHEMA))
        whole = parts.groupBy("symbol", F.floor(F.col("point") / POINTS_PER_GROUP)).applyInPandas(lambda _, pdf: joined(pdf), TERMS_SCHEMA).toPandas()
        found = {}
        for symbol, own in whole.groupby("symbol"):
            terms = own.sort_values("point")[TERMS].to_numpy().T[:, thetas[symbol][1]]
            terms[TERMS.index("phi")] = points[symbol][0]
            found[symbol] = arima_kernel.objective(terms, bars[symbol] - 1)
        return found

    return arima_kernel.search_all(bars, evaluate)


def arima_forecast(series: DataFrame, max_bars_per_task: int = MAX_BARS_PER_TASK,
                   chunk_rows: int = 250_000) -> DataFrame:
    """One-step ARIMA(1,1,1) forecast of close, no drift, by exact likelihood.

    The same search runs on every series. Up to ``max_bars_per_task`` bars it
    runs within one task. Longer ones are searched side by side: each step of
    all their searches is one Spark job over chunks of the series.
    """
    d = F.when(F.col("n") > 1, F.col("close") - F.col("_prev_close"))
    sizes = series.groupBy("symbol").agg(
        F.max("_bars").alias("bars"), F.max_by("close", "n").alias("last"),
        (F.max(d) - F.min(d) <= arima_kernel.STRAIGHT * F.max(F.abs("close"))).alias("straight"))
    long = sizes.where(F.col("bars") > max_bars_per_task).collect()
    small = series.where(F.col("_bars") <= max_bars_per_task)
    res = spread(small.select("symbol", "n", "close"), ["symbol"]).groupBy("symbol").applyInPandas(
        _arima_symbol, ARIMA_SCHEMA)
    found = {}
    curved = [r for r in long if not r.straight]
    for k in range(0, len(curved), LONG_SERIES_AT_ONCE):
        bars = {r.symbol: r.bars for r in curved[k:k + LONG_SERIES_AT_ONCE]}
        diffs = series.where(F.col("symbol").isin(list(bars)) & (F.col("n") > 1)).select(
            "symbol", "n", F.floor((F.col("n") - 2) / chunk_rows).alias("part"), d.alias("d"))
        found |= _search_over_tasks(materialize(diffs, f"{run_folder(series.sparkSession, 'long_series')}/differences"), bars)
    best = [(r, found.get(r.symbol)) for r in long]
    rows = [(r.symbol, f and r.last + f[1], "ok" if f else "failed") for r, f in best]
    return res.unionByName(series.sparkSession.createDataFrame(rows, ARIMA_SCHEMA)) if rows else res


# Volume scenario multipliers for open, high, low, close.
HIGH_VOLUME = (1.01, 1.02, 1.005, 1.015)
LOW_VOLUME = (0.995, 0.99, 0.98, 0.99)


def volume_scenarios(prices: DataFrame) -> DataFrame:
    """High- and low-volume scenarios scaled from (symbol, open, high, low, close)."""
    def scen(name, mult):
        return F.struct(F.lit(name).alias("scenario"),
                        *[(F.col(c) * F.lit(m)).alias(c) for c, m in zip(("open", "high", "low", "close"), mult)])
    return prices.select("symbol", F.inline(F.array(scen("high_volume", HIGH_VOLUME), scen("low_volume", LOW_VOLUME))))
