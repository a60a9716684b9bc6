"""Per-bar technical indicators.

All windows count bars, not days, and are evaluated over (symbol, chunk) with
halo bars from the neighbouring chunks (``operators.series.chunked``), so a
symbol of any length is spread over many tasks while every value equals the
whole-series definition. Warm-up rules use the global bar number ``n``.

Only the exponential averages are recursive; they run in one Arrow pass over the
same chunks. A chunk turns the averages before it into those at its end by a linear
step that doesn't depend on them, so the steps of all chunks are found side by side,
chained in a table with a row per chunk, and every chunk then starts from exact values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.columns import above
from barlytics.operators.series import DEFAULT_CHUNK_ROWS, chunk_window, chunked, spread, trailing

WINDOW_HALO = 201      # longest bounded frame (200-bar average) plus the previous bar
MA_WINDOWS = (20, 50, 200)
RSI_PERIODS = 14
VOL_WINDOW = 20
BB_WINDOW = 20
BB_WIDTH = 2.0
MOMENTUM_LAG = 5
EMA_FAST, EMA_SLOW, EMA_SIGNAL = 12, 26, 9



def daily_return() -> F.Column:
    """Close-to-close change in percent; NULL on bar 1 and after a zero close."""
    return (F.try_divide(F.col("close"), F.col("_prev_close")) - 1) * 100


def _full(k: int, expr: F.Column, counted: str) -> F.Column:
    return F.when(F.count(F.col(counted)).over(trailing(k)) == k, expr)


def bounded_indicators(series: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                       back: int = WINDOW_HALO, later: tuple[int, ...] = ()) -> DataFrame:
    """Every indicator with a bounded look-back, one row per bar.

    Adds ret, vol20, ma20, ma50, ma200, rsi, bb_middle, bb_upper, bb_lower,
    momentum, volume_momentum, high_low, open_close, range_pct, trend_flag and
    the next bar's open, high, low, close; for each h in ``later`` also
    ``close_<h>_later``, the close h bars on. Keeps ``_part``/``_own`` so a
    caller can join further per-chunk results.
    """
    w = chunk_window()
    n = F.col("n")
    df = chunked(series, back=back, forward=max((1, *later)), chunk_rows=chunk_rows)
    df = df.withColumn("ret", F.when(n > 1, (F.try_divide(F.col("close"), F.lag("close").over(w)) - 1) * 100))
    d = F.when(n == 1, F.lit(0.0)).otherwise(F.col("close") - F.lag("close").over(w))
    df = df.withColumn("_d", d)
    gain = F.sum(F.greatest(F.col("_d"), F.lit(0.0))).over(trailing(RSI_PERIODS))
    loss = F.sum(F.greatest(-F.col("_d"), F.lit(0.0))).over(trailing(RSI_PERIODS))
    vol_lag = F.lag("volume", MOMENTUM_LAG).over(w)
    cols = {
        "vol20": _full(VOL_WINDOW, F.stddev_samp("ret").over(trailing(VOL_WINDOW)), "ret"),
        **{f"ma{k}": F.when(n >= k, F.avg("close").over(trailing(k))) for k in MA_WINDOWS},
        "rsi": F.when(n >= RSI_PERIODS, F.try_divide(100 * gain, gain + loss)),
        "bb_middle": F.when(n >= BB_WINDOW, F.avg("close").over(trailing(BB_WINDOW))),
        "_bb_sd": F.when(n >= BB_WINDOW, F.stddev_samp("close").over(trailing(BB_WINDOW))),
        "momentum": F.when(n > MOMENTUM_LAG,
                           F.try_divide(F.col("close"), F.lag("close", MOMENTUM_LAG).over(w)) - 1),
        "volume_momentum": F.when(~F.col("_has_volume"), F.lit(0.0)).otherwise(
            F.when(n > MOMENTUM_LAG, F.try_divide(F.col("volume"), vol_lag) - 1)),
        "high_low": F.col("high") - F.col("low"),
        "open_close": F.col("close") - F.col("open"),
        "range_pct": F.try_divide(F.col("high") - F.col("low"), F.col("close")) * 100,
        **{f"next_{c}": F.lead(c).over(w) for c in ("open", "high", "low", "close")},
        **{f"close_{h}_later": F.lead("close", h).over(w) for h in later},
    }
    df = df.withColumns(cols)
    df = df.withColumns({
        "bb_upper": F.col("bb_middle") + BB_WIDTH * F.col("_bb_sd"),
        "bb_lower": F.col("bb_middle") - BB_WIDTH * F.col("_bb_sd"),
        "trend_flag": F.when(above("ma20", F.col("ma50")), F.lit(1)).otherwise(F.lit(-1)),
    })
    df = df.withColumns({"_prev_flag": F.lag("trend_flag").over(w), "_prev_rsi": F.lag("rsi").over(w)})
    return df.where("_own").drop("_d", "_bb_sd")


AVERAGES = ("ema12", "ema26", "signal")
CHUNK_STEP = "symbol string, _part long, bars long, " + ", ".join(f"{c} double" for c in AVERAGES)


def exponential_averages(close: np.ndarray, before: tuple[float, ...] | None = None) -> dict[str, np.ndarray]:
    """ema12, ema26, macd and its signal line per bar, from the three averages on the bar before, if there is one."""
    def mean(x: np.ndarray, span: int, start: float | None) -> np.ndarray:
        x = x if start is None else np.concatenate(([start], x))
        return pd.Series(x).ewm(span=span, adjust=False).mean().to_numpy()[len(x) - len(close):]

    fast, slow, line = before or (None, None, None)
    ema12, ema26 = mean(close, EMA_FAST, fast), mean(close, EMA_SLOW, slow)
    return {"ema12": ema12, "ema26": ema26, "macd": ema12 - ema26, "signal": mean(ema12 - ema26, EMA_SIGNAL, line)}


def _weights() -> np.ndarray:
    """What one bar leaves of the three averages before it: the same for every close."""
    a, b, c = (2 / (span + 1) for span in (EMA_FAST, EMA_SLOW, EMA_SIGNAL))
    return np.array([[1 - a, 0, 0], [0, 1 - b, 0], [c * (1 - a), -c * (1 - b), 1 - c]])


def averages_before(chunks: DataFrame) -> DataFrame:
    """The averages on the bar before each chunk but the first, for series of several chunks (symbol, _part, n, close)."""
    def step(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("n")
        found = exponential_averages(pdf["close"].to_numpy("float64"), (0.0, 0.0, 0.0) if pdf["_part"].iloc[0] else None)
        return pdf[["symbol", "_part"]].tail(1).assign(bars=len(pdf), **{c: found[c][-1] for c in AVERAGES})

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_part")
        state, states = np.zeros(3), []
        for bars, step_ in zip(pdf["bars"], pdf[list(AVERAGES)].to_numpy()):
            states.append(state)
            state = np.linalg.matrix_power(_weights(), bars) @ state + step_
        return pdf.assign(**dict(zip(AVERAGES, np.array(states).T)))[1:]

    steps = spread(chunks, ["symbol", "_part"]).groupBy("symbol", "_part").applyInPandas(step, CHUNK_STEP)
    return steps.groupBy("symbol").applyInPandas(chain, CHUNK_STEP).select(
        "symbol", "_part", F.array(*AVERAGES).alias("_before"))


def with_averages(series: DataFrame, chunks: DataFrame, keep: list[str], chunk_rows: int) -> DataFrame:
    """The columns ``keep`` of ``chunks`` (bars of ``series`` with ``_part``) and the exponential averages of every bar.

    Where ``chunks`` is dealt by (symbol, _part) already, nothing is shuffled.
    """
    before = F.lit(None).cast("array<double>")
    if series.where(F.col("_bars") > chunk_rows).isEmpty():
        chunks = chunks.withColumn("_before", before)
    else:
        long = with_chunks(series.where(F.col("_bars") > chunk_rows), chunk_rows)
        chunks = chunks.join(averages_before(long.select("symbol", "_part", "n", "close")), ["symbol", "_part"], "left")

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("n")
        found = exponential_averages(table.column("close").to_numpy(), table.column("_before")[0].as_py())
        table = table.select(keep)
        for name, values in found.items():
            table = table.append_column(name, pa.array(values))
        return table

    kept = chunks.select("symbol", "_part", "n", "close", "_before", *[c for c in keep if c not in ("symbol", "_part", "n", "close")])
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.select(*keep).schema] +
                       [f"{c} double" for c in ("ema12", "ema26", "macd", "signal")])
    return kept.groupBy("symbol", "_part").applyInArrow(add, schema)


def with_chunks(series: DataFrame, chunk_rows: int) -> DataFrame:
    return series.withColumn("_part", F.floor((F.col("n") - 1) / chunk_rows).cast("long"))


def ema_indicators(series: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """EMA12, EMA26, MACD and its signal line per bar."""
    chunks = spread(with_chunks(series.select("symbol", "n", "ts", "close"), chunk_rows), ["symbol", "_part"])
    return with_averages(series, chunks, ["symbol", "ts"], chunk_rows)


INDICATOR_COLUMNS = (
    "symbol", "ts", "open", "high", "low", "close", "volume", "ret", "vol20", "ma20", "ma50", "ma200",
    "rsi", "macd", "signal", "bb_middle", "bb_upper", "bb_lower", "momentum", "volume_momentum",
    "high_low", "open_close", "range_pct", "trend_flag",
)


def indicators(series: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """All seventeen derived columns per bar, plus the bar's own values.

    Bars are shuffled once; the windows and the recursive averages work on the same chunks.
    ``keep`` adds internal columns such as ``n`` or the next-bar labels for downstream steps.
    """
    bounded = bounded_indicators(series, chunk_rows=chunk_rows)
    ready = [c for c in INDICATOR_COLUMNS if c not in ("macd", "signal")]
    return with_averages(series, bounded, [*ready, *keep], chunk_rows).select(*INDICATOR_COLUMNS, *keep)


def ema(series: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """EMA12 and EMA26 of close per bar."""
    return ema_indicators(series, chunk_rows=chunk_rows).select("symbol", "ts", "ema12", "ema26")


def macd(series: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """MACD line and its span-9 signal line per bar."""
    return ema_indicators(series, chunk_rows=chunk_rows).select("symbol", "ts", "macd", "signal")


def chart_series(ind: DataFrame) -> DataFrame:
    """Close and its 20/50/200-bar averages in long form, NULLs left out."""
    long = ind.select("symbol", "ts", "close", "ma20", "ma50", "ma200").unpivot(
        ["symbol", "ts"], ["close", "ma20", "ma50", "ma200"], "series", "value")
    return long.where(F.col("value").isNotNull())


def golden_cross_events(bounded: DataFrame) -> DataFrame:
    """Bars where trend_flag flips: golden (-1 to 1) or death (1 to -1)."""
    return (bounded.where(F.col("_prev_flag").isNotNull() & (F.col("_prev_flag") != F.col("trend_flag")))
            .select("symbol", "ts",
                    F.when(F.col("trend_flag") == 1, F.lit("golden")).otherwise(F.lit("death")).alias("cross"),
                    "close", "ma20", "ma50"))


def rsi_zone_expr(rsi: F.Column) -> F.Column:
    """overbought above 70, oversold below 30, else (NULL included) neutral."""
    return (F.when(rsi > 70, F.lit("overbought")).when(rsi < 30, F.lit("oversold"))
            .otherwise(F.lit("neutral")))


def rsi_zone_changes(bounded: DataFrame) -> DataFrame:
    """Bars whose RSI zone differs from the previous bar's, as alert events."""
    prev_zone = rsi_zone_expr(F.col("_prev_rsi"))
    zone = rsi_zone_expr(F.col("rsi"))
    return (bounded.where(F.col("n") >= 2)
            .select("symbol", "ts", prev_zone.alias("from_zone"), zone.alias("to_zone"), "rsi")
            .where(F.col("from_zone") != F.col("to_zone")))
