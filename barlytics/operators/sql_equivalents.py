"""The same results stated in plain SQL (DuckDB dialect), for cross-checking.

Each constant is one self-contained statement over the input tables
registered as views under their own names (``price_bars``,
``bar_file_lines``, ``analysis_runs``, ...). They are the straightforward
single-machine formulation — whole-symbol windows, exact quantiles, a
recursive CTE for the exponential averages — against which the distributed
operators are compared in the tests.
"""

from __future__ import annotations

# Clean, numbered series: winner per (symbol, ts), usable symbols only.
CLEAN_CTE = """
kept AS (
  SELECT symbol, ts, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY loaded_at DESC, source_file DESC,
        close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
        low DESC NULLS LAST) AS rk
    FROM price_bars) WHERE rk = 1
),
usable AS (
  SELECT symbol, count(volume) > 0 AS has_volume FROM kept GROUP BY symbol
  HAVING sum(CASE WHEN open IS NULL OR isnan(open) OR isinf(open) OR high IS NULL OR isnan(high)
                   OR isinf(high) OR low IS NULL OR isnan(low) OR isinf(low) OR close IS NULL
                   OR isnan(close) OR isinf(close) THEN 1 ELSE 0 END) = 0
     AND sum(CASE WHEN volume IS NOT NULL AND (isnan(volume) OR isinf(volume)) THEN 1 ELSE 0 END) = 0
     AND (count(volume) = 0 OR count(volume) = count(*))
),
clean AS (
  SELECT k.symbol, k.ts, row_number() OVER (PARTITION BY k.symbol ORDER BY k.ts) AS n,
         k.open, k.high, k.low, k.close, k.volume, u.has_volume,
         count(*) OVER (PARTITION BY k.symbol) AS bars
  FROM kept k JOIN usable u USING (symbol)
),
rets AS (
  SELECT *, (close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY n), 0) - 1) * 100 AS ret
  FROM clean
)"""

CLEAN_BARS_SQL = f"WITH {CLEAN_CTE} SELECT symbol, ts, n, open, high, low, close, volume FROM clean"

DAILY_RETURNS_SQL = f"WITH {CLEAN_CTE} SELECT symbol, ts, ret FROM rets"

SERIES_SPAN_SQL = f"""WITH {CLEAN_CTE}
SELECT symbol, count(*) AS bars, min(ts) AS first_ts, max(ts) AS last_ts FROM clean GROUP BY symbol"""

# Bounded-window indicators over whole symbols.
WINDOWS_CTE = CLEAN_CTE + """,
ind AS (
  SELECT *,
    CASE WHEN count(ret) OVER w20 = 20 THEN stddev_samp(ret) OVER w20 END AS vol20,
    CASE WHEN n >= 20 THEN avg(close) OVER w20 END AS ma20,
    CASE WHEN n >= 50 THEN avg(close) OVER w50 END AS ma50,
    CASE WHEN n >= 200 THEN avg(close) OVER w200 END AS ma200,
    CASE WHEN n >= 14 THEN 100 * sum(greatest(d, 0)) OVER w14
         / NULLIF(sum(greatest(d, 0)) OVER w14 + sum(greatest(-d, 0)) OVER w14, 0) END AS rsi,
    CASE WHEN n >= 20 THEN stddev_samp(close) OVER w20 END AS bb_sd,
    CASE WHEN n > 5 THEN close / NULLIF(lag(close, 5) OVER w, 0) - 1 END AS momentum,
    CASE WHEN NOT has_volume THEN 0.0
         WHEN n > 5 THEN volume / NULLIF(lag(volume, 5) OVER w, 0) - 1 END AS volume_momentum,
    lead(open) OVER w AS next_open, lead(high) OVER w AS next_high,
    lead(low) OVER w AS next_low, lead(close) OVER w AS next_close
  FROM (SELECT *, CASE WHEN n = 1 THEN 0.0 ELSE close - lag(close) OVER (PARTITION BY symbol ORDER BY n) END AS d
        FROM rets)
  WINDOW w AS (PARTITION BY symbol ORDER BY n),
         w14 AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
),
flags AS (
  SELECT *, CASE WHEN ma20 - ma50 > 1e-10 * abs(ma50) THEN 1 ELSE -1 END AS trend_flag FROM ind
),
flagged AS (
  SELECT *, lag(trend_flag) OVER (PARTITION BY symbol ORDER BY n) AS prev_flag,
         lag(rsi) OVER (PARTITION BY symbol ORDER BY n) AS prev_rsi FROM flags
)"""

ROLLING_VOLATILITY_SQL = f"WITH {WINDOWS_CTE} SELECT symbol, ts, vol20 FROM ind"
MOVING_AVERAGES_SQL = f"WITH {WINDOWS_CTE} SELECT symbol, ts, ma20, ma50, ma200 FROM ind"
RSI_SQL = f"WITH {WINDOWS_CTE} SELECT symbol, ts, rsi FROM ind"
BOLLINGER_BANDS_SQL = f"""WITH {WINDOWS_CTE}
SELECT symbol, ts, ma20 AS bb_middle, ma20 + 2 * bb_sd AS bb_upper, ma20 - 2 * bb_sd AS bb_lower FROM ind"""
PRICE_MOMENTUM_SQL = f"WITH {WINDOWS_CTE} SELECT symbol, ts, momentum FROM ind"
VOLUME_MOMENTUM_SQL = f"WITH {WINDOWS_CTE} SELECT symbol, ts, volume_momentum FROM ind"
BAR_SPREADS_SQL = f"""WITH {CLEAN_CTE}
SELECT symbol, ts, high - low AS high_low, close - open AS open_close,
       (high - low) / NULLIF(close, 0) * 100 AS range_pct FROM clean"""
MA_TREND_FLAG_SQL = f"WITH {WINDOWS_CTE} SELECT symbol, ts, trend_flag FROM flags"
NEXT_BAR_TARGETS_SQL = f"""WITH {WINDOWS_CTE}
SELECT symbol, ts, next_open, next_high, next_low, next_close FROM ind"""
HEAD_BARS_SQL = f"""WITH {CLEAN_CTE}
SELECT symbol, n, ts, open, high, low, close, volume FROM clean WHERE n <= 5"""
TAIL_BARS_SQL = f"""WITH {CLEAN_CTE}
SELECT symbol, bars - n + 1 AS back, ts, open, high, low, close, volume FROM clean WHERE bars - n + 1 <= 20"""
LATEST_SNAPSHOT_SQL = f"""WITH {WINDOWS_CTE}
SELECT symbol, ts, close, ma20, ma50, rsi, vol20, momentum FROM ind WHERE n = bars"""
MARKET_SNAPSHOT_SQL = f"""WITH {WINDOWS_CTE}
SELECT symbol, ts, close, ma20, ma50, rsi, vol20 AS volatility, momentum,
  CASE WHEN close - ma20 > 1e-10 * abs(ma20) AND ma20 - ma50 > 1e-10 * abs(ma50) THEN 'strong_up'
       WHEN close - ma20 > 1e-10 * abs(ma20) THEN 'up'
       WHEN ma20 - close > 1e-10 * abs(ma20) AND ma50 - ma20 > 1e-10 * abs(ma50) THEN 'strong_down'
       WHEN ma20 - close > 1e-10 * abs(ma20) THEN 'down' ELSE 'flat' END AS trend,
  CASE WHEN round(rsi, 8) > 70 THEN 'overbought' WHEN round(rsi, 8) < 30 THEN 'oversold'
       ELSE 'neutral' END AS rsi_zone
FROM ind WHERE n = bars"""
CHART_SERIES_SQL = f"""WITH {WINDOWS_CTE}
SELECT * FROM (
  SELECT symbol, ts, 'close' AS series, close AS value FROM ind UNION ALL
  SELECT symbol, ts, 'ma20', ma20 FROM ind UNION ALL
  SELECT symbol, ts, 'ma50', ma50 FROM ind UNION ALL
  SELECT symbol, ts, 'ma200', ma200 FROM ind) WHERE value IS NOT NULL"""
GOLDEN_CROSS_EVENTS_SQL = f"""WITH {WINDOWS_CTE}
SELECT symbol, ts, CASE WHEN trend_flag = 1 THEN 'golden' ELSE 'death' END AS cross, close, ma20, ma50
FROM flagged WHERE prev_flag IS NOT NULL AND prev_flag <> trend_flag"""
RSI_ZONE_CHANGES_SQL = f"""WITH {WINDOWS_CTE},
z AS (SELECT symbol, ts, n, rsi,
        CASE WHEN prev_rsi > 70 THEN 'overbought' WHEN prev_rsi < 30 THEN 'oversold' ELSE 'neutral' END AS from_zone,
        CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' ELSE 'neutral' END AS to_zone
      FROM flagged)
SELECT symbol, ts, from_zone, to_zone, rsi FROM z WHERE n >= 2 AND from_zone <> to_zone"""

# Exponential averages by recursion from bar 1.
EMA_CTE = CLEAN_CTE + """,
e AS (
  SELECT symbol, n, ts, close AS ema12, close AS ema26, 0.0::DOUBLE AS macd, 0.0::DOUBLE AS signal
  FROM clean WHERE n = 1
  UNION ALL
  SELECT c.symbol, c.n, c.ts,
         (1 - 2.0 / 13) * e.ema12 + 2.0 / 13 * c.close,
         (1 - 2.0 / 27) * e.ema26 + 2.0 / 27 * c.close,
         ((1 - 2.0 / 13) * e.ema12 + 2.0 / 13 * c.close) - ((1 - 2.0 / 27) * e.ema26 + 2.0 / 27 * c.close),
         0.8 * e.signal + 0.2 * (((1 - 2.0 / 13) * e.ema12 + 2.0 / 13 * c.close)
                                  - ((1 - 2.0 / 27) * e.ema26 + 2.0 / 27 * c.close))
  FROM e JOIN clean c ON c.symbol = e.symbol AND c.n = e.n + 1
)"""
EMA_SQL = f"WITH RECURSIVE {EMA_CTE} SELECT symbol, ts, ema12, ema26 FROM e"
MACD_SQL = f"WITH RECURSIVE {EMA_CTE} SELECT symbol, ts, macd, signal FROM e"

# Per-symbol figures.
RETURN_MOMENTS_SQL = f"""WITH {CLEAN_CTE}
SELECT symbol, count(ret) AS n_returns, avg(ret) AS mean_return, stddev_samp(ret) AS std_return
FROM rets GROUP BY symbol"""
RETURN_SHAPE_SQL = f"""WITH {CLEAN_CTE}
SELECT symbol,
  CASE WHEN count(ret) >= 3 AND var_pop(ret) > 0 THEN skewness(ret) END AS skewness,
  CASE WHEN count(ret) >= 4 AND var_pop(ret) > 0 THEN kurtosis(ret) END AS kurtosis
FROM rets GROUP BY symbol"""
VALUE_AT_RISK_SQL = f"""WITH {CLEAN_CTE}
SELECT symbol, quantile_cont(ret, 0.05) AS var95, quantile_cont(ret, 0.01) AS var99
FROM rets GROUP BY symbol"""
SHARPE_RATIO_SQL = f"""WITH {CLEAN_CTE}
SELECT symbol, CASE WHEN count(ret) >= 2 AND stddev_samp(ret / 100) > 0
  THEN sqrt(252) * (avg(ret / 100) - 0.05 / 252) / stddev_samp(ret / 100) END AS sharpe
FROM rets GROUP BY symbol"""
SHARPE_RATIO_COMPAT_SQL = f"""WITH {CLEAN_CTE}
SELECT symbol, CASE WHEN count(ret) >= 2 AND stddev_samp(ret) > 0
  THEN sqrt(252) * (avg(ret) - 0.05 / 252) / stddev_samp(ret) END AS sharpe
FROM rets GROUP BY symbol"""
ANNUAL_VOLATILITY_SQL = f"""WITH {CLEAN_CTE}
SELECT symbol, stddev_samp(ret) * sqrt(252) AS annual_volatility FROM rets GROUP BY symbol"""
PRICE_EXTREMES_SQL = f"""WITH {CLEAN_CTE}
SELECT symbol, max(high) AS max_high, min(low) AS min_low FROM clean GROUP BY symbol"""
FIBONACCI_LEVELS_SQL = f"""WITH {CLEAN_CTE},
x AS (SELECT symbol, max(high) AS hi, min(low) AS lo FROM clean GROUP BY symbol)
SELECT symbol, r.ratio, CASE WHEN r.ratio = 0 THEN lo WHEN r.ratio = 1 THEN hi ELSE lo + r.ratio * (hi - lo) END AS level
FROM x, (VALUES (0.0), (0.236), (0.382), (0.5), (0.618), (0.786), (1.0)) r(ratio)"""
DRAWDOWN_CTE = CLEAN_CTE + """,
wealth AS (
  SELECT symbol, ts, n, ret,
    CASE WHEN n > 1 THEN product(1 + ret / 100) OVER (PARTITION BY symbol ORDER BY n
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS w,
    sum(CASE WHEN n > 1 AND ret IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY n
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS miss
  FROM rets
),
curve AS (
  SELECT symbol, ts, n, CASE WHEN miss = 0 THEN w END AS wealth,
    CASE WHEN miss = 0 THEN max(w) OVER (PARTITION BY symbol ORDER BY n
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS peak
  FROM wealth
)"""
DRAWDOWN_CURVE_SQL = f"""WITH {DRAWDOWN_CTE}
SELECT symbol, ts, wealth, peak, wealth / NULLIF(peak, 0) - 1 AS drawdown FROM curve"""
MAX_DRAWDOWN_SQL = f"""WITH {DRAWDOWN_CTE}
SELECT symbol, min(wealth / NULLIF(peak, 0) - 1) AS max_drawdown FROM curve GROUP BY symbol"""
PEARSON = ("CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
           "THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")
RETURN_AUTOCORR_SQL = f"""WITH {CLEAN_CTE},
p AS (SELECT symbol, ret, lag(ret) OVER (PARTITION BY symbol ORDER BY n) AS prev FROM rets)
SELECT symbol, {PEARSON.format(x='prev', y='ret')} AS autocorr FROM p GROUP BY symbol"""
PRICE_CYCLICALITY_SQL = f"""WITH {CLEAN_CTE},
p AS (SELECT symbol, close, lag(close, 30) OVER (PARTITION BY symbol ORDER BY n) AS prev FROM clean),
c AS (SELECT symbol, {PEARSON.format(x='prev', y='close')} AS autocorr30 FROM p GROUP BY symbol)
SELECT symbol, autocorr30, coalesce(abs(autocorr30) > 0.7, false) AS cyclical FROM c"""
VOLUME_RATIO_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT symbol, max(CASE WHEN n = bars THEN volume END) AS last_volume, avg(volume) AS mean_volume,
        bool_or(has_volume) AS hv FROM clean GROUP BY symbol)
SELECT symbol, last_volume, mean_volume,
  CASE WHEN NOT hv OR mean_volume IS NULL OR mean_volume <= 0 THEN 1.0 ELSE last_volume / mean_volume END AS ratio
FROM g"""
VOLATILITY_OUTLOOK_SQL = f"""WITH {WINDOWS_CTE},
g AS (SELECT symbol, avg(CASE WHEN bars - n < 20 THEN vol20 END) AS vol_long,
        avg(CASE WHEN bars - n < 5 THEN vol20 END) AS vol_short FROM ind GROUP BY symbol)
SELECT symbol, vol_long, vol_short, CASE WHEN vol_short > vol_long THEN 'high' ELSE 'normal' END AS outlook FROM g"""
PERIOD_TREND_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT symbol, max(CASE WHEN n = 1 THEN close END) AS first_close,
        max(CASE WHEN n = bars THEN close END) AS last_close FROM clean GROUP BY symbol)
SELECT symbol, first_close, last_close, CASE WHEN last_close > first_close THEN 'up' ELSE 'down' END AS trend,
  abs(last_close - first_close) / NULLIF(first_close, 0) * 100 AS strength FROM g"""
DESCRIBE_BARS_SQL = f"""WITH {CLEAN_CTE},
l AS (SELECT symbol, 'open' AS "column", open AS value FROM clean UNION ALL
      SELECT symbol, 'high', high FROM clean UNION ALL SELECT symbol, 'low', low FROM clean UNION ALL
      SELECT symbol, 'close', close FROM clean UNION ALL SELECT symbol, 'volume', volume FROM clean)
SELECT symbol, "column", count(value) AS cnt, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max FROM l GROUP BY symbol, "column\""""
CORRELATION_MATRIX_SQL = f"""WITH {WINDOWS_CTE},
names(x) AS (VALUES ('close'), ('volume'), ('ret'), ('vol20')),
l AS (SELECT i.symbol, i.n, a.x AS x, b.x AS y,
        CASE a.x WHEN 'close' THEN close WHEN 'volume' THEN volume WHEN 'ret' THEN ret ELSE vol20 END AS xv,
        CASE b.x WHEN 'close' THEN close WHEN 'volume' THEN volume WHEN 'ret' THEN ret ELSE vol20 END AS yv
      FROM ind i, names a, names b)
SELECT symbol, x, y, CASE WHEN x = y THEN CASE WHEN {PEARSON.format(x='xv', y='yv')} IS NOT NULL THEN 1.0 END
                          ELSE {PEARSON.format(x='xv', y='yv')} END AS corr
FROM l GROUP BY symbol, x, y"""

# Run log.
RUN_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY analysis_date DESC, symbol, report_path, status NULLS LAST) AS pos,
       symbol, analysis_date, report_path, status
FROM analysis_runs WHERE username = 'batch_scheduler'"""
REPORT_AVAILABILITY_SQL = """
SELECT r.username, r.symbol, r.analysis_date, r.report_path, r.status,
       EXISTS (SELECT 1 FROM report_files f WHERE f.report_path = r.report_path) AS report_exists
FROM analysis_runs r"""
SYMBOL_POPULARITY_SQL = """
WITH g AS (SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, count(*) AS runs,
             count(DISTINCT username) AS users FROM analysis_runs GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY runs DESC, symbol) AS INTEGER) AS rank, symbol, runs, users
FROM g QUALIFY rank <= 10"""
USER_ACTIVITY_SQL = """
SELECT username, count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE status IS NULL) AS unknown,
  count(DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))) AS symbols,
  min(analysis_date) AS first_date, max(analysis_date) AS last_date
FROM analysis_runs GROUP BY username"""
RUNS_PER_DAY_SQL = """
SELECT CAST(substr(analysis_date, 1, 10) AS DATE) AS day, count(*) AS runs,
  count(*) FILTER (WHERE status = 'failed') AS failed, count(DISTINCT username) AS users
FROM analysis_runs GROUP BY 1"""
ORPHAN_RUNS_SQL = """
SELECT username, count(*) AS runs, min(analysis_date) AS first_date, max(analysis_date) AS last_date
FROM analysis_runs WHERE username NOT IN (SELECT username FROM users) GROUP BY username"""
STALE_REPORTS_SQL = """
WITH ok AS (SELECT DISTINCT username, symbol, analysis_date, report_path FROM analysis_runs WHERE status = 'ok'),
j AS (SELECT ok.*, f.size_bytes, f.modified_at, f.report_path IS NOT NULL AS found
      FROM ok LEFT JOIN report_files f USING (report_path))
SELECT username, symbol, analysis_date, report_path,
  CASE WHEN NOT found THEN 'missing' WHEN size_bytes = 0 THEN 'empty'
       WHEN modified_at < strptime(analysis_date, '%Y-%m-%d %H:%M:%S') THEN 'older' END AS reason,
  modified_at
FROM j WHERE reason IS NOT NULL"""
MISSING_SOURCES_SQL = """
SELECT request_id, username, symbol, file_path FROM analysis_requests
WHERE file_path NOT IN (SELECT DISTINCT file_path FROM bar_file_lines)"""
EMPTY_FILES_SQL = """
SELECT file_path, max(CASE WHEN line_no = 1 THEN regexp_replace(line, '\\r$', '') END) AS header
FROM bar_file_lines GROUP BY file_path HAVING count(*) FILTER (WHERE line_no > 1) = 0"""

# Loaded-bar bookkeeping.
UPSERT_PRICE_BARS_SQL = """
WITH dr AS (SELECT DISTINCT * FROM price_bars),
v AS (SELECT symbol, ts, count(*) AS versions FROM dr GROUP BY symbol, ts),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY loaded_at DESC, source_file DESC,
        close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
        low DESC NULLS LAST) AS rk FROM price_bars) WHERE rk = 1)
SELECT w.symbol, w.ts, open, high, low, close, volume, source_file, loaded_at, versions
FROM w JOIN v USING (symbol, ts)"""
BAR_QUALITY_AUDIT_SQL = f"""WITH {CLEAN_CTE},
raw AS (SELECT symbol, count(*) AS rows,
    count(*) FILTER (WHERE open IS NULL OR isnan(open) OR isinf(open) OR high IS NULL OR isnan(high) OR isinf(high)
                     OR low IS NULL OR isnan(low) OR isinf(low) OR close IS NULL OR isnan(close) OR isinf(close))
      AS bad_price_rows,
    count(*) FILTER (WHERE volume IS NULL) AS null_volume_rows,
    count(*) FILTER (WHERE volume = 0) AS zero_volume_rows,
    count(*) FILTER (WHERE isfinite(high) AND isfinite(low) AND high < low) AS inverted_rows
  FROM price_bars GROUP BY symbol),
dr AS (SELECT DISTINCT * FROM price_bars),
pb AS (SELECT symbol, ts, count(*) AS v FROM dr GROUP BY symbol, ts),
b AS (SELECT symbol, count(*) AS bars, sum(v) AS dist, count(*) FILTER (WHERE v >= 2) AS revised_bars
      FROM pb GROUP BY symbol)
SELECT raw.symbol, rows, bars, rows - dist AS repeated_rows, revised_bars, bad_price_rows, null_volume_rows,
       zero_volume_rows, inverted_rows, raw.symbol IN (SELECT symbol FROM usable) AS usable
FROM raw JOIN b USING (symbol)"""
LATE_BAR_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT symbol, ts, loaded_at FROM price_bars),
a AS (SELECT *, max(ts) OVER (PARTITION BY symbol ORDER BY epoch_us(loaded_at)
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead_ts FROM d)
SELECT symbol, ts, loaded_at, ahead_ts, (epoch_us(ahead_ts) - epoch_us(ts)) / 86400000000.0 AS behind_days
FROM a WHERE ahead_ts > ts"""
BAR_GAPS_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT symbol, lag(ts) OVER (PARTITION BY symbol ORDER BY n) AS prev_ts, ts FROM clean)
SELECT symbol, prev_ts, ts, (epoch_us(ts) - epoch_us(prev_ts)) / 86400000000.0 AS gap_days
FROM g WHERE prev_ts IS NOT NULL AND (epoch_us(ts) - epoch_us(prev_ts)) / 86400000000.0 > 4"""
VOLUME_SCENARIOS_SQL = f"""WITH {CLEAN_CTE}
SELECT symbol, 'high_volume' AS scenario, open * 1.01 AS open, high * 1.02 AS high, low * 1.005 AS low,
       close * 1.015 AS close FROM clean WHERE n = bars
UNION ALL
SELECT symbol, 'low_volume', open * 0.995, high * 0.99, low * 0.98, close * 0.99 FROM clean WHERE n = bars"""

# Forecast inputs.
TRAINING_CTE = WINDOWS_CTE + """,
feat AS (
  SELECT symbol, ts, n, bars, open, high, low, close, ret, vol20, ma20, ma50, rsi, high - low AS high_low,
         close - open AS open_close, (high - low) / NULLIF(close, 0) * 100 AS range_pct, momentum,
         next_open, next_high, next_low, next_close,
         (ret IS NOT NULL AND vol20 IS NOT NULL AND ma20 IS NOT NULL AND ma50 IS NOT NULL AND ma200 IS NOT NULL
          AND rsi IS NOT NULL AND bb_sd IS NOT NULL AND momentum IS NOT NULL AND volume_momentum IS NOT NULL
          AND (high - low) / NULLIF(close, 0) IS NOT NULL AND (volume IS NOT NULL OR NOT has_volume)
          AND next_open IS NOT NULL AND next_high IS NOT NULL AND next_low IS NOT NULL
          AND next_close IS NOT NULL) AS train
  FROM ind
)"""
FORECAST_TRAINING_ROWS_SQL = f"""WITH {TRAINING_CTE}
SELECT symbol, ts, open, high, low, close, ret, vol20, ma20, ma50, rsi, high_low, open_close, range_pct, momentum,
       next_open, next_high, next_low, next_close FROM feat WHERE train"""
STANDARDIZE_FEATURES_SQL = f"""WITH {TRAINING_CTE},
l AS (UNPIVOT (SELECT symbol, train, n = bars AS last, open, high, low, close, ret, vol20, ma20, ma50, rsi,
                      high_low, open_close, range_pct, momentum FROM feat WHERE train OR n = bars)
      ON open, high, low, close, ret, vol20, ma20, ma50, rsi, high_low, open_close, range_pct, momentum
      INTO NAME feature VALUE value),
g AS (SELECT symbol, feature, avg(value) FILTER (WHERE train) AS mean,
        CASE WHEN stddev_pop(value) FILTER (WHERE train) = 0 THEN 1.0
             ELSE stddev_pop(value) FILTER (WHERE train) END AS scale,
        count(*) FILTER (WHERE train) AS rows_, max(value) FILTER (WHERE last) AS last_value
      FROM l GROUP BY symbol, feature)
SELECT symbol, feature, mean, scale, last_value, (last_value - mean) / scale AS last_z FROM g WHERE rows_ > 0"""

# Verdict rules over per-symbol figures.
FIGURES_CTE = WINDOWS_CTE + """,
snap AS (SELECT symbol, close, ma20, ma50, rsi FROM ind WHERE n = bars),
fig AS (
  SELECT symbol, count(ret) AS n_ret, stddev_samp(ret) * sqrt(252) AS annual_volatility,
    CASE WHEN count(ret) >= 2 AND stddev_samp(ret / 100) > 0
         THEN sqrt(252) * (avg(ret / 100) - 0.05 / 252) / stddev_samp(ret / 100) END AS sharpe,
    quantile_cont(ret, 0.05) AS var95,
    max(CASE WHEN n = 1 THEN close END) AS first_close, max(CASE WHEN n = bars THEN close END) AS last_close,
    max(CASE WHEN n = bars THEN volume END) AS last_volume, avg(volume) AS mean_volume, bool_or(has_volume) AS hv
  FROM rets GROUP BY symbol
),
ratio AS (SELECT symbol, CASE WHEN NOT hv OR mean_volume IS NULL OR mean_volume <= 0 THEN 1.0
                              ELSE last_volume / mean_volume END AS ratio FROM fig)"""
TREND_STATE_SQL = f"""WITH {FIGURES_CTE}
SELECT symbol,
  CASE WHEN close - ma20 > 1e-10 * abs(ma20) AND ma20 - ma50 > 1e-10 * abs(ma50) THEN 'strong_up'
       WHEN close - ma20 > 1e-10 * abs(ma20) THEN 'up'
       WHEN ma20 - close > 1e-10 * abs(ma20) AND ma50 - ma20 > 1e-10 * abs(ma50) THEN 'strong_down'
       WHEN ma20 - close > 1e-10 * abs(ma20) THEN 'down' ELSE 'flat' END AS trend5,
  CASE WHEN close - ma20 > 1e-10 * abs(ma20) THEN 'up' WHEN ma20 - close > 1e-10 * abs(ma20) THEN 'down'
       ELSE 'flat' END AS trend3
FROM snap"""
RSI_ZONE_SQL = f"""WITH {FIGURES_CTE}
SELECT symbol, rsi, CASE WHEN round(rsi, 8) > 70 THEN 'overbought' WHEN round(rsi, 8) < 30 THEN 'oversold'
                         ELSE 'neutral' END AS zone FROM snap"""
VOLUME_REGIME_SQL = f"""WITH {FIGURES_CTE}
SELECT symbol, ratio, CASE WHEN round(ratio, 8) > 1.5 THEN 'high' WHEN round(ratio, 8) < 0.5 THEN 'low'
                           ELSE 'normal' END AS regime,
  CASE WHEN round(ratio, 8) > 1.5 THEN (ratio - 1) * 100 WHEN round(ratio, 8) < 0.5 THEN (1 - ratio) * 100
  END AS deviation_pct FROM ratio"""
SHARPE_GRADE_SQL = f"""WITH {FIGURES_CTE}
SELECT symbol, sharpe, CASE WHEN round(sharpe, 8) > 1 THEN 'high' WHEN round(sharpe, 8) > 0 THEN 'medium'
                            ELSE 'low' END AS grade FROM fig"""
PERFORMANCE_GRADE_SQL = f"""WITH {FIGURES_CTE}
SELECT symbol, sharpe, CASE WHEN round(sharpe, 8) > 1 THEN 'strong' WHEN round(sharpe, 8) < 0 THEN 'weak'
                            ELSE 'medium' END AS grade FROM fig"""
VOLATILITY_BAND_SQL = f"""WITH {FIGURES_CTE}
SELECT symbol, annual_volatility,
  CASE WHEN round(annual_volatility, 8) > 30 THEN 'high' WHEN round(annual_volatility, 8) > 20 THEN 'medium'
       ELSE 'low' END AS band,
  coalesce(round(annual_volatility, 8) > 30, false) AS above_market,
  CASE WHEN round(annual_volatility, 8) > 30 THEN 'at_most_5_10_pct' WHEN round(annual_volatility, 8) > 20
       THEN '10_20_pct' ELSE 'heavier_ok' END AS position FROM fig"""
RISK_LEVEL_SQL = f"""WITH {FIGURES_CTE}
SELECT symbol, annual_volatility, sharpe,
  CASE WHEN coalesce(round(annual_volatility, 8) > 30, false) OR coalesce(abs(round(sharpe, 8)) > 2, false) THEN 'high'
       WHEN coalesce(round(annual_volatility, 8) > 20, false) OR coalesce(abs(round(sharpe, 8)) > 1, false)
       THEN 'medium' ELSE 'low' END AS level FROM fig"""
RECOMMENDATIONS_SQL = f"""WITH {FIGURES_CTE}
SELECT f.symbol,
  CASE WHEN coalesce(round(abs(last_close - first_close) / NULLIF(first_close, 0) * 100, 8) > 20, false)
       THEN 'strong_' ELSE '' END || CASE WHEN last_close > first_close THEN 'up' ELSE 'down' END AS stance,
  CASE WHEN round(annual_volatility, 8) > 30 THEN 'at_most_5_10_pct' WHEN round(annual_volatility, 8) > 20
       THEN '10_20_pct' ELSE 'heavier_ok' END AS position,
  var95 AS stop_loss_pct,
  CASE WHEN round(s.rsi, 8) > 70 THEN 'take_profit' WHEN round(s.rsi, 8) < 30 THEN 'buy_opportunity'
       ELSE 'follow_trend' END AS rsi_action
FROM fig f JOIN snap s USING (symbol)"""
RISK_SUMMARY_SQL = f"""WITH {DRAWDOWN_CTE},
dd AS (SELECT symbol, min(wealth / NULLIF(peak, 0) - 1) AS max_drawdown FROM curve GROUP BY symbol),
f AS (SELECT symbol, quantile_cont(ret, 0.05) AS var95, quantile_cont(ret, 0.01) AS var99,
        CASE WHEN count(ret) >= 2 AND stddev_samp(ret / 100) > 0
             THEN sqrt(252) * (avg(ret / 100) - 0.05 / 252) / stddev_samp(ret / 100) END AS sharpe
      FROM rets GROUP BY symbol)
SELECT symbol, var95, var99, sharpe, max_drawdown FROM f JOIN dd USING (symbol)"""
RISK_LEADERBOARD_SQL = f"""WITH {DRAWDOWN_CTE},
dd AS (SELECT symbol, min(wealth / NULLIF(peak, 0) - 1) AS max_drawdown FROM curve GROUP BY symbol),
f AS (SELECT symbol, count(ret) AS n_ret, stddev_samp(ret) * sqrt(252) AS annual_volatility,
        CASE WHEN count(ret) >= 2 AND stddev_samp(ret / 100) > 0
             THEN sqrt(252) * (avg(ret / 100) - 0.05 / 252) / stddev_samp(ret / 100) END AS sharpe
      FROM rets GROUP BY symbol),
c AS (SELECT * FROM f JOIN dd USING (symbol) WHERE n_ret >= 252 AND sharpe IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY sharpe DESC, symbol) AS INTEGER) AS rank, symbol, sharpe,
       annual_volatility, max_drawdown FROM c QUALIFY rank <= 20"""

# Uploaded files.
FILES_CTE = """
l AS (SELECT file_path, line_no,
        CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS line
      FROM bar_file_lines),
h AS (SELECT file_path, max(CASE WHEN line_no = 1 THEN line END) AS header,
        count(*) FILTER (WHERE line_no > 1) AS data_lines FROM l GROUP BY file_path),
hx AS (SELECT *, list_transform(string_split(coalesce(header, ''), ','), lambda x: trim(x, ' ')) AS names FROM h),
idx AS (SELECT *, coalesce(list_position(names, 'time'), 0) AS i_time, coalesce(list_position(names, 'open'), 0) AS i_open,
          coalesce(list_position(names, 'high'), 0) AS i_high, coalesce(list_position(names, 'low'), 0) AS i_low,
          coalesce(list_position(names, 'close'), 0) AS i_close, coalesce(list_position(names, 'Volume'), 0) AS i_vol
        FROM hx),
cells AS (SELECT l.file_path, idx.*, list_transform(string_split(l.line, ','), lambda x: trim(x, ' ')) AS c
          FROM l JOIN idx USING (file_path) WHERE l.line_no > 1),
v AS (SELECT file_path, i_time, i_open, i_high, i_low, i_close, i_vol,
        CASE WHEN i_time > 0 THEN coalesce(c[i_time], '') END AS s_time,
        CASE WHEN i_open > 0 THEN coalesce(c[i_open], '') END AS s_open,
        CASE WHEN i_high > 0 THEN coalesce(c[i_high], '') END AS s_high,
        CASE WHEN i_low > 0 THEN coalesce(c[i_low], '') END AS s_low,
        CASE WHEN i_close > 0 THEN coalesce(c[i_close], '') END AS s_close,
        CASE WHEN i_vol > 0 THEN coalesce(c[i_vol], '') END AS s_vol
      FROM cells),
p AS (SELECT *,
        CASE WHEN regexp_full_match(s_time, '-?[0-9]+')
              AND length(ltrim(ltrim(s_time, '-'), '0')) <= 10
              AND coalesce(TRY_CAST(nullif(ltrim(ltrim(s_time, '-'), '0'), '') AS BIGINT), 0) <= 9223372036
             THEN CAST(s_time AS BIGINT) END AS t,
        NOT (regexp_full_match(s_open, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(s_open AS DOUBLE))) AS b_open,
        NOT (regexp_full_match(s_high, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(s_high AS DOUBLE))) AS b_high,
        NOT (regexp_full_match(s_low, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(s_low AS DOUBLE))) AS b_low,
        NOT (regexp_full_match(s_close, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(s_close AS DOUBLE))) AS b_close,
        NOT (regexp_full_match(s_vol, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(s_vol AS DOUBLE))) AS b_vol
      FROM v),
rep AS (SELECT file_path, count(*) AS repeated_times FROM
          (SELECT file_path, t FROM p WHERE t IS NOT NULL GROUP BY file_path, t HAVING count(*) > 1)
        GROUP BY file_path),
fc AS (SELECT idx.file_path, idx.header, idx.data_lines, idx.i_time, idx.i_open, idx.i_high, idx.i_low, idx.i_close,
         idx.i_vol,
         coalesce(count(*) FILTER (WHERE p.i_time > 0 AND p.t IS NULL), 0) AS bad_time_lines,
         coalesce(count(*) FILTER (WHERE p.b_open), 0) AS bad_open, coalesce(count(*) FILTER (WHERE p.b_high), 0) AS bad_high,
         coalesce(count(*) FILTER (WHERE p.b_low), 0) AS bad_low, coalesce(count(*) FILTER (WHERE p.b_close), 0) AS bad_close,
         coalesce(count(*) FILTER (WHERE p.b_vol), 0) AS bad_vol,
         coalesce(max(rep.repeated_times), 0) AS repeated_times
       FROM idx LEFT JOIN p USING (file_path) LEFT JOIN rep USING (file_path)
       GROUP BY ALL),
st AS (SELECT *,
    list_filter(['time', 'open', 'high', 'low', 'close', 'Volume'],
                lambda x: (x = 'time' AND i_time = 0) OR (x = 'open' AND i_open = 0) OR (x = 'high' AND i_high = 0)
                     OR (x = 'low' AND i_low = 0) OR (x = 'close' AND i_close = 0) OR (x = 'Volume' AND i_vol = 0))
      AS missing
  FROM fc)"""
VALIDATE_BAR_FILES_SQL = f"""WITH {FILES_CTE},
s AS (SELECT *, CASE WHEN data_lines = 0 THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns'
                     WHEN bad_time_lines > 0 OR repeated_times > 0 THEN 'bad_time'
                     WHEN bad_open + bad_high + bad_low + bad_close + bad_vol > 0 THEN 'non_numeric'
                     ELSE 'ok' END AS status FROM st)
SELECT file_path, regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS symbol, status,
  CASE WHEN status = 'missing_columns' THEN array_to_string(missing, ',')
       WHEN status = 'non_numeric' THEN CASE WHEN bad_open > 0 THEN 'open' WHEN bad_high > 0 THEN 'high'
            WHEN bad_low > 0 THEN 'low' WHEN bad_close > 0 THEN 'close' ELSE 'Volume' END END AS detail,
  data_lines
FROM s"""
MISSING_COLUMNS_SQL = f"""WITH {FILES_CTE}
SELECT file_path, missing, CAST(len(missing) AS INTEGER) AS n_missing FROM st WHERE len(missing) > 0"""
BAD_TIME_FILES_SQL = f"""WITH {FILES_CTE}
SELECT file_path, bad_time_lines AS bad_lines, repeated_times FROM st
WHERE i_time > 0 AND (bad_time_lines > 0 OR repeated_times > 0)"""
NON_NUMERIC_FILES_SQL = f"""WITH {FILES_CTE}
SELECT file_path, CASE WHEN bad_open > 0 THEN 'open' WHEN bad_high > 0 THEN 'high' WHEN bad_low > 0 THEN 'low'
                       WHEN bad_close > 0 THEN 'close' ELSE 'Volume' END AS first_bad_column,
       bad_open + bad_high + bad_low + bad_close + bad_vol AS bad_cells
FROM st WHERE i_open > 0 AND i_high > 0 AND i_low > 0 AND i_close > 0
  AND bad_open + bad_high + bad_low + bad_close + bad_vol > 0"""
INGEST_BAR_FILES_SQL = f"""WITH {FILES_CTE},
okf AS (SELECT file_path FROM st WHERE data_lines > 0 AND len(list_filter(missing, lambda x: x <> 'Volume')) = 0
          AND bad_time_lines = 0 AND repeated_times = 0 AND bad_open + bad_high + bad_low + bad_close + bad_vol = 0)
SELECT file_path, make_timestamp(t * 1000000) AS ts,
  regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS symbol,
  CAST(s_open AS DOUBLE) AS open, CAST(s_high AS DOUBLE) AS high, CAST(s_low AS DOUBLE) AS low,
  CAST(s_close AS DOUBLE) AS close, CASE WHEN i_vol > 0 THEN CAST(s_vol AS DOUBLE) END AS volume
FROM p WHERE file_path IN (SELECT file_path FROM okf)"""

# All indicators in one table.
INDICATORS_SQL = f"""WITH RECURSIVE {EMA_CTE.replace(CLEAN_CTE, WINDOWS_CTE)}
SELECT i.symbol, i.ts, open, high, low, close, volume, ret, vol20, ma20, ma50, ma200, rsi, e.macd, e.signal,
       ma20 AS bb_middle, ma20 + 2 * bb_sd AS bb_upper, ma20 - 2 * bb_sd AS bb_lower, momentum, volume_momentum,
       high - low AS high_low, close - open AS open_close, (high - low) / NULLIF(close, 0) * 100 AS range_pct,
       CASE WHEN ma20 - ma50 > 1e-10 * abs(ma50) THEN 1 ELSE -1 END AS trend_flag
FROM ind i JOIN e USING (symbol, n)"""

# The compounding of percent returns as if they were fractions.
DRAWDOWN_COMPAT_CTE = CLEAN_CTE + """,
wealth AS (
  SELECT symbol, ts, n, ret,
    CASE WHEN n > 1 THEN product(1 + ret) OVER (PARTITION BY symbol ORDER BY n
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS w,
    sum(CASE WHEN n > 1 AND ret IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY n
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS miss
  FROM rets
),
raw_curve AS (
  SELECT symbol, ts, n, miss, w, max(w) OVER (PARTITION BY symbol ORDER BY n
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pk FROM wealth
),
curve AS (
  SELECT symbol, ts, CASE WHEN miss = 0 AND isfinite(w) AND isfinite(pk) THEN w END AS wealth,
         CASE WHEN miss = 0 AND isfinite(w) AND isfinite(pk) THEN pk END AS peak FROM raw_curve
)"""
DRAWDOWN_CURVE_COMPAT_SQL = f"""WITH {DRAWDOWN_COMPAT_CTE}
SELECT symbol, ts, wealth, peak,
  CASE WHEN isfinite(wealth / NULLIF(peak, 0) - 1) THEN wealth / NULLIF(peak, 0) - 1 END AS drawdown FROM curve"""
MAX_DRAWDOWN_COMPAT_SQL = f"""WITH {DRAWDOWN_COMPAT_CTE}
SELECT symbol, min(CASE WHEN isfinite(wealth / NULLIF(peak, 0) - 1) THEN wealth / NULLIF(peak, 0) - 1 END)
  AS max_drawdown FROM curve GROUP BY symbol"""
DRAWDOWN_GRADE_SQL = f"""WITH {DRAWDOWN_CTE},
dd AS (SELECT symbol, min(wealth / NULLIF(peak, 0) - 1) AS max_drawdown FROM curve GROUP BY symbol)
SELECT symbol, max_drawdown, CASE WHEN abs(round(max_drawdown, 8)) > 0.3 THEN 'high'
  WHEN abs(round(max_drawdown, 8)) > 0.15 THEN 'medium' ELSE 'low' END AS grade FROM dd"""
AUTOCORR_STRENGTH_SQL = f"""WITH {CLEAN_CTE},
p AS (SELECT symbol, ret, lag(ret) OVER (PARTITION BY symbol ORDER BY n) AS prev FROM rets),
a AS (SELECT symbol, {PEARSON.format(x='prev', y='ret')} AS autocorr FROM p GROUP BY symbol)
SELECT symbol, autocorr, CASE WHEN abs(round(autocorr, 8)) > 0.7 THEN 'strong'
  WHEN abs(round(autocorr, 8)) > 0.3 THEN 'moderate' ELSE 'weak' END AS strength FROM a"""

# D'Agostino-Pearson K-squared from the uncorrected moments.
K2_CTE = CLEAN_CTE + """,
mom AS (SELECT symbol, count(ret) AS n, avg(ret) AS m FROM rets GROUP BY symbol),
cm AS (SELECT r.symbol, avg(power(ret - m, 2)) AS m2, avg(power(ret - m, 3)) AS m3, avg(power(ret - m, 4)) AS m4
       FROM rets r JOIN mom USING (symbol) WHERE ret IS NOT NULL GROUP BY r.symbol),
k0 AS (SELECT mom.symbol, mom.n, CASE WHEN mom.n >= 8 AND m2 > 0 THEN CAST(mom.n AS DOUBLE) END AS nn,
          m3 / power(m2, 1.5) AS g1, m4 / (m2 * m2) AS b2
       FROM mom LEFT JOIN cm USING (symbol)),
k1 AS (SELECT *, g1 * sqrt((nn + 1) * (nn + 3) / (6 * (nn - 2))) AS y,
          3 * (nn * nn + 27 * nn - 70) * (nn + 1) * (nn + 3) / ((nn - 2) * (nn + 5) * (nn + 7) * (nn + 9)) AS beta2,
          (b2 - 3 * (nn - 1) / (nn + 1)) / sqrt(24 * nn * (nn - 2) * (nn - 3) / ((nn + 1) * (nn + 1) * (nn + 3) * (nn + 5))) AS x,
          6 * (nn * nn - 5 * nn + 2) / ((nn + 7) * (nn + 9)) * sqrt(6 * (nn + 3) * (nn + 5) / (nn * (nn - 2) * (nn - 3))) AS sb1
       FROM k0),
k2a AS (SELECT *, sqrt(2 * (beta2 - 1)) - 1 AS w2, 6 + 8 / sb1 * (2 / sb1 + sqrt(1 + 4 / (sb1 * sb1))) AS a FROM k1),
k2b AS (SELECT *, asinh(y / sqrt(2 / (w2 - 1))) / sqrt(0.5 * ln(w2)) AS z1, 1 + x * sqrt(2 / (a - 4)) AS den FROM k2a),
k2c AS (SELECT symbol, n, CASE WHEN den <> 0 THEN z1 * z1 + power((1 - 2 / (9 * a) - sign(den) * cbrt((1 - 2 / a) / abs(den)))
                                                / sqrt(2 / (9 * a)), 2) END AS k2 FROM k2b)"""
NORMALITY_TEST_SQL = f"""WITH {K2_CTE}
SELECT symbol, n, k2, exp(-k2 / 2) AS pvalue FROM k2c"""
NORMALITY_VERDICT_SQL = f"""WITH {K2_CTE}, t AS (SELECT symbol, exp(-k2 / 2) AS pvalue FROM k2c)
SELECT symbol, pvalue, CASE WHEN pvalue IS NULL THEN NULL WHEN pvalue < 0.05 THEN 'non_normal' ELSE 'normal' END AS verdict,
  CASE WHEN pvalue IS NULL THEN NULL WHEN pvalue > 0.05 THEN 'reliable' ELSE 'caution' END AS reliability FROM t"""
KEY_FINDINGS_SQL = f"""WITH {K2_CTE.replace(CLEAN_CTE, FIGURES_CTE)},
cyc AS (SELECT symbol, {PEARSON.format(x='prev', y='close')} AS autocorr30 FROM
          (SELECT symbol, close, lag(close, 30) OVER (PARTITION BY symbol ORDER BY n) AS prev FROM clean)
        GROUP BY symbol),
t AS (SELECT f.symbol, abs(last_close - first_close) / NULLIF(first_close, 0) * 100 AS strength,
        CASE WHEN last_close > first_close THEN 'up' ELSE 'down' END AS trend, c.autocorr30, s.rsi,
        CASE WHEN round(s.rsi, 8) > 70 THEN 'overbought' WHEN round(s.rsi, 8) < 30 THEN 'oversold'
             ELSE 'neutral' END AS zone,
        annual_volatility, exp(-k.k2 / 2) AS p, var95, sharpe
      FROM fig f JOIN snap s USING (symbol) JOIN cyc c USING (symbol) JOIN k2c k USING (symbol))
SELECT symbol, 1 AS position, 'trend' AS topic, strength AS value, trend AS verdict FROM t UNION ALL
SELECT symbol, 2, 'cyclicality', autocorr30,
  CASE WHEN coalesce(abs(autocorr30) > 0.7, false) THEN 'cyclical' ELSE 'not_cyclical' END FROM t UNION ALL
SELECT symbol, 3, 'rsi', rsi, zone FROM t UNION ALL
SELECT symbol, 4, 'volatility', annual_volatility,
  CASE WHEN coalesce(round(annual_volatility, 8) > 30, false) THEN 'above_market' ELSE 'below_market' END FROM t UNION ALL
SELECT symbol, 5, 'normality', p, CASE WHEN coalesce(p > 0.05, false) THEN 'reliable' ELSE 'caution' END FROM t UNION ALL
SELECT symbol, 6, 'var95', var95, NULL FROM t UNION ALL
SELECT symbol, 7, 'sharpe', sharpe, NULL FROM t"""

# Streaming results, stated for the whole input at once.
STREAM_BAR_UPSERT_SQL = """
SELECT symbol, ts, open, high, low, close, volume, source_file, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY loaded_at DESC, source_file DESC,
      close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
      low DESC NULLS LAST) AS rk FROM price_bars) WHERE rk = 1"""
STREAM_RUN_COUNTS_SQL = """
SELECT CAST(substr(analysis_date, 1, 10) AS DATE) AS day,
       upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, count(*) AS runs
FROM analysis_runs GROUP BY 1, 2"""
STREAM_LATEST_SNAPSHOT_SQL = MARKET_SNAPSHOT_SQL
STREAM_BAR_FILE_INGEST_SQL = INGEST_BAR_FILES_SQL

# Across symbols. The index is the feed IDXALL.
INDEX_CTE = CLEAN_CTE + """,
seconds AS (
  SELECT s.scale, CASE s.scale WHEN 'minute' THEN date_trunc('minute', ts)
                  ELSE date_trunc('day', ts) + INTERVAL 6 HOUR END AS start, clean.*
  FROM clean CROSS JOIN (VALUES ('minute'), ('day')) s(scale) WHERE symbol = 'IDXALL'
),
rolled AS (
  SELECT scale, start AS ts, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, ts) AS close, sum(volume) AS volume, count(*) AS bars
  FROM seconds GROUP BY scale, start
)"""
INTRADAY_INDEX_BARS_SQL = f"WITH {INDEX_CTE} SELECT * FROM rolled"
INDEX_BETA_SQL = f"""WITH {INDEX_CTE},
days AS (SELECT ts::DATE AS day, close FROM rolled WHERE scale = 'day'),
steps AS (SELECT symbol, ts::DATE AS day, lag(ts::DATE) OVER w AS prev_day, close / NULLIF(lag(close) OVER w, 0) - 1 AS y
          FROM clean WHERE symbol <> 'IDXALL' WINDOW w AS (PARTITION BY symbol ORDER BY n)),
pairs AS (SELECT symbol, y, a.close / NULLIF(b.close, 0) - 1 AS x
          FROM steps LEFT JOIN days a ON a.day = steps.day LEFT JOIN days b ON b.day = steps.prev_day)
SELECT symbol, regr_count(y, x) AS pairs,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS beta,
       {PEARSON.format(x="x", y="y")} AS corr
FROM pairs GROUP BY symbol"""
MARKET_BREADTH_SQL = f"""WITH {WINDOWS_CTE},
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY n) AS previous FROM ind WHERE symbol <> 'IDXALL')
SELECT ts::DATE AS day, count(*) AS stocks, count(*) FILTER (close > previous) AS advancers,
       count(*) FILTER (close < previous) AS decliners, count(ma50) AS with_ma50,
       count(*) FILTER (close - ma50 > 1e-9 * abs(ma50)) AS above_ma50,
       count(*) FILTER (rsi > 70 * (1 + 1e-9)) AS overbought, count(*) FILTER (rsi < 30 * (1 - 1e-9)) AS oversold
FROM p GROUP BY day"""
SIGNAL_OUTCOMES_SQL = f"""WITH {WINDOWS_CTE},
z AS (SELECT *, CASE WHEN rsi > 70 * (1 + 1e-9) THEN 1 WHEN rsi < 30 * (1 - 1e-9) THEN -1 ELSE 0 END AS zone,
             CASE WHEN prev_rsi > 70 * (1 + 1e-9) THEN 1 WHEN prev_rsi < 30 * (1 - 1e-9) THEN -1 ELSE 0 END AS old_zone,
             lead(close, 5) OVER w AS c5, lead(close, 20) OVER w AS c20
      FROM flagged WHERE symbol <> 'IDXALL' WINDOW w AS (PARTITION BY symbol ORDER BY n)),
given AS (
  SELECT 'any' AS signal, * FROM z UNION ALL
  SELECT 'golden', * FROM z WHERE prev_flag = -1 AND trend_flag = 1 UNION ALL
  SELECT 'death', * FROM z WHERE prev_flag = 1 AND trend_flag = -1 UNION ALL
  SELECT 'overbought', * FROM z WHERE zone = 1 AND old_zone <> 1 UNION ALL
  SELECT 'oversold', * FROM z WHERE zone = -1 AND old_zone <> -1),
outcomes AS (
  SELECT signal, 5 AS horizon, (c5 / NULLIF(close, 0) - 1) * 100 AS r FROM given UNION ALL
  SELECT signal, 20, (c20 / NULLIF(close, 0) - 1) * 100 FROM given)
SELECT s.signal, h.horizon, count(r) AS events, avg(r) AS mean_return, avg(CASE WHEN r > 0 THEN 1.0 WHEN r <= 0 THEN 0.0 END) AS share_up
FROM (VALUES ('golden'), ('death'), ('overbought'), ('oversold'), ('any')) s(signal)
CROSS JOIN (VALUES (5), (20)) h(horizon) LEFT JOIN outcomes o ON o.signal = s.signal AND o.horizon = h.horizon
GROUP BY s.signal, h.horizon"""
SYMBOL_REPORT_HISTORY_SQL = f"""WITH {FILES_CTE},
requested AS (SELECT r.*, data_lines, bad_time_lines, repeated_times, bad_open + bad_high + bad_low + bad_close + bad_vol AS bad,
             len(CASE WHEN profile = 'basic' THEN list_filter(missing, lambda x: x <> 'Volume') ELSE missing END) AS lacks
      FROM analysis_requests r LEFT JOIN st USING (file_path)),
answered AS (SELECT *, CASE WHEN data_lines IS NULL THEN 'missing_source' WHEN data_lines = 0 THEN 'empty'
                     WHEN lacks > 0 THEN 'missing_columns' WHEN bad_time_lines > 0 OR repeated_times > 0 THEN 'bad_time'
                     WHEN bad > 0 THEN 'non_numeric' ELSE 'ok' END AS status FROM requested),
versioned AS (SELECT *, count(*) FILTER (status = 'ok') OVER w AS made,
             count(*) FILTER (status = 'ok') OVER (PARTITION BY symbol) AS total,
             last_value(CASE WHEN status = 'ok' THEN request_id END IGNORE NULLS) OVER w AS served
      FROM answered WINDOW w AS (PARTITION BY symbol ORDER BY requested_at, request_id ROWS UNBOUNDED PRECEDING))
SELECT symbol, request_id, username, requested_at, status, CASE WHEN status = 'ok' THEN made END AS version,
       served AS served_request_id, status = 'ok' AND made = total AS is_current FROM versioned"""

NIGHTLY_REPORT_REFRESH_SQL = f"""WITH {CLEAN_CTE},
last_runs AS (
  SELECT symbol, max(run_time) AS last_run FROM (
    SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
           CASE WHEN regexp_full_match(analysis_date, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
                THEN try_cast(analysis_date AS timestamp) END AS run_time
    FROM analysis_runs WHERE status = 'ok') WHERE run_time IS NOT NULL GROUP BY symbol
),
latest AS (SELECT symbol, ts, max(loaded_at) AS loaded_at FROM price_bars GROUP BY symbol, ts)
SELECT symbol, any_value(last_run) AS last_run, count(*) FILTER (loaded_at > last_run) AS changed_bars,
       min(ts) FILTER (loaded_at > last_run) AS first_changed, max(ts) AS last_ts, arg_max(close, ts) AS close
FROM clean JOIN last_runs USING (symbol) JOIN latest USING (symbol, ts)
GROUP BY symbol HAVING count(*) FILTER (loaded_at > last_run) > 0"""
