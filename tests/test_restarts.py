"""Streaming and batch jobs survive restarts without losing or repeating work."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from barlytics.operators import clean, signals
from barlytics.sources import ingest
from barlytics.sources.tables import read_table
from barlytics.streaming import jobs as sj
from barlytics.streaming import tails
from helpers import bars_from_closes, lines_df


def _land(df, folder, parts: int, key: str):
    """Write ``df`` as ``parts`` files in ``key`` order, as if they arrived one by one."""
    pdf = df.toPandas().sort_values(key, kind="mergesort")
    step = (len(pdf) + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        chunk = pdf.iloc[i * step:(i + 1) * step]
        names.append((f"{folder}/part-{i:03d}.parquet", chunk))
    return names


def _spill(spark, schema, names, upto):
    for path, chunk in names[:upto]:
        if not os.path.exists(path):
            chunk.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def test_bar_upsert_stream_equals_batch_merge_across_restart(spark, sf001, tmp_path):
    pb = read_table(spark, sf001, "price_bars")
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    names = _land(pb, src, 6, "loaded_at")
    _spill(spark, pb.schema, names, 3)
    sj.bar_upsert(spark, src, out, pb.schema, max_files=1)
    _spill(spark, pb.schema, names, 6)                       # more files land; the job restarts
    sj.bar_upsert(spark, src, out, pb.schema, max_files=2)
    got = sj.curated_bars(spark, out)
    want = clean.upsert_bars(pb).drop("versions")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_live_snapshot_matches_batch_snapshot(spark, sf001, tmp_path):
    pb = read_table(spark, sf001, "price_bars")
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    names = _land(pb, src, 3, "loaded_at")
    _spill(spark, pb.schema, names, 3)
    sj.latest_snapshot(spark, src, out, pb.schema, max_files=1)
    got = sj.current_snapshot(spark, out)
    want = signals.market_snapshot(signals.latest_snapshot(clean.clean_series(pb)))
    assert got.count() == want.count()
    g = {r.symbol: r for r in got.collect()}
    for r in want.collect():
        assert g[r.symbol].ts == r.ts and g[r.symbol].trend == r.trend
        assert abs((g[r.symbol].ma20 or 0) - (r.ma20 or 0)) < 1e-9


def test_live_snapshot_takes_late_and_revised_bars_in_any_order(spark, odd, tmp_path):
    pb = read_table(spark, odd, "price_bars")
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for i, part in enumerate(pb.randomSplit([1.0] * 4, seed=2)):
        part.coalesce(1).write.mode("append").parquet(src)
        if i in (0, 2, 3):                                   # the job stops and starts again between files
            sj.latest_snapshot(spark, src, out, pb.schema, max_files=1)
    got = {r.symbol: r for r in sj.current_snapshot(spark, out).collect()}
    want = {r.symbol: r for r in signals.market_snapshot(signals.latest_snapshot(clean.clean_series(pb))).collect()}
    assert set(got) == set(want) and want
    for symbol, r in want.items():
        assert (got[symbol].ts, got[symbol].trend, got[symbol].rsi_zone) == (r.ts, r.trend, r.rsi_zone)
        for c in ("close", "ma20", "ma50", "rsi", "volatility", "momentum"):
            assert (got[symbol][c] is None) == (r[c] is None) and abs((got[symbol][c] or 0) - (r[c] or 0)) < 1e-9


def test_month_rows_of_the_live_snapshot_are_worked_out_without_a_python_pass_over_bars(spark):
    bars = bars_from_closes(spark, {"A": [float(k) for k in range(1, 41)]})    # made-up series of 40 days from 1 January
    revised = bars.where("close = 3").withColumns({"close": F.lit(float("nan")), "loaded_at": F.col("loaded_at") + F.expr("INTERVAL 1 DAY")})
    rows = tails.month_tails(bars.union(revised).withColumn("month", tails.month_of("ts")))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and plan.count("Exchange hashpartitioning") == 1
    january, february = rows.orderBy("month").collect()
    assert (january.month, january.bars, january.bad, january.without_volume) == ("2024-01", 31, 1, 0)
    assert (february.bars, february.bad, february.closes) == (9, 0, [float(k) for k in range(32, 41)])
    assert january.closes[:2] == [1.0, 2.0] and january.closes[2] != january.closes[2] and len(january.times) == 31


def test_file_ingest_loads_each_file_once(spark, tmp_path):
    # made-up uploads; the second batch repeats one file under the same path
    first = lines_df(spark, {"u/A.csv": ["time,open,high,low,close,Volume", "1700000000,1,2,0.5,1.5,10"],
                             "u/B.csv": ["time,open,high,low,close", ""]})
    again = lines_df(spark, {"u/A.csv": ["time,open,high,low,close,Volume", "1700000000,1,2,0.5,1.5,10"],
                             "u/C.csv": ["time,open,high,low,close,Volume", "1700000000,3,4,2,3.5,10"]})
    folder = str(tmp_path / "tables")
    assert ingest.ingest_batch(spark, first, folder) == 2
    assert ingest.ingest_batch(spark, again, folder) == 1
    bars = ingest.committed_bars(spark, folder)
    assert sorted(r.file_path for r in bars.collect()) == ["u/A.csv", "u/C.csv"]
    st = {r.file_path: r.status for r in spark.read.parquet(f"{folder}/status").collect()}
    assert st == {"u/A.csv": "ok", "u/B.csv": "bad_time", "u/C.csv": "ok"}


def test_replayed_ingest_batch_neither_loses_nor_doubles_bars(spark, tmp_path):
    # made-up uploads
    lines = lines_df(spark, {"u/A.csv": ["time,open,high,low,close,Volume", "1700000000,1,2,0.5,1.5,10"]})
    folder = str(tmp_path / "tables")
    ingest.ingest_batch(spark, lines, folder, batch="b1")
    ingest.ingest_batch(spark, lines, folder, batch="b1")    # stopped after both writes
    assert ingest.committed_bars(spark, folder).count() == 1
    late = str(tmp_path / "late")
    spark.read.parquet(f"{folder}/bars/batch=b1").write.parquet(f"{late}/bars/batch=b1")
    ingest.ingest_batch(spark, lines, late, batch="b1")      # stopped before the status was written
    assert ingest.committed_bars(spark, late).count() == 1


def test_stream_reads_a_table_kept_as_a_folder(spark, sf001, tmp_path):
    from barlytics.plans import jobs

    runs_table = read_table(spark, sf001, "analysis_runs")
    runs_table.repartition(3).write.parquet(str(tmp_path / "analysis_runs.parquet"))
    got, want = jobs.stream_run_counts_job(spark, str(tmp_path)), jobs.stream_run_counts_job(spark, sf001)
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
