"""Results do not depend on how a symbol is cut into buckets and chunks."""

from __future__ import annotations

from barlytics.operators import clean, indicators, risk, series as series_ops
from barlytics.sources.tables import read_table
from compare import assert_same


def test_numbering_and_indicators_ignore_bucket_and_chunk_sizes(spark, sf001):
    pb = read_table(spark, sf001, "price_bars")
    whole = clean.clean_series(pb)
    cut = clean.clean_series(pb, rows_per_bucket=97)
    cols = ["symbol", "ts", "n", "_prev_close", "_prev_ts", "_bars"]
    assert whole.select(*cols).exceptAll(cut.select(*cols)).count() == 0
    assert cut.select("_bucket").distinct().count() > 1
    a = indicators.bounded_indicators(whole).drop("_part", "_own", "_bucket")
    b = indicators.bounded_indicators(cut, chunk_rows=333).drop("_part", "_own", "_bucket")
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_drawdown_carry_across_chunks(spark, sf001):
    s = clean.clean_series(read_table(spark, sf001, "price_bars"))
    for compat in (False, True):
        a = risk.drawdown_curve(s, compat=compat).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
        b = risk.drawdown_curve(s, compat=compat, chunk_rows=50).toPandas().sort_values(["symbol", "ts"]) \
            .reset_index(drop=True)
        for c in ("wealth", "peak", "drawdown"):
            x, y = a[c].to_numpy(float), b[c].to_numpy(float)
            assert ((abs(x - y) <= 1e-9 * (1 + abs(x))) | (x != x) & (y != y)).all(), c


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    vals = rng.normal(size=500).round(2)   # made-up values with ties
    rows = [("A" if i % 3 else "B", float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "symbol string, v double")
    got = {r.symbol: r for r in series_ops.exact_quantiles(df, ["symbol"], "v", {"q05": 0.05, "q50": 0.5}).collect()}
    for sym in ("A", "B"):
        xs = np.array([v for s, v in rows if s == sym])
        assert got[sym].q05 == np.quantile(xs, 0.05)
        assert abs(got[sym].q50 - np.quantile(xs, 0.5)) < 1e-12


def test_late_arrivals_ignore_load_time_buckets(spark, sf001):
    pb = read_table(spark, sf001, "price_bars")
    a = clean.late_bar_arrivals(pb)
    b = clean.late_bar_arrivals(pb, rows_per_bucket=40)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_ranks_do_not_depend_on_partition_count(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [("HOT" if i % 4 else f"S{i % 7}", float((i * 37) % 101)) for i in range(3000)]   # one hot key
    df = spark.createDataFrame(rows, "symbol string, v double")
    want = df.withColumn("_rank", F.row_number().over(Window.partitionBy("symbol").orderBy("v")) - 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for p in (1, 5, 31):
            spark.conf.set("spark.sql.shuffle.partitions", p)
            got = series_ops.rank_within(df, ["symbol"], "v").select("symbol", "v", "_rank")
            assert got.count() == 3000 and got.exceptAll(want.select("symbol", "v", "_rank")).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_ranks_do_not_depend_on_shuffle_reuse(spark, sf001):
    from barlytics.plans import jobs

    checked = {jobs.value_at_risk_job: ["symbol"], jobs.describe_bars_job: ["symbol", "column"],
               jobs.shapiro_test_job: ["symbol"], jobs.run_history_job: ["pos"]}
    for job, keys in checked.items():
        shared = job(spark, sf001).toPandas()
        spark.conf.set("spark.sql.exchange.reuse", "false")
        try:
            apart = job(spark, sf001).toPandas()
        finally:
            spark.conf.set("spark.sql.exchange.reuse", "true")
        assert_same(shared, apart, keys)


def test_ranks_of_a_frequent_value_are_dealt_out_in_blocks(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(series_ops, "RANK_BLOCK", 10)
    df = spark.range(1000).select(F.lit("A").alias("symbol"),      # made up: nine values in ten are zero
                                  F.when(F.col("id") % 10 == 0, F.col("id") - 500).otherwise(0).cast("double").alias("v"))
    ranked = series_ops.rank_within(df, ["symbol"], "v").orderBy("_rank").collect()
    assert [r._rank for r in ranked] == list(range(1000))
    assert [r.v for r in ranked] == sorted(r.v for r in df.collect())


def test_value_ranges_follow_the_order_of_values(spark):
    edge = [float("-inf"), -1e308, -2.5, -2.4, -1e-300, -5e-324, 0.0, 5e-324, 1e-9, 1.0, 1.0 + 1e-15, 3.0, 1e308,
            float("inf"), float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(edge)], "i int, v double")
    ranges = [r[0] for r in df.orderBy("i").select(series_ops.value_range("v")).collect()]
    assert ranges == sorted(ranges)


def test_the_clean_series_shuffles_the_bars_once(spark, sf001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "1")                                   # tables count as large until they were read
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    try:
        s = clean.clean_series(read_table(spark, sf001, "price_bars"))
        s.collect()
        plan = s._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.unset(threshold)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 1
    assert "max(struct(loaded_at" not in plan                        # versions are picked by the sort, not by an aggregate


def test_loads_without_a_time_are_versions_of_one_bar(spark):
    rows = [("AAA", None, 1.0, 1), ("AAA", None, 2.0, 2), ("AAA", 1, 3.0, 1), ("AAA", 1, 4.0, 2), ("AAA", 2, 5.0, 1)]
    bars = spark.createDataFrame(rows, "symbol string, t long, close double, loaded long").selectExpr(
        "symbol", "cast(timestamp_seconds(t) as timestamp_ntz) ts", "close open", "close high", "close low", "close", "1D volume",
        "'f' source_file", "cast(timestamp_seconds(loaded) as timestamp_ntz) loaded_at")
    assert [r.close for r in clean.clean_series(bars).orderBy("ts").collect()] == [2.0, 4.0, 5.0]
