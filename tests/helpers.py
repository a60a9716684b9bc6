"""Builders for small made-up bar tables used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

BAR_SCHEMA = ("symbol string, ts timestamp_ntz, open double, high double, low double, close double, "
              "volume double, source_file string, loaded_at timestamp_ntz")
LINE_SCHEMA = "file_path string, line_no long, line string"


def bars_from_closes(spark: SparkSession, closes: dict[str, list[float]], volume: float | None = 100.0,
                     start: dt.datetime = dt.datetime(2024, 1, 1, 6)) -> DataFrame:
    """Daily bars with open = high = low = close, one load each (made up for tests)."""
    rows = []
    for sym, cs in closes.items():
        for i, c in enumerate(cs):
            ts = start + dt.timedelta(days=i)
            rows.append((sym, ts, c, c, c, c, volume, f"uploads/{sym}.csv", ts + dt.timedelta(hours=12)))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def lines_df(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)
