"""The curated bars table: one row per (symbol, ts), whatever was loaded in whatever order.

Loads only add rows; nothing is looked up, shuffled or rewritten while loading. The table keeps the versions
of every bar, drops repeats when loads are merged, and picks the winner when it is read. The winner is a
maximum under a total order and repeats count once, so any split into loads, and any repetition of a load,
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators.clean import LOAD_COLUMNS, upsert_bars
from barlytics.sources.store import Store


def load_bars(bars: DataFrame, folder: str, load: str) -> bool:
    """Add loaded bars to the table in ``folder``. False if ``load``, the name of the load, is there already."""
    store = Store(bars.sparkSession, folder)
    added = store.add(load, {"versions": bars.select(*LOAD_COLUMNS)})
    store.merge("versions", lambda rows: rows.distinct())
    return added


def curated_bars(spark: SparkSession, folder: str) -> DataFrame | None:
    """The winning version of every bar and its number of distinct versions; None before the first load."""
    versions = Store(spark, folder).read("versions")
    return None if versions is None else upsert_bars(versions)
