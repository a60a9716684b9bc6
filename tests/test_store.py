"""The curated bars table and the store under it: stops, repeated loads, merging."""

import pytest

from barlytics.operators import clean, curated
from barlytics.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_load_stopped_before_its_commit_is_brought_in_once(spark, sf001, tmp_path, monkeypatch):
    bars, folder = read_table(spark, sf001, "price_bars"), str(tmp_path)
    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", stop)                     # the commit is the only table made this way
        with pytest.raises(RuntimeError):
            curated.load_bars(bars, folder, "a")
    assert curated.curated_bars(spark, folder) is None
    assert curated.load_bars(bars, folder, "a") and not curated.load_bars(bars, folder, "a")
    assert same(curated.curated_bars(spark, folder), clean.upsert_bars(bars))
