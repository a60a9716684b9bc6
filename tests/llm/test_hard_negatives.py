import math

import numpy as np

from barlytics.llm import hard_negatives as hn
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int"


def mined(rows, is_anchor):
    """Every pair scored, by definition."""
    usable = {i: (label, [math.floor(256 * float(x)) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    out = set()
    for a in filter(is_anchor, usable):
        ranked = sorted((-score(a, i), i) for i in usable if i != a)
        for p, positive in [r for r in ranked if usable[r[1]][0] == usable[a][0]][:5]:
            inside = [(s, i) for s, i in ranked if usable[i][0] != usable[a][0] and -80 * p <= -100 * s <= -100 * p][:5]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside, 1)}
    return out


def odd_vectors(seed, n=700, width=64):
    """Clustered vectors with equal copies, zeros and opposite vectors, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, width))
    v = (centres[rng.integers(0, 9, n)] + rng.normal(size=(n, width))).astype(np.float32) / 8
    v[20:60], v[60:64], v[64:70] = v[20], 0, -v[64:70]
    rows = [(int(i), v[i].tolist(), int(rng.integers(0, 4))) for i in range(n)]
    return rows + [(n, None, 1), (n + 1, [float("nan")] * width, 1), (n + 2, [None] * width, 1), (n + 3, v[1].tolist(), None),
                   (None, v[2].tolist(), 1), (n + 4, [], 1), (n + 5, v[3].tolist()[:9], 1)]


def test_negatives_match_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 200)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 10)
    for width in (64, 70):
        rows = odd_vectors(width, width=width)
        df = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({"id": F.lit("x"), "block": F.lit(None), "rank": F.lit(1)})
        found = hn.hard_negatives(df, F.col("vec_id") % 20 == 0).collect()
        assert {tuple(r) for r in found} == mined(rows, lambda i: i % 20 == 0) and found
        assert len(set(found)) == len(found)


def test_intervals_hold_every_score_and_leave_most_pairs_out():
    rng = np.random.default_rng(5)
    v = np.floor(32 * (rng.normal(size=(40, 128))[rng.integers(0, 40, 2000)] + 0.7 * rng.normal(size=(2000, 128)))).astype(np.int32)
    alignments, codes, left_over = hn.describe(v)
    codes = np.ascontiguousarray(codes.T).view(np.uint64).reshape(hn.CODES, 2, -1)
    block = hn.Block(np.arange(2000), np.zeros(2000), v, np.linalg.norm(v, axis=1), left_over, alignments.T, codes)
    for a in range(20):
        low, high = hn.intervals(block, v[a])
        scores = v.astype(np.int64) @ v[a]
        assert ((low <= scores) & (scores <= high)).all()
        assert (high >= np.sort(low)[-6]).mean() < 0.1


def test_empty_table_repeated_ids_and_anchors_without_company(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [0.9, 0.0], 1), (3, [0.1, 0.0], 0), (4, [1.0, 0.5], 2)]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(1, 4)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, 4, 65536, 65536), (1, 2, 2, 3, 65536, 256 * 230)]
