import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import corpus, table
from pyspark.sql import functions as F

from barlytics.llm import katz


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")) + ["</end>"]


def expected(rows, learn):
    """The same model by plain dictionaries."""
    words, pairs, heads = Counter(), Counter(), Counter()
    for i, text in rows:
        if learn(i):
            own = tokens(text)
            words.update(own)
            pairs.update(zip(["<start>", *own], own))
            heads.update(["<start>", *own[:-1]])
    n, v = sum(words.values()), len(words)
    chance = lambda w: (words[w] + 0.5) / (n + 0.5 * (v + 1))
    times = Counter(pairs.values())
    factors = katz.discounts(katz.np.array([float(times[r]) for r in range(1, 7)]))
    share = lambda h, w: pairs[h, w] * (factors[pairs[h, w] - 1] if pairs[h, w] <= 5 else 1) / (heads[h] + 1)
    after = {}
    for h, w in pairs:
        after.setdefault(h, []).append(w)

    def weight(h):
        return (1 - sum(share(h, w) for w in after.get(h, []))) / (1 - sum(chance(w) for w in after.get(h, [])))

    for h in list(after)[:20]:  # over all known words and one for the unknown
        assert sum(share(h, w) if pairs[h, w] else weight(h) * chance(w) for w in [*words, "unknown"]) == pytest.approx(1)
    found = {}
    for i, text in rows:
        own = tokens(text)
        found[i] = (len(own), sum(words[w] > 0 for w in own), n, sum(math.log10(chance(w)) for w in own), sum(
            math.log10(share(h, w) if pairs[h, w] else weight(h) * chance(w)) for h, w in zip(["<start>", *own], own)))
    return found


@pytest.mark.parametrize("entries,run_bytes", [(katz.PART_ENTRIES, katz.RUN_BYTES), (700, 2000)])
def test_scores_match_plain_counting(spark, monkeypatch, entries, run_bytes):
    monkeypatch.setattr(katz, "PART_ENTRIES", entries)
    rows = corpus(random.Random(14))
    docs = table(spark, rows)
    found = katz.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    want = expected(rows, lambda i: i % 5 != 0)
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(want[r.id], rel=1e-9)


def test_two_parts(spark, monkeypatch):
    rows = corpus(random.Random(2))
    monkeypatch.setattr(katz, "PART_ENTRIES", sum(len(tokens(text)) for _, text in rows) * 2 // 3)
    want = expected(rows, lambda i: i % 5 != 0)
    for r in katz.score_texts(table(spark, rows), F.col("doc_id") % 5 != 0).collect():
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(want[r.id], rel=1e-9)


def test_pairs_of_a_frequent_first_word_are_spread():
    words = np.unique(np.append(katz.mix(np.arange(10, 4010, dtype=np.uint64)), katz.START))
    own = np.delete(np.arange(len(words)), np.searchsorted(words, katz.START))
    text = np.column_stack([np.full(len(own) - 1, own[0]), own[1:]]).ravel()  # the first word before every other
    shared_by = np.where(np.arange(len(words)) == own[0], 8, 1).astype(np.uint32)
    row = {"run": 0, "ids": [1], "train": [True], "ends": [len(text)], "data": katz._pack(words, text.astype(np.uint32)),
           "word_totals": [{"part": 0, "answer": katz._pack(np.ones(len(words), np.uint64), np.arange(len(words), dtype=np.uint64), shared_by)}]}
    parts = next(katz._pair_counts(8)([pa.RecordBatch.from_pylist([row])]))["data"].to_pylist()
    sizes = [len(katz._unpack(x[:3], np.uint64, np.uint32, np.uint64)[2]) for x in parts]
    assert len(sizes) == 8 and max(sizes) < 1.2 * sum(sizes) / 8


def test_nothing_to_learn_from_and_empty_table(spark):
    found = katz.score_texts(table(spark, [(1, "a b"), (2, None), (2, None)]), F.lit(False)).collect()
    assert sorted((r.id, r.n_tokens, r.n_known, r.score) for r in found) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0), (2, 1, 0, 0.0)]
    assert katz.score_texts(table(spark, []), F.lit(True)).collect() == []
