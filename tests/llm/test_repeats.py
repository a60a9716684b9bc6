import hashlib
import random
from collections import Counter

import pytest
from corpus_rows import corpus, table, words

from barlytics.llm import repeats


def expected(rows, span):
    texts = [(i, (text or "").encode()) for i, text in rows]
    times = Counter(text[k:k + span] for _, text in texts for k in range(len(text) - span + 1))
    found = []
    for i, text in texts:
        gone = set()
        for k in range(len(text) - span + 1):
            if times[text[k:k + span]] > 1:
                gone.update(range(k, k + span))
        spans = sum(k - 1 not in gone for k in gone)
        found.append((i, len(text), len(gone), spans, hashlib.sha256(bytes(b for k, b in enumerate(text) if k not in gone)).hexdigest()))
    return sorted(found)


@pytest.mark.parametrize("span,gram,part_bytes", [(40, 10, 16 << 20), (61, 60, 3000), (25, 1, 9000)])
def test_spans_match_counting_every_string(spark, monkeypatch, span, gram, part_bytes):
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
    rng = random.Random(span)
    rows = corpus(rng)
    passage = " ".join(words(rng, 40))
    # Passages that barely reach the length, overlap, join parts of two others, or repeat with a short period.
    rows += [(6000 + k, " ".join(words(rng, 4)) + passage[k:k + span + rng.randint(-1, 3)] + " ".join(words(rng, 3))) for k in range(30)]
    rows += [(7000, "xyz" * 60), (7001, "q" * span), (7002, "q" * (span + 1)), (7003, passage + passage), (7003, "own text")]
    found = repeats.repeated_spans(table(spark, rows), span=span, gram=gram).collect()
    assert sorted((r.id, r.n_bytes, sum(r.ends) - sum(r.starts), len(r.starts), r.kept_sha256) for r in found) == expected(rows, span)


def test_two_parts(spark, monkeypatch):
    rows = corpus(random.Random(2))
    monkeypatch.setattr(repeats, "PART_BYTES", sum(len((text or "").encode()) for _, text in rows) * 2 // 3)
    found = repeats.repeated_spans(table(spark, rows), span=40, gram=10).collect()
    assert sorted((r.id, r.n_bytes, sum(r.ends) - sum(r.starts), len(r.starts), r.kept_sha256) for r in found) == expected(rows, 40)


def test_empty_table(spark):
    assert repeats.repeated_spans(table(spark, [])).collect() == []
    assert [r.n_bytes for r in repeats.repeated_spans(table(spark, [(1, None)])).collect()] == [0]
