import math
import random
import re
from collections import Counter

from corpus_rows import corpus, table

from barlytics.llm import lexical_search as ls


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def ranked(docs, queries, k):
    """Every document scored for every query, by definition."""
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    in_docs = Counter(word for _, c in counts for word in c)
    out = []
    for q, text in queries:
        scores = []
        for i, c in counts:
            m = 100 - 25 + 25 * c.total() * n // total
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * in_docs[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(text))
            scores += [(-s, i)] if s > 0 else []
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_hits_match_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ls, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(ls, "BLOCK_BYTES", 20_000)
    docs = corpus(random.Random(4), 200)
    long = " ".join(text or "" for _, text in docs)
    docs += [(5000, long), (5001, "Ünï ünï ÜNÏ Word's word"), *((6000 + i, docs[0][1]) for i in range(40))]
    rng = random.Random(5)
    queries = [(i, " ".join(rng.sample((text or "x").split() * 2, min(12, len((text or "x").split()) or 1)) if (text or "x").split() else []))
               for i, (_, text) in enumerate(rng.sample(docs, 50))] + [(90, None), (91, "!!"), (92, long), (93, "word word WORD ünï")]
    found = ls.search(ls.build_index(table(spark, docs)), table(spark, queries, "item_id long, text string"), 7).collect()
    assert sorted(map(tuple, found)) == sorted(ranked(docs, queries, 7))


def test_bounds_are_never_below_the_score_and_few_documents_are_scored():
    rng = random.Random(6)
    vocabulary = [b"w%d" % i for i in range(5000)]
    docs = [Counter(rng.choices(vocabulary, k=rng.choice([1, 30, 400]))) for _ in range(600)]
    damping = ls.np.array([75 + c.total() // 10 for c in docs])
    queries = [dict.fromkeys(rng.sample(sorted(d), min(len(d), 20)), 1000) for d in docs[:20]]
    bounds = ls.upper_bounds([ls.sketch_of(c) for c in docs], damping, queries)
    scores = ls.np.array([[sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * int(m))) for t, w in q.items() if t in c)
                           for c, m in zip(docs, damping)] for q in queries])
    assert (bounds >= scores).all()
    assert (bounds >= scores.max(axis=1)[:, None]).mean() < 0.05


def test_empty_tables_and_repeated_ids(spark):
    queries = table(spark, [(1, "a b"), (1, "b"), (None, "a")], "item_id long, text string")
    assert ls.search(ls.build_index(table(spark, [])), queries).collect() == []
    index = ls.build_index(table(spark, [(7, "a"), (7, "a"), (None, "a"), (8, None), (9, "b c"), (10, "c d"), (11, "e")]))
    assert ls.search(index, queries.limit(0)).collect() == []
    found = ls.search(index, queries).collect()
    assert sorted((str(r.query_id), r.rank, str(r.id)) for r in found) == [
        ("1", 1, "9"), ("1", 1, "9"), ("1", 2, "None"), ("1", 3, "7"), ("1", 4, "7"), ("None", 1, "None"), ("None", 2, "7"), ("None", 3, "7")]
