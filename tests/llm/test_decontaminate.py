import random
import re

import pytest
from corpus_rows import corpus, table, words

from barlytics.llm import decontaminate

#: Only these letters have case for the operator.
CAPITALS = {k: k - 32 for k in range(97, 123)}


def split(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(rows, items):
    windows = {}
    for item, text in items:
        own = split(text)
        for k in range(max(0, len(own) - 12) or bool(own)):
            windows.setdefault(tuple(own[k:k + 13]), set()).add(str(item))
    found = {}
    for i, text in rows:
        own, hit, names = split(text), set(), set()
        for k in range(len(own)):
            for length in range(1, 14):
                if k + length <= len(own) and (w := tuple(own[k:k + length])) in windows:
                    hit |= set(range(k, k + length))
                    names |= windows[w]
        found[i] = (len(own), len(hit), sorted(names))
    return found


def case(rng):
    items = [(k, " ".join(words(rng, rng.choice([13, 14, 30, 60])))) for k in range(12)]
    items += [(100, "short  Item"), (101, None), (102, "!!"), (3, items[3][1]), (103, "again"), (None, "nothing")]
    rows = corpus(rng)
    for k in range(25):
        own = split(items[k % 12][1])
        at = rng.randrange(len(own) - 12)
        rows.append((5000 + k, " ".join(words(rng, k) + own[at:at + rng.choice([12, 13, 20])] + words(rng, 5)).translate(CAPITALS)))
    rows += [(6000, "a Short, item!"), (6001, items[0][1] + " " + items[1][1])]
    return rows, items


@pytest.mark.parametrize("block_words", [decontaminate.BLOCK_WORDS, 100])
def test_hits_match_every_window(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    rows, items = case(random.Random(4))
    found = decontaminate.shared_passages(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    want = expected(rows, [x for x in items if x[0] is not None])
    assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == want
    assert sum(hit > 0 for _, hit, _ in want.values()) >= 20


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.shared_passages(table(spark, []), none).collect() == []
    assert [r.n_hit for r in decontaminate.shared_passages(table(spark, [(1, "some words")]), none).collect()] == [0]


def test_clean_documents_stay(spark):
    rng = random.Random(5)
    item = " ".join(words(rng, 40))
    long_text = " ".join(words(rng, 900))
    docs = table(spark, [(1, item), (2, long_text), (3, f"{long_text} {item}"), (4, None)])
    left = decontaminate.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4]  # 40 of 940 words are under one in twenty


def test_rows_that_share_an_id_stay_apart_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 10)
    items = [" ".join(f"{name}{k}" for k in range(13)) for name in ("a", "b", "c")]
    docs = spark.createDataFrame([(1, items[0]), (1, items[1]), (None, items[2]), (None, "other")], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(zip("abc", items)), "item_id string, text string")
    found = decontaminate.shared_passages(docs, benchmark).collect()
    assert sorted((r.id or 0, r.n_hit, r["items"]) for r in found) == [(0, 0, []), (0, 13, ["c"]), (1, 13, ["a"]), (1, 13, ["b"])]
