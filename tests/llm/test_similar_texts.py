import random
import re

import pytest
from corpus_rows import corpus, table, words

from barlytics.llm import similar_texts
from barlytics.llm.components import components


def sets(rows, k=4):
    found = {}
    for i, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        found[i] = {tuple(own[a:a + k]) for a in range(max(1, len(own) - k + 1))} if own else set()
    return found


def reach(nodes, linked):
    """Smallest reachable node of each, by visiting."""
    least = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in least:
                least[node] = start
                todo += [x for x in nodes if x not in least and linked(node, x)]
    return least


def family(rng, size, n_words, changes):
    base = words(rng, n_words)
    out = []
    for _ in range(size):
        own = list(base)
        for _ in range(rng.randint(0, changes)):
            own[rng.randrange(len(own))] = f"new{rng.randrange(10**6)}"
        out.append(" ".join(own))
    return out


@pytest.mark.parametrize("seed,common", [(9, 500_000), (10, 0), (11, 20)])
def test_components_match_all_pairs(spark, monkeypatch, seed, common):
    monkeypatch.setattr(similar_texts, "COMMON_SHINGLES", common)
    rng = random.Random(seed)
    rows = corpus(rng)
    # Families in which some members link only through others, in drifting chains too.
    texts = family(rng, 40, 120, 4) + family(rng, 30, 60, 3) + family(rng, 12, 9, 1)
    chain = words(rng, 100)
    for _ in range(25):
        chain[rng.randrange(100)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(chain))
    rows += [(5000 + k, text) for k, text in enumerate(rng.sample(texts, len(texts)))]
    own = sets(rows)
    want = reach(own, lambda a, b: 100 * len(own[a] & own[b]) >= 85 * len(own[a] | own[b]) > 0)
    found = similar_texts.similar_texts(table(spark, rows)).collect()
    assert {r.id: (r.n_shingles, r.component) for r in found} == {i: (len(own[i]), want[i]) for i in own}
    assert len(found) == len(rows)


def test_texts_with_many_changes_of_their_own_hardly_meet(spark, monkeypatch):
    rng, met = random.Random(13), []
    base, texts = words(rng, 120), []
    for k in range(160):
        own = list(base)
        for at in rng.sample(range(10, 110, 8), 2 if k % 16 == 0 else 4):
            own[at] = f"new{rng.randrange(10**6)}"
        texts.append((k, " ".join(own)))
    meetings = similar_texts._meetings
    monkeypatch.setattr(similar_texts, "_meetings", lambda *a: met.append(meetings(*a)) or met[0])
    own = sets(texts)
    want = reach(own, lambda a, b: 100 * len(own[a] & own[b]) >= 85 * len(own[a] | own[b]))
    assert {r.id: r.component for r in similar_texts.similar_texts(table(spark, texts)).collect()} == want
    assert len(set(want.values())) > 140 and met[0].count() <= len(texts)


def test_odd_ids_and_empty_table(spark):
    assert similar_texts.similar_texts(table(spark, [])).collect() == []
    rows = [(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, "x"), (None, None), (6, " ")]
    found = similar_texts.similar_texts(table(spark, rows)).collect()
    assert sorted((str(r.id), r.n_shingles, str(r.component)) for r in found) == [
        ("4", 2, "4"), ("4", 2, "4"), ("6", 0, "6"), ("None", 0, "None"), ("None", 1, "None"), ("None", 2, "4")]


def test_one_document_of_each_component_stays(spark):
    docs = table(spark, [(3, "a b c d e f g"), (1, "A b c d e f g"), (2, None), (5, None), (4, "other words")])
    left = similar_texts.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 4, 5]


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(12)
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (50, 60), (60, 50), (200, 201), (202, 201)]
    found = components(spark.createDataFrame(rng.sample(links, len(links)), "a long, b long")).collect()
    want = reach({x for pair in links for x in pair}, lambda a, b: (a, b) in links or (b, a) in links)
    assert {r.id: r.component for r in found} == {i: c for i, c in want.items() if i != c}
