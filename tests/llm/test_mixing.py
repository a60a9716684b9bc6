import random
import re
from collections import defaultdict

import pytest
from corpus_rows import corpus, table

from barlytics.llm import mixing


def shared_out(sizes, weights, most):
    """Targets by the definition: share by weight, fix what is above its limit, share the rest again."""
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = {s: w for s, w in weights.items() if s not in fixed}
        want = {s: left * w / sum(free.values()) for s, w in free.items()} if sum(free.values()) else {}
        above = {s: most * sizes[s] for s in want if want[s] > most * sizes[s]}
        if not above:
            return fixed | want
        fixed |= above


def n_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def sourced(spark, seed):
    rng = random.Random(seed)
    rows = [(i, text, rng.choices(["a", "b", "ü", None, "tiny"], [40, 20, 10, 5, 1])[0]) for i, text in corpus(rng, 150)]
    return rows, table(spark, rows, "doc_id long, text string, source string")


WEIGHTS = {"a": 1.0, "b": 2.0, "ü": 5.0, None: 5.0, "tiny": 9.0}


def test_sources_give_their_targets_and_reruns_agree(spark):
    rows, docs = sourced(spark, 1)
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight double")
    found = mixing.mix_sources(docs, weights).collect()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += n_words(text)
    targets = shared_out(sizes, {s: WEIGHTS[s] for s in sizes}, 3)
    taken = defaultdict(int)
    for r in found:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.passes * r.size + r.last_words
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(targets[r.source]))
    assert {r.id: r.size for r in found} == {i: n_words(text) for i, text, _ in rows} and len(found) == len(rows)
    assert taken == {s: round(t) for s, t in targets.items()}
    assert any(t == 3 * sizes[s] for s, t in targets.items()), "a source at its limit is part of the test"
    assert sorted(mixing.mix_sources(docs.repartition(7), weights).collect(), key=str) == sorted(found, key=str)
    assert {r.id: r.taken for r in mixing.mix_sources(docs, weights, seed=2).collect()} != {r.id: r.taken for r in found}


def test_training_rows_hold_the_words_that_the_mix_takes(spark):
    rows, docs = sourced(spark, 2)
    mix = mixing.mix_sources(docs, spark.createDataFrame(list(WEIGHTS.items()), "source string, weight double"))
    out = mixing.mixed_documents(docs, mix)
    assert out.columns == docs.columns + ["pass_no"]
    words, text_of = defaultdict(int), {i: text for i, text, _ in rows}
    for r in out.collect():
        words[r.doc_id] += n_words(r.text)
        assert text_of[r.doc_id].startswith(r.text)
    assert words == {r.id: r.taken for r in mix.collect() if r.taken}


def test_missing_weights_empty_tables_and_repeated_rows(spark):
    schema = "doc_id long, text string, source string"
    one = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert mixing.mix_sources(table(spark, [], schema), one).collect() == []
    docs = table(spark, [(1, "x y", "a"), (1, "x y", "a"), (None, "z", "a"), (2, "u v w", "b"), (3, None, "c")], schema)
    found = mixing.mix_sources(docs, one).collect()
    assert sum(r.taken for r in found if r.source == "a") == 8
    assert [r.taken for r in found if r.source != "a"] == [0, 0]
    assert all(r.taken == 0 for r in mixing.mix_sources(docs, one.limit(0)).collect())
