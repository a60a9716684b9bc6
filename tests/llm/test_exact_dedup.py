import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from corpus_rows import corpus, table

from barlytics.llm import exact_dedup


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).digest()].append(i)
    return {(i, digest, min(ids), len(ids), i == min(ids)) for digest, ids in groups.items() for i in ids}


def test_groups_match_plain_grouping(spark):
    rows = corpus(random.Random(1))
    found = exact_dedup.exact_copies(table(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {(r.id, bytes(r.digest), r.keep_id, r.copies, r.kept) for r in found} == expected(rows)


def test_dropping_copies_keeps_one_row_and_all_columns(spark):
    rows = corpus(random.Random(2))
    docs = table(spark, rows)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, *_, kept in expected(rows) if kept}


def test_empty_table_and_repeated_or_missing_ids(spark):
    assert exact_dedup.exact_copies(table(spark, [])).collect() == []
    found = exact_dedup.exact_copies(table(spark, [(None, "a"), (7, "a"), (7, "a"), (None, "b")])).collect()
    assert sorted((str(r.id), str(r.keep_id), r.copies, r.kept) for r in found) == [
        ("7", "7", 3, True), ("7", "7", 3, True), ("None", "7", 3, False), ("None", "None", 1, True)]


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 5000, dtype=np.uint64))
    levels, slots = exact_dedup.build_levels(keys)
    assert sorted(slots) == list(range(len(keys)))
    assert (exact_dedup.find_slots(levels, keys) == slots).all()


def test_lookup_compares_whole_digests(spark):
    """Digests that aren't in the index are never taken for repeats, whatever slot they get."""
    digest = lambda x: hashlib.sha256(str(x).encode()).digest()
    schema = "digest binary, keep_id long, copies long"
    index = exact_dedup.build_index(spark.createDataFrame([(bytearray(digest(i)), i, 1) for i in range(300)], schema), 3)
    new = spark.createDataFrame([(bytearray(digest(i)), i + 1000, 2) for i in range(200, 600)], schema)
    found = {bytes(r.digest): r for r in exact_dedup.look_up(new, index, 3).collect()}
    assert len(found) == 400
    for i in range(200, 600):
        assert (found[digest(i)].repeat, found[digest(i)].keep_id) == ((True, i) if i < 300 else (False, i + 1000))
