import random

import numpy as np
import pytest
from corpus_rows import corpus, table

from barlytics.llm import licenses, pieces, training_order


@pytest.mark.parametrize("size", [1, 2, 3, 5, 1000, 4097])
def test_permutation_gives_each_slot_once(size):
    slots = training_order.permute(np.arange(size), size, key=7)
    assert sorted(slots) == list(range(size))
    if size == 1000:
        assert (slots != training_order.permute(np.arange(size), size, key=8)).sum() > 900
        assert abs(np.corrcoef(np.arange(size), slots)[0, 1]) < 0.15


def test_shards_hold_every_text_in_slot_order(spark, tmp_path):
    rows = corpus(random.Random(13))
    shards = training_order.training_shards(table(spark, rows), key=5, length=64, shard_sequences=10)
    found = sorted(shards.collect(), key=lambda r: r.shard)
    total = sum(r.sequences for r in found)
    assert [(r.shard, r.first_slot, r.sequences) for r in found] == [(k, 10 * k, min(10, total - 10 * k)) for k in range(len(found))]
    assert all(len(r.tokens) == r.sequences * r.stride for r in found)
    # Texts are told apart by their end tokens; sequences go back into the order of the tasks by the inverse permutation.
    slots = np.frombuffer(b"".join(bytes(r.tokens) for r in found), np.uint16).reshape(-1, 64)
    stream = slots[training_order.permute(np.arange(total), total, key=5)].ravel()
    processor = pieces.load(pieces.read_model(None))
    texts = [tuple(x.tolist()) for x in np.split(stream, np.flatnonzero(stream == training_order.END) + 1)]
    trimmed = sorted(tuple(t for t in own if t not in (training_order.END, training_order.FILL)) for own in texts if training_order.END in own)
    assert trimmed == sorted(tuple(processor.encode(text or "")) for _, text in rows)
    files = training_order.write_shards(shards, f"file://{tmp_path}/shards").collect()
    assert {r.shard: open(r.path, "rb").read() for r in files} == {r.shard: bytes(r.tokens) for r in found}


def test_empty_table_has_no_shards(spark):
    assert training_order.training_shards(table(spark, []), key=1).collect() == []


def test_notices_are_found_and_other_sentences_left(spark):
    rows = [(1, "Some text here. Released under the MIT License. More text"), (2, "licensed under the apache license version 2.0\nnext"),
            (3, "The license of this work was under discussion. Version 2.0 came later."), (4, None), (5, ""), (6, "x"),
            (7, "This work is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0."), (6, "x")]
    found = licenses.license_notices(table(spark, rows)).collect()
    got = {r.id: [n.license for n in r.notices] for r in found}
    assert got == {1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [], 5: [], 6: [], 7: ["GPL-3.0", "CC-BY-NC-4.0"]}
    span = next(r.notices[0] for r in found if r.id == 1)
    assert rows[0][1][span.start:span.end] == "Released under the MIT License" and span.likeness == 1.0
    assert len(found) == len(rows)
    assert licenses.license_notices(table(spark, [])).collect() == []


def test_full_texts_and_headers_are_found_across_lines(spark):
    known = licenses.known_notices()
    mit, apache = known["MIT"][-1], next(x for x in known["Apache-2.0"] if x.startswith("Licensed under") and "limitations" in x)
    rows = [(1, "Some text. This project is licensed under the MIT License. More"), (2, f"Copyright (c) A. Person\n\n{mit}\nint main() {{}}"),
            (3, "# " + apache.replace("\n", "\n# ") + "\nimport os"), (4, mit.split("\n\n")[0]), (5, f"{known['GPL-2.0'][-1]}\n{mit}"),
            (6, "Licensed under the Mozilla Public License, version 1.1. Other text follows here."), *((10 + k, x) for k, x in enumerate(sum(known.values(), [])))]
    got = {r.id: [n.license for n in r.notices] for r in licenses.license_notices(table(spark, rows)).collect()}
    assert [got[k] for k in range(1, 7)] == [["MIT"], ["MIT"], ["Apache-2.0"], ["MIT"], ["GPL-2.0", "MIT"], []]
    assert [got[10 + k] for k in range(len(rows) - 6)] == [[license_id] for license_id, wordings in known.items() for _ in wordings]
