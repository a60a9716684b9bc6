import random

import pytest
from corpus_rows import corpus, table, words

from barlytics.llm import piece_codec, pieces, token_counts


@pytest.fixture(scope="module")
def processor():
    return pieces.load(pieces.read_model(None))


def special_texts():
    return ["<s> a </s> <unk> <0x0A>", " ", "  ", "a ", " a", "▁", " ▁ ▁▁ x", "a\nb\t c\r\n", "no" * 300, "ｆｕｌｌ 字字 🙂 é", "￿ a￿ ▁￿"]


def test_counts_match_the_library(spark, processor):
    rng = random.Random(6)
    rows = corpus(rng) + [(3000 + k, text) for k, text in enumerate(special_texts())]
    # Huge texts: with spaces, with none at all, with a long stretch without, with marks at the spaces; one is repeated.
    rows += [(4000, " ".join(words(rng, 900))), (4001, "ab" * 2500), (4002, "a b " * 60 + "x" * 900 + " c d" * 200), (4003, "a▁ " * 700)]
    rows += [(4000, rows[-4][1])] * 2
    found = token_counts.token_counts(table(spark, rows), chunk_chars=300, overlap_chars=40).collect()
    want = sorted((i, len((text or "").encode()), len(processor.encode(text or ""))) for i, text in rows)
    assert sorted((r.id, r.n_bytes, r.n_tokens) for r in found) == want
    assert token_counts.token_counts(table(spark, [])).collect() == []


def test_round_trip_is_exact(spark):
    rows = corpus(random.Random(7)) + [(3000 + k, text) for k, text in enumerate(special_texts())]
    encoded = piece_codec.encode(table(spark, rows))
    assert all(r.restored for r in encoded.collect())
    assert {r.id: r.text for r in piece_codec.decode(encoded).collect()} == {i: text or "" for i, text in rows}


def test_segmentation_has_the_best_score(processor):
    codec = piece_codec.PieceCodec(pieces.read_model(None))
    scores = {processor.id_to_piece(i): processor.get_score(i) for i in range(259, processor.get_piece_size())}

    def best(text):
        """The best score over all segmentations, without an automaton."""
        top = [0.0]
        for end in range(1, len(text) + 1):
            top.append(max([top[end - 1] + codec.uncovered] + [top[k] + scores[text[k:end]] for k in range(end) if text[k:end] in scores]))
        return top[-1]

    rng = random.Random(8)
    for word in words(rng, 200) + ["internationalization", "字z"]:
        ids = codec.encode_word(word)
        if not any(processor.is_byte(i) for i in ids):
            assert sum(processor.get_score(i) for i in ids) == pytest.approx(best("▁" + word))
