import tracemalloc

import numpy as np
import pyarrow as pa

from barlytics.llm.textbytes import NOT_SPACE, byte_hash, running_byte_hash, text_runs, window_hash, word_spans


def test_regular_strings_have_hashes_of_their_own():
    """The Thue-Morse word and its mirror image have equal polynomial hashes modulo 2^64, whatever the base."""
    word = np.array([bin(k).count("1") % 2 for k in range(1024)], np.uint8)
    data = np.concatenate([word, 1 - word, word]) + np.uint8(ord("a"))
    starts = np.array([0, 1024, 2048])
    plain = window_hash(running_byte_hash(data), starts, starts + 1024)
    assert plain[0] == plain[1]
    for fold_case in (False, True):
        found = byte_hash(data, starts, starts + 1024, fold_case=fold_case)
        assert found[0] != found[1] and found[0] == found[2]


def test_case_counts_unless_folded():
    data = np.frombuffer(b"Ab" * 600 + b"aB" * 600, np.uint8)
    for size in (2, 600, 1200):
        starts = np.array([0, 1200])
        assert len(set(byte_hash(data, starts, starts + size).tolist())) == 2
        assert len(set(byte_hash(data, starts, starts + size, fold_case=True).tolist())) == 1


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array(["some words made up for the test " * 60] * 2000)
    tracemalloc.start()
    for _, _, data, offsets in text_runs(texts):
        starts, ends, _ = word_spans(data, offsets, NOT_SPACE)
        byte_hash(data, starts, ends, fold_case=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 << 20
