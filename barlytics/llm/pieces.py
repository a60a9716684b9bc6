"""SentencePiece vocabularies inside Spark tasks, and encoding that handles each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import sentencepiece

from barlytics.llm.textbytes import byte_hash

SPACE_MARK = "▁"
#: Distinct words that a task remembers, about 150 bytes each; beyond that it starts anew.
REMEMBERED_WORDS = 600_000


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str | None) -> bytes:
    with open(path or default_model(), "rb") as file:
        return file.read()


def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def words_are_apart(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece has a space mark after another character.

    Then no merge ever reaches over the place before a space that follows a non-space, so the text on
    either side is encoded as if it stood alone.
    """
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)


class WordEncoder:
    """Encodes runs of texts by way of their distinct words.

    Texts are cut before each space that follows a non-space. ``encode`` gets the distinct parts that
    haven't been seen yet, without the space that they began with, and returns a list of ids for each.
    It must add the space mark that stands for the space or for the start of the text; an empty part is
    a lone space.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.empty(1 << 16, np.uint16)
        self.bounds = np.zeros(1 << 16, np.int64)

    def _learn(self, words: list[str], keys: list[int]) -> None:
        found = self.encode(words)
        n, first = len(self.known), self.bounds[len(self.known)]
        ends = first + np.cumsum([len(x) for x in found])
        flat = np.array([i for x in found for i in x], np.uint16)
        while len(self.bounds) <= n + len(found):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        while len(self.ids) < first + len(flat):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.bounds[n + 1:n + 1 + len(found)] = ends
        self.ids[first:first + len(flat)] = flat
        self.known.update(zip(keys, range(n, n + len(found))))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets of each text in them."""
        cut = data == 0x20
        cut[1:] &= data[:-1] != 0x20
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        if not len(starts):
            return np.empty(0, np.uint16), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        at_text = np.searchsorted(starts, offsets)
        # The first part of a text keeps its leading space, if any; the mark for it comes on top.
        own = starts + (data[starts] == 0x20)
        first = at_text[:-1][at_text[:-1] < at_text[1:]]
        own[first] = starts[first]
        keys, at, inverse = np.unique(byte_hash(data, own, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        keys = keys.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        if new:
            raw = data.tobytes()
            self._learn([raw[a:b].decode() for a, b in zip(own[at[new]].tolist(), ends[at[new]].tolist())], [keys[k] for k in new])
        part = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[inverse]
        low, size = self.bounds[part], self.bounds[part + 1] - self.bounds[part]
        total = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(low - total[:-1], size) + np.arange(total[-1])], total[at_text]
