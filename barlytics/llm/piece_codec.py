"""SentencePiece encoding and decoding: the best-scoring segmentation of a text into vocabulary pieces.

An Aho-Corasick automaton over all pieces passes once over each distinct word. At every position its
output links give the pieces that end there, and each relaxes the best score of that position (Viterbi).
Characters that no piece covers become byte pieces, and so does a space mark that the text itself
holds, so decoding gives back every text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.pieces import SPACE_MARK, WordEncoder, load, read_model
from barlytics.llm.tables import texts_of
from barlytics.llm.textbytes import text_runs

#: Added to the lowest piece score for each character that has to be written as bytes.
BYTES_PENALTY = -10.0


class PieceCodec:
    """Encoder and decoder over the pieces and scores of a SentencePiece model with byte pieces."""

    def __init__(self, model: bytes):
        processor = load(model)
        self.automaton = ahocorasick.Automaton()
        self.bytes = [0] * 256
        written = []
        lowest = 0.0
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                written.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                written.append(b"")
            else:
                score = processor.get_score(i)
                self.automaton.add_word(piece, (len(piece), score, i))
                lowest = min(lowest, score)
                written.append(piece.replace(SPACE_MARK, " ").encode())
        self.automaton.make_automaton()
        self.uncovered = lowest + BYTES_PENALTY
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.written_at = np.concatenate([[0], np.cumsum([len(x) for x in written])])

    def encode_word(self, word: str) -> list[int]:
        """Ids of the best segmentation of a space mark followed by ``word``."""
        # U+FFFF is no character, so no piece has it; it holds the place of a space mark in the text.
        text = SPACE_MARK + word.replace(SPACE_MARK, "\uffff").replace(" ", SPACE_MARK)
        ends: list[list] = [[] for _ in text]
        for end, match in self.automaton.iter(text):
            ends[end].append(match)
        best = [0.0]
        last: list[tuple[int, int]] = []
        for end, matches in enumerate(ends):
            top, choice = best[end] + self.uncovered, (1, -1)
            for size, score, i in matches:
                if best[end + 1 - size] + score > top:
                    top, choice = best[end + 1 - size] + score, (size, i)
            best.append(top)
            last.append(choice)
        ids: list[int] = []
        at = len(text)
        while at:
            size, i = last[at - 1]
            if i >= 0:
                ids.append(i)
            else:
                char = word[at - 2] if at > 1 else " "
                ids.extend(self.bytes[b] for b in reversed(char.encode()))
            at -= size
        return ids[::-1]

    def encoder(self) -> WordEncoder:
        return WordEncoder(lambda words: [self.encode_word(word) for word in words])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and offsets of the texts whose ids stand between the offsets."""
        low = self.written_at[ids]
        size = self.written_at[ids.astype(np.int64) + 1] - low
        total = np.concatenate([[0], np.cumsum(size)])
        data = self.written[np.repeat(low - total[:-1], size) + np.arange(total[-1])]
        ends = total[offsets]
        # The space mark before the first word of each text isn't part of the text.
        full = np.flatnonzero(np.diff(ends))
        keep = np.ones(len(data), bool)
        keep[ends[full]] = False
        texts = np.zeros(len(offsets), np.int64)
        texts[full + 1] = 1
        return data[keep], ends - np.cumsum(texts)


def _string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def encode(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row id, pieces (ids in order) and restored: whether decoding gives the same bytes again.

    Null and empty texts have no pieces. Repeated rows each get a row. Other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        encoder = codec.encoder()
        for batch in batches:
            for first, end, data, offsets in text_runs(batch.column("text")):
                ids, at = encoder(data, offsets)
                again, again_at = codec.decode(ids, at)
                same = again_at[1:] - again_at[:-1] == np.diff(offsets)
                if not same.all() or not np.array_equal(again, data):
                    same = np.array([same[k] and np.array_equal(again[again_at[k]:again_at[k + 1]], data[offsets[k]:offsets[k + 1]]) for k in range(end - first)])
                yield pa.RecordBatch.from_arrays([
                    batch.column("id")[first:end],
                    pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32))),
                    pa.array(same, pa.bool_())], ["id", "pieces", "restored"])

    return texts_of(docs, id_column, text_column).mapInArrow(run, "id long, pieces array<int>, restored boolean")


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """The texts (id, text) of a table with id and pieces; null pieces give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for batch in batches:
            lists = batch.column("pieces")
            offsets = lists.offsets.to_numpy().astype(np.int64)
            ids = lists.values.to_numpy()[offsets[0]:offsets[-1]]
            yield pa.RecordBatch.from_arrays([batch.column("id"), _string_array(*codec.decode(ids, offsets - offsets[0]))], ["id", "text"])

    return encoded.select(F.col("id").cast("long").alias("id"), F.coalesce("pieces", F.array().cast("array<int>")).alias("pieces")).mapInArrow(
        run, "id long, text string")
