"""Token counts of whole texts, with huge texts cut into chunks that different tasks encode.

Neighbouring chunks overlap. Both encode the overlap, and the count passes from one to the other at a
place where both have a token boundary and where the vocabulary proves that no token can reach across.
A text whose overlaps hold no such place is cut anew with overlaps four times as wide, until its
chunks align or one chunk holds it all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.pieces import SPACE_MARK, WordEncoder, load, read_model, words_are_apart
from barlytics.llm.tables import store, texts_of
from barlytics.llm.textbytes import text_runs

#: Characters of a chunk without its overlap; longer texts are huge.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
WIDEN = 4

_CHUNK_COLUMNS = "id long, text_key long, n_bytes long, chunk int, chunks int"


def _library_encoder(processor) -> WordEncoder:
    space = [processor.piece_to_id(SPACE_MARK)]
    return WordEncoder(lambda words: [ids if word else space for word, ids in zip(words, processor.encode(words, num_threads=1))])


def encode_whole(processor):
    """A function from the bytes and offsets of texts to their ids, as the library gives them, and the ids' offsets.

    Texts are encoded by their distinct words if no token spans words. Texts that hold the space mark
    itself go through the library whole, for it merges with spaces.
    """
    words = _library_encoder(processor) if words_are_apart(processor) else None

    def encode(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
        if words and not len(marks):
            return words(data, offsets)
        parts = []
        marked = set((np.searchsorted(offsets, marks, "right") - 1).tolist())
        for k, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if words and k not in marked:
                parts.append(words(data[low:high], np.array([0, high - low]))[0])
            else:
                parts.append(np.array(processor.encode(data[low:high].tobytes().decode()), np.uint16))
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])

    return encode


def stable_place(text: str, low: int, high: int) -> int:
    """The first place in [low, high) before a space that follows neither a space nor a space mark, or -1."""
    at = text.find(" ", low, high)
    while at >= 0 and text[at - 1] in (" ", SPACE_MARK):
        at = text.find(" ", at + 1, high)
    return at


def count_chunk(processor, text: str, chunk: int, chunks: int, chunk_chars: int, overlap: int) -> int | None:
    """Tokens that this chunk of a text answers for; None if an overlap has no common boundary."""
    begins = np.array([begin for begin, _ in processor.encode(text, return_type="offset_mapping")["offsets"]])
    # Both sides look at the overlap without its first character, whose predecessor only one of them has.
    low = stable_place(text, 1, overlap) if chunk else 0
    high = stable_place(text, chunk_chars + 1, chunk_chars + overlap) if chunk < chunks - 1 else len(text)
    if low < 0 or high < 0 or (chunk and low not in begins) or (chunk < chunks - 1 and high not in begins):
        return None
    return int(((begins >= low) & (begins < high)).sum())


def _count_chunks(texts: DataFrame, model, chunk_chars: int, overlap: int) -> DataFrame:
    """One row per huge text and repetition: id, text_key, n_bytes, n_tokens (null if it didn't align)."""
    chunks = F.greatest(F.lit(1), F.ceil((F.length("text") - overlap) / chunk_chars)).cast("int")
    rows = texts.select("id", F.xxhash64("text").alias("text_key"), "n_bytes", chunks.alias("chunks"), "text").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")).select(
        "id", "text_key", "n_bytes", "chunk", "chunks",
        F.substring("text", F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars + overlap)).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load(model.value)
        apart = words_are_apart(processor)
        for batch in batches:
            own = batch.drop_columns(["text"])
            tokens = [(count_chunk(processor, text, chunk, n, chunk_chars, overlap) if apart or n == 1 else None)
                      for text, chunk, n in zip(*(batch.column(c).to_pylist() for c in ("text", "chunk", "chunks")))]
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(tokens, pa.int64())], [*own.schema.names, "n_tokens"])

    # Chunks are dealt out evenly, so that one huge text keeps many tasks busy.
    counted = rows.repartition("id", "text_key", "chunk").mapInArrow(count, f"{_CHUNK_COLUMNS}, n_tokens long")
    copies = F.sum((F.col("chunk") == 0).cast("long"))
    tokens = F.when(F.count("n_tokens") == F.count("*"), (F.sum("n_tokens") / copies).cast("long"))
    return counted.groupBy("id", "text_key", "n_bytes").agg(tokens.alias("n_tokens"), copies.alias("copies")).select(
        "id", "text_key", "n_bytes", "n_tokens", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def token_counts(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id", text_column: str = "text",
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """For every row id, n_bytes (UTF-8) and n_tokens, as the SentencePiece library counts the whole text.

    ``model_path`` defaults to the piece model in TOKENIZER_DIR. No begin or end tokens are counted, and
    strings of special tokens within a text are plain text. Null and empty texts have no tokens. Repeated
    rows each get a row. Other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    texts = texts_of(docs, id_column, text_column).withColumn("n_bytes", F.octet_length("text").cast("long"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encode_whole(load(model.value))
        for batch in batches:
            for first, end, data, offsets in text_runs(batch.column("text")):
                counts = np.diff(encode(data, offsets)[1])
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[first:end] for c in ("id", "n_bytes")), pa.array(counts)], ["id", "n_bytes", "n_tokens"])

    huge = F.length("text") > chunk_chars + overlap_chars
    found = texts.filter(~huge).mapInArrow(count, "id long, n_bytes long, n_tokens long")
    left, chunk, overlap = texts.filter(huge), chunk_chars, overlap_chars
    while True:
        counted = store(_count_chunks(left, model, chunk, overlap), "chunk_counts")
        found = found.unionByName(counted.filter("n_tokens IS NOT NULL").select("id", "n_bytes", "n_tokens"))
        failed = counted.filter("n_tokens IS NULL").select("id", "text_key").distinct()
        if failed.isEmpty():
            return found
        overlap *= WIDEN
        chunk = max(chunk, 2 * overlap)
        left = left.join(failed, left["id"].eqNullSafe(failed["id"]) & (F.xxhash64(left["text"]) == failed["text_key"]), "left_semi")
