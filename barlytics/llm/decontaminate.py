"""Benchmark passages in training documents, found by winnowed fingerprints.

Every sequence of GRAM words has a hash. Of each WINDOW consecutive sequences the one with the
smallest hash is kept as a fingerprint. Two texts that share GRAM + WINDOW - 1 words in a row share
a whole window and thus a fingerprint. A document's fingerprints are matched with those of the
benchmark, and each match is extended to the full window of SPAN words around it, so that only
whole shared spans count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tables import keep_rows, store, texts_of
from barlytics.llm.textbytes import ALPHANUMERIC, byte_hash, running_hash, sequence_hash, text_runs, window_hash, word_spans

#: Consecutive words that make a shared passage.
SPAN = 13
GRAM = 7
WINDOW = SPAN - GRAM + 1
#: Benchmark words that a task holds at once (about 60 bytes each); a larger benchmark is matched in blocks.
BLOCK_WORDS = 2_000_000

_SCHEMA = "row long, id long, n_words long, starts array<int>, ends array<int>, items array<string>"


def fingerprints(words: np.ndarray) -> np.ndarray:
    """Positions of the word sequences that winnowing keeps, in order."""
    grams = sequence_hash(words, GRAM)
    if len(grams) < WINDOW:
        return np.arange(len(grams))
    # The smallest hash of each window by halves: windows of 2, 4, ... and one last step that overlaps.
    least, width = grams, 1
    while 2 * width <= WINDOW:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < WINDOW:
        least = np.minimum(least[:len(least) - (WINDOW - width)], least[WINDOW - width:])
    # A sequence is kept if it is the smallest of any window that holds it.
    n = len(grams)
    kept = np.zeros(n, bool)
    for shift in range(WINDOW):
        kept[shift:shift + len(least)] |= grams[shift:shift + len(least)] == least
    return np.flatnonzero(kept)


class Benchmark:
    """Fingerprints and windows of one block of benchmark items, as sorted arrays."""

    def __init__(self, item_ids: list[str], texts: pa.Array):
        marks, windows, owners, lengths = [], [], [], []
        for first, _, data, offsets in text_runs(texts):
            starts, ends, at = word_spans(data, offsets, ALPHANUMERIC)
            words = byte_hash(data, starts, ends, fold_case=True)
            for row in range(len(offsets) - 1):
                own = words[at[row]:at[row + 1]]
                if not len(own):
                    continue
                length = min(SPAN, len(own))
                found = sequence_hash(own, length)
                windows.append(found)
                owners.append(np.full(len(found), first + row))
                lengths.append(np.full(len(found), length))
                if length == SPAN:
                    marks.append(sequence_hash(own, GRAM)[fingerprints(own)])
        none = np.empty(0, np.uint64)
        self.item_ids = np.array(item_ids, object)
        self.marks = np.unique(np.concatenate([none, *marks]))
        lengths, windows, owners = (np.concatenate([np.empty(0, t), *x]) for t, x in ((np.int64, lengths), (np.uint64, windows), (np.int64, owners)))
        self.windows = {}
        for length in np.unique(lengths):
            own = lengths == length
            order = np.argsort(windows[own], kind="stable")
            self.windows[int(length)] = windows[own][order], owners[own][order]

    def _candidates(self, words: np.ndarray, length: int) -> np.ndarray:
        """Where windows of ``length`` words may start: around shared fingerprints, or anywhere for short items."""
        if length < SPAN:
            return np.arange(max(0, len(words) - length + 1))
        at = fingerprints(words)
        at = at[_in_sorted(sequence_hash(words, GRAM)[at], self.marks)]
        near = (at[:, None] - np.arange(WINDOW)).ravel()
        return np.unique(near[(near >= 0) & (near + length <= len(words))])

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """Starts of windows that the items have, their length, and the bounds of their owners in the sorted arrays."""
        for length, (windows, _) in self.windows.items():
            at = self._candidates(words, length)
            if len(at):
                own = window_hash(running_hash(words), at, at + length)
                low, high = np.searchsorted(windows, own), np.searchsorted(windows, own, "right")
                hit = high > low
                yield at[hit], length, low[hit], high[hit]


def _in_sorted(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _mark(benchmark: Benchmark, rows_of: pa.Array, ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    for first, end, data, offsets in text_runs(texts):
        starts, ends, at = word_spans(data, offsets, ALPHANUMERIC)
        words = byte_hash(data, starts, ends, fold_case=True)
        spans: list[list[tuple[int, int]]] = [[] for _ in range(end - first)]
        items: list[set[int]] = [set() for _ in range(end - first)]
        for found, length, low, high in benchmark.occurrences(words):
            rows = np.searchsorted(at, found, "right") - 1
            whole = found + length <= at[rows + 1]  # not across two documents
            owners = benchmark.windows[length][1]
            for start, row, a, b in zip(found[whole].tolist(), rows[whole].tolist(), low[whole].tolist(), high[whole].tolist()):
                spans[row].append((start - int(at[row]), start - int(at[row]) + length))
                items[row].update(owners[a:b].tolist())
        yield pa.RecordBatch.from_arrays([
            rows_of[first:end], ids[first:end], pa.array(np.diff(at)),
            pa.array([[a for a, _ in x] for x in spans], pa.list_(pa.int32())),
            pa.array([[b for _, b in x] for x in spans], pa.list_(pa.int32())),
            pa.array([[benchmark.item_ids[i] for i in x] for x in items], pa.list_(pa.string())),
        ], ["row", "id", "n_words", "starts", "ends", "items"])


def _items(benchmark: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    """The distinct benchmark items, and the number of blocks of bounded size that they make."""
    items = store(benchmark.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
                  .dropna().distinct(), "benchmark")
    return items, (items.agg(F.sum(F.length("text"))).first()[0] or 0) // (4 * BLOCK_WORDS) + 1


def _blocks(items: DataFrame, blocks: int) -> Iterator[pa.Table]:
    for block in range(blocks):
        yield items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()


def _covered(starts, ends):
    """Number of words under the union of the spans, as a column expression over sorted spans."""
    spans = F.array_sort(F.arrays_zip(starts.alias("s"), ends.alias("e")))
    end = F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda acc, x: F.struct(
        (acc["n"] + F.greatest(F.lit(0), x["e"] - F.greatest(x["s"], acc["to"]))).alias("n"), F.greatest(acc["to"], x["e"]).alias("to")))
    return end["n"].cast("long")


def shared_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """For every document its benchmark passages: id, n_words, n_hit, items, starts, ends.

    Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z. A document word
    is hit if it lies in an occurrence of SPAN consecutive words of an item, or of a whole item that
    is shorter. ``items`` are the ids of the items that occur, as sorted strings; ``starts`` and
    ``ends`` are the word positions of each occurrence.

    Texts that are null, empty or without words have no words and no hits. Items without an id or
    words are left out, and repeated items count once. Repeated documents each get a row. Other
    columns are not read.
    """
    texts = texts_of(docs, id_column, text_column).withColumn("row", F.monotonically_increasing_id())
    parts = []
    items, blocks = _items(benchmark, item_id_column, item_text_column)
    if blocks > 1:
        texts = store(texts, "numbered")  # every block must see the same row numbers
    for block in _blocks(items, blocks):
        shared = docs.sparkSession.sparkContext.broadcast((block["id"].to_pylist(), block["text"].combine_chunks()))

        def mark(batches, shared=shared):
            known = Benchmark(*shared.value)
            for batch in batches:
                yield from _mark(known, batch.column("row"), batch.column("id"), batch.column("text"))

        parts.append(texts.mapInArrow(mark, _SCHEMA))
    found = parts[0]
    if len(parts) > 1:
        # Words are counted in every block; the hits of all blocks of a row are put together.
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("row").agg(F.first("id").alias("id"), F.max("n_words").alias("n_words"), *(
            F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "items")))
    return found.select("id", "n_words", _covered(F.col("starts"), F.col("ends")).alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"), "starts", "ends")


def is_contaminated():
    """At least one word in twenty is hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without the contaminated documents."""
    clean = shared_passages(docs, benchmark).filter(~is_contaminated()).select("id")
    return keep_rows(docs, store(clean, "clean"))
