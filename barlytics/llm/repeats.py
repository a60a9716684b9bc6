"""Bytes that lie in a long string which also starts somewhere else in the corpus.

Whether the SPAN bytes from some place on occur twice is asked of few places only. Each such window has
an anchor, its GRAM-byte string with the smallest hash, and equal windows have equal anchors. So four
questions go out, each as distinct 64-bit hashes with counts, and come back with their totals:

1. Which anchors occur twice? Windows of the others occur once.
2. Neighbouring windows with one anchor make a stretch. Which whole stretches occur twice? All their
   windows do.
3. Which anchors also have stretches that don't, as at the ends of a copied passage?
4. Only for those: which single windows occur twice?
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tables import store, stored_by, texts_of
from barlytics.llm.textbytes import byte_hash, running_byte_hash, text_runs, window_hash

SPAN = 400
GRAM = 100
RUN_BYTES = 2 << 20
#: Bytes of text for each task that adds up counts.
PART_BYTES = 16 << 20
#: Answers are sent to every executor only up to this size; beyond it they are joined by a shuffle.
BROADCAST_BYTES = 48 << 20


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, end, data, offsets in text_runs(batch.column("text"), RUN_BYTES):
            yield pa.RecordBatch.from_arrays([
                pa.array([run]), pa.array([batch.column("id")[first:end].to_pylist()], pa.list_(pa.int64())), pa.array([offsets], pa.list_(pa.int64())),
                pa.array([zstandard.compress(data.tobytes(), 1)], pa.binary())], ["run", "ids", "offsets", "data"])
            run += 1


class Windows:
    """All windows of a run of texts, in stretches with one anchor, and what is known of them."""

    def __init__(self, row: dict, span: int, gram: int):
        self.data = np.frombuffer(zstandard.decompress(row["data"]), np.uint8)
        self.offsets = np.array(row["offsets"], np.int64)
        self.span, self.sums = span, running_byte_hash(self.data)
        places = np.arange(max(0, len(self.data) - gram + 1))
        self.grams = window_hash(self.sums, places, places + gram)
        width, wanted, least = 1, span - gram + 1, self.grams
        while 2 * width <= wanted:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < wanted:
            least = np.minimum(least[:len(least) - (wanted - width)], least[wanted - width:])
        # Windows lie within one text; a stretch ends where the anchor or the text does.
        ends = np.zeros(len(least) + 1, bool)
        ends[0] = ends[-1] = True
        ends[1:-1] = least[1:] != least[:-1]
        last = np.maximum(self.offsets[1:] - span + 1, self.offsets[:-1])
        for cut in (self.offsets, last):
            ends[cut[cut <= len(least)]] = True
        cuts = np.flatnonzero(ends) if len(least) else np.zeros(1, np.int64)
        text = np.searchsorted(self.offsets, cuts[:-1], "right") - 1
        whole = cuts[:-1] + span <= self.offsets[text + 1]
        self.low, self.high = cuts[:-1][whole], cuts[1:][whole]
        self.anchors = least[self.low]

    def ask_anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Every anchor with the number of places where its string stands."""
        anchors = np.unique(self.anchors)
        if not len(anchors):
            return anchors, np.empty(0, np.int64)
        maybe = np.zeros(1 << 20, bool)
        maybe[anchors & np.uint64(0xFFFFF)] = True
        found = self.grams[maybe[self.grams & np.uint64(0xFFFFF)]]
        at = np.minimum(np.searchsorted(anchors, found), len(anchors) - 1)
        return anchors, np.bincount(at[anchors[at] == found], minlength=len(anchors))

    def hear_anchors(self, totals: np.ndarray) -> None:
        alive = totals[np.searchsorted(np.unique(self.anchors), self.anchors)] > 1
        self.low, self.high, self.anchors = self.low[alive], self.high[alive], self.anchors[alive]

    def _stretches(self) -> np.ndarray:
        return byte_hash(self.data, self.low, self.high - 1 + self.span, sums=self.sums)

    def ask_stretches(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self._stretches(), return_counts=True)

    def hear_stretches(self, totals: np.ndarray) -> None:
        own = self._stretches()
        self.sure = totals[np.searchsorted(np.unique(own), own)] > 1

    def ask_open(self) -> tuple[np.ndarray, np.ndarray]:
        anchors, at = np.unique(self.anchors, return_inverse=True)
        return anchors, np.bincount(at[~self.sure], minlength=len(anchors))

    def hear_open(self, totals: np.ndarray) -> None:
        self.open = totals[np.searchsorted(np.unique(self.anchors), self.anchors)] > 0

    def _singles(self) -> tuple[np.ndarray, np.ndarray]:
        low, size = self.low[self.open], (self.high - self.low)[self.open]
        total = np.cumsum(size)
        places = np.repeat(low - np.concatenate([[0], total[:-1]]).astype(np.int64)[:len(low)], size) + np.arange(size.sum())
        return places, window_hash(self.sums, places, places + self.span)

    def ask_singles(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self._singles()[1], return_counts=True)

    def hear_singles(self, totals: np.ndarray) -> None:
        places, own = self._singles()
        self.twice = places[totals[np.searchsorted(np.unique(own), own)] > 1]

    def repeated(self) -> np.ndarray:
        """A flag for every byte that a repeated window covers."""
        change = np.zeros(len(self.data) + 1, np.int64)
        np.add.at(change, self.low[self.sure], 1)
        np.add.at(change, self.high[self.sure] - 1 + self.span, -1)
        np.add.at(change, self.twice, 1)
        np.add.at(change, self.twice + self.span, -1)
        return np.cumsum(change[:-1]) > 0


QUESTIONS = ("anchors", "stretches", "open", "singles")


def _informed(row: dict, asked: int, span: int, gram: int) -> Windows:
    """The windows of a run with the answers to the first ``asked`` questions."""
    windows = Windows(row, span, gram)
    for question in QUESTIONS[:asked]:
        answers = sorted(row[question] or [], key=lambda x: x["part"])
        getattr(windows, f"hear_{question}")(np.concatenate([np.empty(0, np.int64), *(np.frombuffer(zstandard.decompress(x["answer"]), np.int64) for x in answers)]))
    return windows


def _ask(runs: DataFrame, asked: int, parts: int, span: int, gram: int) -> DataFrame:
    """Send the next question's hashes to the tasks that add them up, and store the totals by run."""
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts) if parts > 1 else np.empty(0, np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, times = getattr(_informed(row, asked, span, gram), f"ask_{QUESTIONS[asked]}")()
                cut = np.searchsorted(keys, edges)
                own = [(p, k.tobytes(), zstandard.compress(t.astype(np.int64).tobytes(), 1)) for p, (k, t) in enumerate(zip(np.split(keys, cut), np.split(times, cut))) if len(k)]
                yield pa.RecordBatch.from_arrays([pa.array([row["run"]] * len(own), pa.int64()), *(pa.array([x[i] for x in own], t) for i, t in enumerate(
                    (pa.int64(), pa.binary(), pa.binary())))], ["run", "part", "keys", "times"])

    def add(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
        times = np.concatenate([np.frombuffer(zstandard.decompress(x), np.int64) for x in table["times"].to_pylist()])
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, times).astype(np.int64)[at]
        answers = [zstandard.compress(x.tobytes(), 1) for x in np.split(totals, np.cumsum([len(k) for k in keys])[:-1])]
        return pa.table({"run": table["run"], "part": table["part"], "answer": pa.array(answers, pa.binary())})

    totals = runs.mapInArrow(send, "run long, part long, keys binary, times binary").groupBy("part").applyInArrow(add, "run long, part long, answer binary")
    totals = store(totals, QUESTIONS[asked])
    size = totals.agg(F.sum(F.length("answer"))).first()[0] or 0
    by_run = totals.groupBy("run").agg(F.collect_list(F.struct("part", "answer")).alias(QUESTIONS[asked]))
    return runs.join(F.broadcast(by_run) if size <= BROADCAST_BYTES else by_run, "run", "left")


def repeated_spans(docs: DataFrame, span: int = SPAN, gram: int = GRAM, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row id, n_bytes, starts and ends (byte spans that are repeated) and kept_sha256 of the rest.

    A byte is repeated if it lies in ``span`` bytes that also start anywhere else, in the same text or
    another; overlaps count. Strings never cross texts. Null, empty and shorter texts have no spans.
    Repeated rows are copies of each other. An empty table gives an empty result. Other columns are not read.
    """
    texts = texts_of(docs, id_column, text_column).mapInArrow(_keep, "run long, ids array<long>, offsets array<long>, data binary")
    with stored_by(texts, "texts", "run") as runs:
        return store(_cut_repeats(runs, span, gram), "spans")


def _cut_repeats(runs: DataFrame, span: int, gram: int) -> DataFrame:
    parts = int((runs.agg(F.sum(F.element_at("offsets", -1))).first()[0] or 0) // PART_BYTES + 1)
    for asked in range(len(QUESTIONS)):
        runs = _ask(runs, asked, parts, span, gram)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                windows = _informed(row, len(QUESTIONS), span, gram)
                repeated, found = windows.repeated(), []
                for low, high in zip(windows.offsets[:-1].tolist(), windows.offsets[1:].tolist()):
                    own = repeated[low:high]
                    edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0))
                    found.append((high - low, edges[::2], edges[1::2], hashlib.sha256(windows.data[low:high][~own].tobytes()).hexdigest()))
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), *(pa.array([x[i] for x in found], t) for i, t in enumerate(
                    (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.string())))], ["id", "n_bytes", "starts", "ends", "kept_sha256"])

    return runs.mapInArrow(cut, "id long, n_bytes long, starts array<long>, ends array<long>, kept_sha256 string")
