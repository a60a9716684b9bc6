"""Licence notices in documents: full licence texts, standard headers and one-sentence notices.

Texts and notices are reduced to lower-case words. The likeness of a notice and a stretch of text is the
Dice coefficient of their sets of word pairs, 2 * common / (size + size). A notice is compared with
stretches of about its own length, wherever sentences and lines end, and only where enough of its word
pairs stand close together for the needed likeness.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlytics.llm.tables import texts_of
from barlytics.llm.textbytes import ALPHANUMERIC, byte_hash, sequence_hash, text_runs, word_spans

#: Usual wordings of short notices by SPDX identifier. Full texts and headers are in ``license_texts``.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "Distributed under the MIT License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "Licensed under the GNU General Public License, version 2."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1."],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}
LEAST_LIKENESS = 0.8

_SCHEMA = "id long, notices array<struct<license:string,likeness:double,start:int,end:int>>"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, at = word_spans(data, offsets, ALPHANUMERIC)
    return starts, ends, at, byte_hash(data, starts, ends, fold_case=True)


def known_notices() -> dict[str, list[str]]:
    """The short notices together with the full texts and standard headers, by SPDX identifier."""
    found = {license_id: list(wordings) for license_id, wordings in NOTICES.items()}
    for file in sorted(resources.files("barlytics.llm").joinpath("license_texts").iterdir(), key=lambda x: x.name):
        found.setdefault(file.name.removesuffix(".txt").removesuffix(".header"), []).append(file.read_text(encoding="utf-8"))
    return found


def _likeness(pairs: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Likeness of a notice with the distinct pairs ``own`` to the first 1, 2, ... of ``pairs``."""
    new = np.zeros(len(pairs), bool)
    new[np.unique(pairs, return_index=True)[1]] = True
    return 2 * np.cumsum(new & np.isin(pairs, own)) / (len(own) + np.cumsum(new))


class NoticeIndex:
    """Word pairs of every notice, and for each pair the notices that have it."""

    def __init__(self, notices: dict[str, list[str]], least: float):
        self.least = least
        self.notices = []
        for license_id, wordings in notices.items():
            for wording in wordings:
                data = np.frombuffer(wording.encode(), np.uint8)
                pairs = sequence_hash(_words(data, np.array([0, len(data)]))[3], 2)
                self.notices.append((license_id, len(pairs), np.unique(pairs)))
        pairs = np.concatenate([own for *_, own in self.notices])
        order = np.argsort(pairs, kind="stable")
        self.owners = np.repeat(np.arange(len(self.notices)), [len(own) for *_, own in self.notices])[order]
        self.all_pairs, self.first_owner = np.unique(pairs[order], return_index=True)
        self.first_owner = np.append(self.first_owner, len(pairs))

    def find(self, pairs: np.ndarray) -> list[tuple[int, int, float, str]]:
        """Notices in the word pairs of one text, in order: first pair, end, likeness and licence.

        Where notices overlap, the one that explains most stays: common pairs less those that only one side has.
        """
        near = np.minimum(np.searchsorted(self.all_pairs, pairs), len(self.all_pairs) - 1)
        hits = np.flatnonzero(self.all_pairs[near] == pairs)
        if not len(hits):
            return []
        number = np.diff(self.first_owner)[near[hits]]
        at = np.repeat(self.first_owner[near[hits]] - np.cumsum(number) + number, number) + np.arange(number.sum())
        owners, places = self.owners[at], np.repeat(hits, number)
        order = np.argsort(owners, kind="stable")
        ends = np.cumsum(np.bincount(owners, minlength=len(self.notices)))
        found = []
        for (license_id, length, own), places in zip(self.notices, np.split(places[order], ends[:-1])):
            for start, end, likeness in self._stretches(pairs, places, length, own):
                size = len(own) + len(np.unique(pairs[start:end]))
                found.append((-(1.5 * likeness - 1) * size, -likeness, license_id, start, end))
        kept: list[tuple[int, int, float, str]] = []
        for _, likeness, license_id, start, end in sorted(found):
            if all(end <= low or high <= start for low, high, *_ in kept):
                kept.append((start, end, -likeness, license_id))
        return sorted(kept)

    def _stretches(self, pairs: np.ndarray, places: np.ndarray, length: int, own: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Stretches of at least ``length`` pairs that are like the notice, which has pairs at ``places``."""
        # A stretch has no fewer distinct pairs than it shares, so 2 * shared / (own + shared) must reach the least likeness.
        needed = max(1, int(np.ceil(self.least * len(own) / (2 - self.least) - 1e-9)))
        longest = int(np.ceil(length * (2 - self.least) / self.least))
        starts = places[:max(0, len(places) - needed + 1)]
        starts = starts[places[needed - 1:] - starts < longest]
        dense = np.searchsorted(places, starts + length) - np.searchsorted(places, starts)
        while len(starts):
            start = int(starts[np.argmax(dense)])
            # The best end for this start, then the best start for that end.
            ahead = _likeness(pairs[start:start + longest], own)
            skip = min(length, len(ahead)) - 1
            end = start + skip + int(np.argmax(ahead[skip:])) + 1
            back = _likeness(pairs[max(0, end - longest):end][::-1], own)
            skip = min(length, len(back)) - 1
            size = skip + int(np.argmax(back[skip:])) + 1
            if back[size - 1] >= self.least:
                yield end - size, end, float(back[size - 1])
                left = ((starts < end - size) | (starts >= end)) & (starts != start)
            else:
                left = np.abs(starts - start) > length // 10
            starts, dense = starts[left], dense[left]


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, least_likeness: float = LEAST_LIKENESS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row id and notices: licence, likeness and byte range of each stretch of text that is like a notice.

    Notices may run over several sentences and lines. Null and empty texts have none. Repeated rows each
    get a row. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices or known_notices(), least_likeness))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for first, end, data, offsets in text_runs(batch.column("text")):
                starts, ends, at, words = _words(data, offsets)
                found: list[list[dict]] = []
                pairs = sequence_hash(words, 2)
                for row, (low, high) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                    found.append([{"license": license_id, "likeness": likeness, "start": int(starts[low + a] - offsets[row]), "end": int(ends[low + b] - offsets[row])}
                                  for a, b, likeness, license_id in index.find(pairs[low:max(low, high - 1)])])
                yield pa.RecordBatch.from_arrays([batch.column("id")[first:end], pa.array(found, pa.list_(pa.struct(
                    [("license", pa.string()), ("likeness", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])))], ["id", "notices"])

    return texts_of(docs, id_column, text_column).mapInArrow(run, _SCHEMA)
