"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines over byte trigrams tell the families apart, each against the rest. Within
a family one machine for each pair of languages votes. The machines learn from a bounded number of
labelled documents per language; every document is then judged by its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.tables import keep_rows, store
from barlytics.llm.textbytes import text_runs

#: Families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
#: Labelled documents of each language that the machines learn from.
SAMPLE_PER_LANGUAGE = 400
#: Trigrams are hashed to so many features.
FEATURES = 4096
#: Besides the whole text, the machines learn from pieces of these sizes, so that short texts work too.
PIECE_BYTES = (12, 40, 160, 640)
UNDETERMINED = "und"

#: A-Z become a-z, everything else in ASCII a space; bytes of other characters stay.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 0x20
_FOLD[ord("a"):ord("z") + 1] = _FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def trigram_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The feature of the trigram at every byte; FEATURES where none starts or all three are spaces."""
    folded = _FOLD[data]
    # Capitals of the Latin-1 letters (C3 80 to C3 9E) become small.
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    folded[capital] += 0x20
    codes = np.full(len(data), FEATURES, np.int64)
    if len(data) > 2:
        a, b, c = (folded[k:len(folded) - 2 + k].astype(np.uint32) for k in range(3))
        values = (a << 16 | b << 8 | c) * np.uint32(2654435761) >> np.uint32(20)
        codes[:-2] = np.where((a == 0x20) & (b == 0x20) & (c == 0x20), FEATURES, values)
    for back in (1, 2):
        at = offsets[1:] - back
        codes[at[at >= offsets[:-1]]] = FEATURES
    return codes


def _examples(data: np.ndarray) -> Iterator[np.ndarray]:
    """Feature counts of a whole text and of pieces from its middle, each divided by the root of their number."""
    for size in (len(data), *PIECE_BYTES):
        if size <= len(data):
            start = (len(data) - size) // 2
            counts = np.bincount(trigram_features(data[start:start + size], np.array([0, size])), minlength=FEATURES + 1)[:FEATURES]
            if counts.any():
                yield (counts / np.sqrt(counts.sum())).astype(np.float32)


def fit_machine(rows: np.ndarray, positive: np.ndarray, negative: np.ndarray, steps: int = 120, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, both classes weighing the same.

    Rows of neither class weigh nothing, so the machines of all pairs share one array.
    """
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = (positive * (0.5 / positive.sum()) + negative * (0.5 / negative.sum())).astype(np.float32)
    rate = 1 / (2 * float((share * np.einsum("ij,ij->i", rows, rows)).sum()) + penalty)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (rows @ ahead))
        before, weights = weights, ahead + rate * (2 * rows.T @ (share * sign * short) - penalty * ahead)
        ahead = weights + step / (step + 3) * (weights - before)
    return weights


@dataclass
class LanguageModel:
    """Languages by family, and one column of weights per machine: the families', then the pairs'."""

    families: list[list[str]]
    weights: np.ndarray

    @classmethod
    def fit(cls, languages: np.ndarray, rows: np.ndarray) -> LanguageModel:
        family_of = {lang: name for name, members in FAMILIES.items() for lang in members}
        members: dict[str, list[str]] = {}
        for lang in sorted(set(languages)):
            members.setdefault(family_of.get(lang, lang), []).append(lang)
        families = list(members.values())
        machines = [fit_machine(rows, inside, ~inside) for inside in (np.isin(languages, own) for own in families)] if len(families) > 1 else [np.zeros(FEATURES)] * len(families)
        for own in families:
            for a, b in combinations(own, 2):
                machines.append(fit_machine(rows, languages == a, languages == b))
        weights = np.zeros((FEATURES + 1, max(1, len(machines))), np.float32)
        for k, machine in enumerate(machines):
            weights[:FEATURES, k] = machine
        return cls(families, weights)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of every text: the chance that family and pairs give, from 0 to 1."""
        codes = trigram_features(data, offsets)
        texts = len(offsets) - 1
        margins = np.zeros((texts, self.weights.shape[1]))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            sums = np.add.reduceat(self.weights[codes], offsets[:-1][full], axis=0, dtype=np.float64)
            number = np.add.reduceat((codes < FEATURES).astype(np.int64), offsets[:-1][full])
            margins[full] = sums / np.sqrt(np.maximum(number, 1))[:, None]
        chances = 1 / (1 + np.exp(-2 * np.clip(margins, -20, 20)))
        language, score = np.full(texts, None, object), np.zeros(texts)
        if not self.families:
            return language, score
        family = margins[:, :len(self.families)].argmax(axis=1)
        first = len(self.families)
        for k, own in enumerate(self.families):
            here = np.flatnonzero(family == k)
            votes, least = np.zeros((len(here), len(own))), np.ones((len(here), len(own)))
            for a, b in combinations(range(len(own)), 2):
                chance = chances[here, first]
                votes[:, a] += chance >= 0.5
                votes[:, b] += chance < 0.5
                least[:, a], least[:, b] = np.minimum(least[:, a], chance), np.minimum(least[:, b], 1 - chance)
                first += 1
            best = (votes + least / 2).argmax(axis=1)
            language[here] = np.array(own, object)[best]
            score[here] = least[np.arange(len(here)), best] * (chances[here, k] if len(self.families) > 1 else 1)
        return language, score


def train(docs: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
          sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the machines on up to ``sample`` labelled documents per language for which ``may_learn`` holds."""
    labelled = docs.filter(may_learn & F.col(lang_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(lang_column).alias("language"))
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= sample).select("id").distinct()
    texts = keep_rows(docs, store(chosen, "language_sample"), id_column).filter(may_learn & F.col(lang_column).isNotNull()).select(
        F.col(lang_column).alias("language"), F.coalesce(text_column, F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch.column("language").to_pylist(), batch.column("text").to_pylist()):
                own = [zstandard.compress(x.tobytes()) for x in _examples(np.frombuffer(text.encode(), np.uint8))]
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(own), pa.string()), pa.array(own, pa.binary())], ["language", "counts"])

    rows = texts.mapInArrow(count, "language string, counts binary").toArrow().sort_by([("language", "ascending"), ("counts", "ascending")])
    counts = np.empty((len(rows), FEATURES), np.float32)
    for k, packed in enumerate(rows["counts"]):
        counts[k] = np.frombuffer(zstandard.decompress(packed.as_py()), np.float32)
    return LanguageModel.fit(np.array(rows["language"].to_pylist(), object), counts)


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row id, language and score (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0. If the model has learned no language,
    the others get null and 0. Repeated rows each get a row. Only id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn(
        "letters", F.col("text").rlike(r"\p{L}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_runs(batch.column("text")):
                language, score = shared.value.predict(data, offsets)
                silent = ~batch.column("letters")[first:end].to_numpy(zero_copy_only=False)
                language[silent], score[silent] = UNDETERMINED, 0.0
                yield pa.RecordBatch.from_arrays([batch.column("id")[first:end], pa.array(language, pa.string()), pa.array(score)], ["id", "language", "score"])

    return texts.mapInArrow(run, "id long, language string, score double")


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that are text in a language: those without a letter go."""
    found = identify(docs, train(docs, F.lit(True)))
    return keep_rows(docs, store(found.filter(~F.col("language").eqNullSafe(UNDETERMINED)).select("id"), "languages"))
