"""Hard negatives: rows of another label that score nearly as high against an anchor as its own kind.

A score is the inner product of two vectors of whole numbers. Few pairs are scored. Every vector is
turned by the same random rotation and described by its signs, one bit a dimension, together with how
well the signs point along the vector. What the signs leave over is described the same way, a few times.
Counting bits that codes share with the binary digits of an anchor estimates a score, and the Cauchy-Schwarz
inequality bounds what codes and digits leave out. So each pair has an interval that surely holds its score, and
only pairs whose interval reaches the wanted range are scored.

All rows meet all anchors, in blocks: a task holds one block of rows and one of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.tables import store

#: Sign codes per vector. Each leaves about 0.6 of the length that the codes before it left.
CODES = 5
#: Binary digits that an anchor's components are rounded to.
DIGITS = 6
#: The most rows and anchors that one task holds, at about 400 bytes each for 64 dimensions.
BLOCK_ROWS, BLOCK_ANCHORS = 1 << 17, 1 << 16
#: A block that is smaller than this isn't worth a task of its own.
LEAST_ROWS = 4096

CODED = "id long, label long, vector array<int>, length double, left_over double, alignments array<double>, codes array<long>"


def rotated(vectors: np.ndarray) -> np.ndarray:
    """The rows (n, a power of two) under a fixed random rotation: three rounds of random signs and a Hadamard transform."""
    n, width = vectors.shape
    rng = np.random.default_rng(width)
    for _ in range(3):
        vectors = vectors * rng.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
        vectors /= np.sqrt(width)
    return vectors


def describe(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row the alignments (n, CODES), the codes (n, CODES * words) and the length that they leave over."""
    rest, width = rotated(vectors.astype(np.float64)), vectors.shape[1]
    alignments, codes = [], []
    for _ in range(CODES):
        positive = rest > 0
        along = np.abs(rest).sum(axis=1) / np.sqrt(width)
        rest = rest - np.where(positive, 1.0, -1.0) * (along / np.sqrt(width))[:, None]
        alignments.append(along)
        codes.append(np.packbits(positive, axis=1).view(np.int64))
    return np.stack(alignments, axis=1), np.concatenate(codes, axis=1), np.linalg.norm(rest, axis=1)


def lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, (n + 1) * width, width, dtype=np.int32), pa.array(values.ravel()))


def encode(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` (id, label, vector) with their sign codes; shorter vectors are filled up with zeros to ``width``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            vectors = np.zeros((len(batch), width), np.int32)
            vectors[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
            alignments, codes, left_over = describe(vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), lists(vectors), pa.array(np.linalg.norm(vectors.astype(np.float64), axis=1)),
                 pa.array(left_over), lists(alignments), lists(codes)],
                names=["id", "label", "vector", "length", "left_over", "alignments", "codes"])

    return rows.select("id", "label", "vector").mapInArrow(run, CODED)


@dataclass
class Block:
    """Coded rows as arrays; ``alignments`` is (CODES, n) and ``codes`` (CODES, words, n)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    left_over: np.ndarray
    alignments: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        flat = lambda name: table.column(name).to_numpy()
        wide = lambda name: table.column(name).combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        # Bits are counted in unsigned numbers; of a signed one NumPy counts those of its absolute value.
        codes = np.ascontiguousarray(wide("codes").T).view(np.uint64).reshape(CODES, -1, len(table))
        return cls(flat("id"), flat("label"), wide("vector"), flat("length"), flat("left_over"),
                   np.ascontiguousarray(wide("alignments").T), codes)

    def part(self, rows: slice) -> Block:
        return Block(self.ids[rows], self.labels[rows], self.vectors[rows], self.lengths[rows], self.left_over[rows],
                     self.alignments[:, rows], self.codes[:, :, rows])

    def scores(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        return self.vectors[rows].astype(np.int64) @ vector.astype(np.int64)


def intervals(rows: Block, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row the least and the greatest score that it can have against the vector ``anchor``."""
    words, n = rows.codes.shape[1:]
    turned, = rotated(np.pad(anchor.astype(np.float64), (0, 64 * words - len(anchor)))[None])
    # The anchor's components as whole steps, and every binary digit of the steps as a row of bits.
    step = max(np.abs(turned).max(), 1e-300) / (2 ** (DIGITS - 1) - 1)
    steps = np.rint(turned / step).astype(np.int64)
    digits = [np.packbits(steps >> d & 1 == 1).view(np.uint64) for d in reversed(range(DIGITS))]
    estimate, total = np.zeros(n), np.zeros(n, np.int32)
    shared, count = np.empty(n, np.uint64), np.empty(n, np.uint8)
    for code, along in zip(rows.codes, rows.alignments):
        # Sum of the steps where the code has a 1. The first digit of a negative number counts against it.
        total[:] = 0
        for place, digit in enumerate(digits):
            total += total
            for word in range(words):
                np.bitwise_count(np.bitwise_and(code[word], digit[word], out=shared), out=count)
                (np.add if place else np.subtract)(total, count, out=total)
        estimate += along * ((2 * total - steps.sum()) * (step / np.sqrt(len(turned))))
    # With u = u' + r and v = v' + s, the product u v differs from u' v' by u' s + r v.
    length, missed = np.linalg.norm(turned), np.linalg.norm(turned - step * steps)
    error = (rows.lengths + rows.left_over) * missed + rows.left_over * length
    error += 1e-9 * rows.lengths * length + 1e-6
    return estimate - error, estimate + error


def greatest(values: np.ndarray, k: int) -> float:
    """The k-th greatest value, or minus infinity if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def nearest_of_label(rows: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    """Per anchor the ``k`` best other rows of its label within one block of rows."""
    rows, anchors = Block.of(rows.sort_by("label")), Block.of(anchors)
    out = []
    for a, (anchor_id, label) in enumerate(zip(anchors.ids, anchors.labels)):
        same = rows.part(slice(*np.searchsorted(rows.labels, [label, label + 1])))
        low, high = intervals(same, anchors.vectors[a])
        other = same.ids != anchor_id
        picked = np.flatnonzero(other & (high >= greatest(low[other], k)))
        scores = same.scores(picked, anchors.vectors[a])
        top = best(scores, same.ids[picked], k)
        out.append((np.full(len(top), anchor_id), same.ids[picked[top]], scores[top]))
    return joined(out, ["anchor_id", "positive_id", "positive_score"])


def nearest_below_positives(rows: pa.Table, anchors: pa.Table, k: int, percent: int) -> pa.Table:
    """Per anchor and positive the ``k`` best rows of other labels within the positive's range, in one block of rows."""
    positives = anchors.column("positives").to_pylist()
    rows, anchors = Block.of(rows), Block.of(anchors)
    out = []
    for a, (anchor_id, label) in enumerate(zip(anchors.ids, anchors.labels)):
        low, high = intervals(rows, anchors.vectors[a])
        other = rows.labels != label
        wanted = np.zeros(len(other), bool)
        for top in {p["positive_score"] for p in positives[a]}:
            least = top * percent / 100
            inside = other & (low >= least) & (high <= top)
            wanted |= other & (low <= top) & (high >= max(least, greatest(low[inside], k)))
        picked = np.flatnonzero(wanted)
        scores = rows.scores(picked, anchors.vectors[a])
        for p in positives[a]:
            top = p["positive_score"]
            within = np.flatnonzero((100 * scores >= percent * top) & (scores <= top))
            within = within[best(scores[within], rows.ids[picked[within]], k)]
            n = len(within)
            out.append((np.full(n, anchor_id), np.full(n, p["positive_id"]), np.full(n, top), rows.ids[picked[within]], scores[within]))
    return joined(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def joined(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * len(names)
    return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(names, columns)})


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding") -> DataFrame:
    """One row per anchor, positive and hard negative: anchor_id, positive_id, rank, negative_id and both scores.

    Vector components count as whole numbers, ``floor(scale * x)``. An anchor's positives are the best other rows
    of its label; a positive's negatives are the best rows of other labels that score at least ``percent`` percent
    of it and no more than it. Equal scores go by ascending id.

    Rows without id or label, and vectors that are missing or hold a missing or non-finite component, take no part.
    Shorter vectors count as filled up with zeros. Of rows that share an id, the one with the greatest label, then
    the greatest vector stays. ``is_anchor`` is a condition on the table's columns; null means no.
    """
    spark = vectors.sparkSession
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    x = F.col(vector_column)
    usable = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & x.isNotNull() & F.forall(x, finite))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int"))
    row = F.struct(F.col(label_column).cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    single = store(usable.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.max(row).alias("row")).select("id", "row.*"), "vectors")
    n_rows, n_anchors, longest = single.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    width = max(64, 1 << max(0, (longest or 0) - 1).bit_length())
    coded = store(encode(single, width), "coded")
    anchors = store(coded.join(single.where("anchor").select("id"), "id", "left_semi"), "anchors")

    parallel = min(spark.sparkContext.defaultParallelism, n_rows // LEAST_ROWS)
    blocks, anchor_blocks = max(1, parallel, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_anchors // BLOCK_ANCHORS))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    deal = lambda df: df.repartition(blocks * anchor_blocks, "block", "anchor_block").groupBy("block", "anchor_block")
    rows = deal(coded.withColumn("block", block(blocks)).withColumn("anchor_block", every(anchor_blocks)))

    def against(anchors: DataFrame, kernel, schema: str) -> DataFrame:
        dealt = deal(anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("block", every(blocks)))
        return rows.cogroup(dealt).applyInArrow(kernel, schema)

    def first(found: DataFrame, k: int, keys: list[str], kind: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(f"{kind}_score").desc(), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = against(anchors, lambda r, a: nearest_of_label(r, a, positives), "anchor_id long, positive_id long, positive_score long")
    chosen = (first(near, positives, ["anchor_id"], "positive").groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    chosen = store(anchors.join(chosen, "id"), "positives")
    below = against(chosen, lambda r, a: nearest_below_positives(r, a, negatives, percent),
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(below, negatives, ["anchor_id", "positive_id"], "negative").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
