"""Exact duplicates, found against an index of everything seen before.

The index is a minimal perfect hash over the distinct SHA-256 digests of an older part of the
corpus. Digests are dealt into buckets of bounded size; each bucket is one row whose slots hold the
full digests and the id of the document that stays. A new digest is looked up in the slot that the
hash gives and counts as a repeat only if all 32 bytes agree. Digests that the index doesn't have
are grouped among themselves. Copies are counted before any shuffle, so a text with millions of
copies costs a row per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tables import keep_rows, store, texts_of
from barlytics.llm.textbytes import mix

#: Digests in a bucket of the index, about 10 MB in the task that builds or searches it.
BUCKET_DIGESTS = 100_000
#: Bits per digest that is left at each level of the hash.
LEVEL_BITS = 2

INDEX_SCHEMA = "bucket long, levels array<binary>, digests binary, keep_ids array<long>, copies array<long>"
FOUND_SCHEMA = "digest binary, keep_id long, copies long, repeat boolean"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of white space are replaced by one space, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ").cast("binary"), 256))


def _level_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def build_levels(keys: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """A minimal perfect hash of distinct 64-bit keys, and the slot of each key.

    At each level every key that is left picks a bit. Keys that are alone at their bit set it and
    take the next slots in order of their bits; the others go on to the next level.
    """
    levels, slots, first = [], np.empty(len(keys), np.int64), 0
    left = np.arange(len(keys))
    while len(left):
        size = 8 * -(-LEVEL_BITS * len(left) // 8)
        at = _level_positions(keys[left], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        slots[left[placed]] = first + np.cumsum(alone)[at[placed]] - 1
        first += int(alone.sum())
        levels.append(np.packbits(alone).tobytes())
        left = left[~placed]
    return levels, slots


def find_slots(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """The slot of each key; a key that isn't in the index gets any slot or -1."""
    slots, first = np.full(len(keys), -1, np.int64), 0
    left = np.arange(len(keys))
    for level, packed in enumerate(levels):
        alone = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        at = _level_positions(keys[left], level, len(alone))
        hit = alone[at]
        slots[left[hit]] = first + np.cumsum(alone)[at[hit]] - 1
        first += int(alone.sum())
        left = left[~hit]
    return slots


def _digest_rows(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _keys(digests: np.ndarray) -> np.ndarray:
    # Two digests with the same first 16 bytes folded this way could never be placed; the chance is 2^-64 a pair.
    halves = np.ascontiguousarray(digests[:, :16]).view(np.uint64)
    return mix(halves[:, 0]) ^ halves[:, 1]


def _build_bucket(groups: pa.Table) -> pa.Table:
    digests = _digest_rows(groups["digest"])
    levels, slots = build_levels(_keys(digests))
    order = np.argsort(slots)
    return pa.table({
        "bucket": [groups["bucket"][0].as_py()], "levels": [levels], "digests": [digests[order].tobytes()],
        "keep_ids": [groups["keep_id"].to_numpy()[order]], "copies": [groups["copies"].to_numpy()[order]],
    }, schema=pa.schema([("bucket", pa.int64()), ("levels", pa.list_(pa.binary())), ("digests", pa.binary()),
                         ("keep_ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64()))]))


def _search_bucket(groups: pa.Table, index: pa.Table) -> pa.Table:
    keep, repeat = groups["keep_id"].combine_chunks(), np.zeros(len(groups), bool)
    if len(groups) and len(index):
        digests = _digest_rows(groups["digest"])
        known = np.frombuffer(index["digests"][0].as_py(), np.uint8).reshape(-1, 32)
        slots = find_slots(index["levels"][0].as_py(), _keys(digests))
        repeat = (slots >= 0) & (known[slots] == digests).all(axis=1)
        earlier = index["keep_ids"][0].values.to_numpy()[slots]
        keep = pc.if_else(pa.array(repeat), pa.array(earlier), keep)
    return pa.table({"digest": groups["digest"].cast(pa.binary()), "keep_id": keep.cast(pa.int64()),
                     "copies": groups["copies"].cast(pa.int64()), "repeat": pa.array(repeat)})


def group_digests(digests: DataFrame) -> DataFrame:
    """One row per distinct digest of (id, digest): the smallest id and the number of rows."""
    return digests.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("copies"))


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """The index over distinct digests (digest, keep_id, copies): one row per bucket."""
    return (groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
            .groupBy("bucket").applyInArrow(_build_bucket, INDEX_SCHEMA))


def look_up(groups: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Each distinct new digest with ``repeat`` and the id that stays: the index's or its own group's."""
    groups = groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
    return groups.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(_search_bucket, FOUND_SCHEMA)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row its group of equal texts: id, digest, keep_id, copies, kept.

    Texts are equal when they are the same after each run of white space is made one space. The row
    with the smallest id of a group stays. The lower half of the id range is taken as the history
    that the index covers, the upper half as the new load.

    Null texts count as empty. Rows that repeat an id are counted each and stay or go together.
    Null ids belong to the new load and stay only in groups without any id. An empty table gives
    an empty result. Other columns are not read.
    """
    digests = store(texts_of(docs, id_column, text_column).select("id", text_digest(F.col("text")).alias("digest")), "digests")
    low, high, rows = digests.agg(F.min("id"), F.max("id"), F.count("*")).first()
    buckets = rows // BUCKET_DIGESTS + 1
    in_history = F.col("id") <= F.lit(((low or 0) + (high or 0)) // 2)
    history = store(group_digests(digests.filter(in_history)), "history")
    new = look_up(group_digests(digests.filter(~F.coalesce(in_history, F.lit(False)))), build_index(history, buckets), buckets)
    groups = history.unionByName(new.drop("repeat")).groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.sum("copies").alias("copies"))
    return digests.join(groups, "digest").select(
        "id", "digest", "keep_id", "copies", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that stay when every group of equal texts keeps one document."""
    kept = exact_copies(docs, id_column, text_column).filter("kept").select("id")
    return keep_rows(docs, store(kept, "kept"), id_column)
