"""Ranked lexical search: the best-scoring documents for each of many queries.

The index holds every document's distinct words with their counts, and a small sketch of them: every word
marks a few slots with its count, and a slot keeps the largest count that it gets. The least of a word's
slots is never below its count, so sketches give an upper bound on a document's score for any query.

A search takes documents in descending order of their bounds and scores them exactly, until no bound is
left that reaches the scores found. It reads the index, never the texts. A task holds one block of
documents and one of queries; the best of all blocks are ranked at the end.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.tables import store, texts_of

#: Longest runs of ASCII digits and letters and of all characters beyond ASCII, as UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Slots a word marks, as odd factors of its checksum, and slots per distinct word.
PROBES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
SLOTS_PER_WORD = 8
#: A slot has two bits. They stand for: no word, one occurrence, up to three, more.
LEVELS = np.array([0, 1, 3, np.inf], np.float32)
#: What one task holds: about this many bytes of index, and at most so many queries.
BLOCK_BYTES, BLOCK_QUERIES = 48 << 20, 1000

INDEX = "n_terms long, words string, counts array<int>, sketch binary"


def slots(words: np.ndarray, n_slots: int) -> np.ndarray:
    """The slots (probes, words) of word checksums in a sketch with ``n_slots`` slots, a power of two."""
    return (words * PROBES[:, None] >> np.uint64(32)).astype(np.int64) & (n_slots - 1)


def sketch_of(counts: Counter) -> bytes:
    n_slots = 1 << (SLOTS_PER_WORD * max(len(counts), 1) - 1).bit_length()
    words = np.fromiter(map(crc32, counts), np.uint64, len(counts))
    levels = np.searchsorted(LEVELS, np.fromiter(counts.values(), np.int64, len(counts))).astype(np.uint8)
    marked = np.zeros(n_slots, np.uint8)
    for marks in slots(words, n_slots):
        np.maximum.at(marked, marks, levels)
    return (marked[0::4] | marked[1::4] << 2 | marked[2::4] << 4 | marked[3::4] << 6).tobytes()


def index_texts(texts: DataFrame) -> DataFrame:
    """``texts`` (id, text) as index rows: id, n_terms, the distinct words, their counts and the sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = [Counter(TERM.findall(text.as_buffer().to_pybytes().lower())) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([c.total() for c in found], pa.int64()), pa.array([b" ".join(c).decode() for c in found]),
                     pa.array([list(c.values()) for c in found], pa.list_(pa.int32())), pa.array([sketch_of(c) for c in found])],
                    names=["id", "n_terms", "words", "counts", "sketch"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, {INDEX}")


def upper_bounds(sketches: list[bytes], damping: np.ndarray, queries: list[dict[bytes, int]]) -> np.ndarray:
    """Upper bounds (queries, documents) on the scores; ``damping`` is the length term of every document."""
    place: dict[bytes, int] = {}
    parts = [(np.array([place.setdefault(w, len(place)) for w in q], np.int64), np.array(list(q.values()), np.float32)) for q in queries]
    words = np.fromiter(map(crc32, place), np.uint64, len(place))
    bounds = np.zeros((len(queries), len(sketches)), np.float32)
    sizes = np.array([len(s) for s in sketches])
    for size in np.unique(sizes):
        marks = slots(words, 4 * size)
        rows = np.flatnonzero(sizes == size)
        for some in np.array_split(rows, -(-len(rows) // 1024)):
            packed = np.frombuffer(b"".join(sketches[d] for d in some), np.uint8).reshape(len(some), size).T.copy()
            levels = np.minimum.reduce([packed[m >> 2] >> (m & 3)[:, None].astype(np.uint8) * 2 & 3 for m in marks])
            # The impact 10^9 t / (1000 t + 12 m) of t occurrences, written so that t may be infinite.
            with np.errstate(divide="ignore"):
                impacts = 1e6 / (1 + np.float32(0.012) * damping[some].astype(np.float32) / LEVELS[levels])
            for q, (which, weights) in enumerate(parts):
                bounds[q, some] = weights @ impacts[which]
    return bounds * np.float32(1.0001)


def best_of_block(docs: pa.Table, queries: pa.Table, k: int, n_docs: int, all_terms: int) -> pa.Table:
    """For every query the ``k`` best documents of one block: query, id, score."""
    ids, n_terms = docs.column("id").to_pylist(), docs.column("n_terms").to_numpy()
    damping = 75 + 25 * n_terms * n_docs // max(all_terms, 1)
    wanted = [{t["word"].encode(): t["weight"] for t in terms} for terms in queries.column("terms").to_pylist()]
    bounds = upper_bounds(docs.column("sketch").to_pylist(), damping, wanted)
    opened: dict[int, dict[bytes, int]] = {}

    def score(d: int, query: dict[bytes, int]) -> int:
        if d not in opened:
            opened[d] = dict(zip(docs.column("words")[d].as_py().encode().split(b" "), docs.column("counts")[d].as_py()))
        counts, m = opened[d], 12 * int(damping[d])
        return sum(w * (10**9 * t // (1000 * t + m)) for word, w in query.items() if (t := counts.get(word)))

    out = []
    for q, (key, query) in enumerate(zip(queries.column("query").to_pylist(), wanted)):
        scored, top = [], []
        for d in np.argsort(-bounds[q]).tolist():
            if bounds[q, d] <= 0 or len(top) == k and bounds[q, d] < top[0]:
                break
            s = score(d, query)
            if s > 0:
                scored.append((-s, ids[d] is not None, ids[d]))
                (heapq.heappush if len(top) < k else heapq.heappushpop)(top, s)
        out += [(key, i, -s) for s, _, i in heapq.nsmallest(k, scored)]
    key, found, scores = zip(*out) if out else ((), (), ())
    return pa.table({"query": pa.array(key, pa.int64()), "id": pa.array(found, docs.schema.field("id").type), "score": pa.array(scores, pa.int64())})


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The stored index of all documents. It serves any number of searches; a null text has no words."""
    return store(index_texts(texts_of(docs, id_column, text_column)), "search_index")


def search(index: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """One row per query and hit: query_id, rank from 1, id, score; at most ``k`` hits, scores above 0.

    Equal scores go by ascending id, a missing id first. Documents that share an id are separate hits, and
    queries that share an id are separate queries. A query or document without words has no hits.
    """
    spark = index.sparkSession
    n_docs, all_terms, n_rows, n_bytes = index.agg(
        F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0)), F.count("*"),
        F.coalesce(F.sum(F.length("words") + F.length("sketch") + 4 * F.size("counts")), F.lit(0))).first()
    asked = store(index_texts(texts_of(queries, id_column, text_column)).withColumn("query", F.monotonically_increasing_id()), "queries")
    words = asked.select("query", F.explode(F.arrays_zip(F.split("words", " ").alias("word"), F.col("counts").alias("times")))).select("query", "col.*")
    vocabulary = words.select("word").distinct()
    in_docs = (index.select(F.explode(F.split("words", " ")).alias("word")).join(vocabulary, "word", "left_semi")
               .groupBy("word").agg(F.count("*").alias("in_docs")))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.coalesce("in_docs", F.lit(0)) + 1))).cast("long")
    weighted = store(words.join(in_docs, "word", "left").groupBy("query")
                     .agg(F.collect_list(F.struct("word", (weight * F.col("times")).alias("weight"))).alias("terms")), "query_terms")

    parallel = min(2 * spark.sparkContext.defaultParallelism, n_rows // 1000)
    blocks, query_blocks = max(1, parallel, n_bytes // BLOCK_BYTES), max(1, -(-asked.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    deal = lambda df: df.repartition(blocks * query_blocks, "block", "query_block").groupBy("block", "query_block")
    documents = (index.where("n_terms > 0").withColumn("block", F.pmod(F.xxhash64("id", "words"), F.lit(blocks)))
                 .withColumn("query_block", every(query_blocks)))
    questions = (weighted.withColumn("query_block", F.pmod(F.xxhash64("query"), F.lit(query_blocks)))
                 .withColumn("block", every(blocks)))
    found = deal(documents).cogroup(deal(questions)).applyInArrow(
        lambda d, q: best_of_block(d, q, k, n_docs, all_terms), f"query long, id {index.schema['id'].dataType.simpleString()}, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    hits = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return hits.join(asked.select("query", F.col("id").alias("query_id")), "query").select("query_id", "rank", "id", "score")
