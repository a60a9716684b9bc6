"""Near copies: documents whose sets of word sequences overlap by a given share, joined by prefix.

Each set is put into one global order, rare shingles first. Two sets that are similar enough share a
shingle within their first few (the prefix). Documents with the same prefix and set size form one group,
and groups are matched through shared prefix shingles. A match counts after the whole sets of two
members have been compared.

A family of thousands of near copies has millions of pairs. So the groups of each shared shingle are
first compared with one of them only, and what is linked becomes one component. After that, pairs are
compared only between different components. No link between components is lost, and pairs within one
are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.components import components
from barlytics.llm.tables import keep_rows, small_side, store, texts_of
from barlytics.llm.textbytes import NOT_SPACE, byte_hash, mix, sequence_hash, text_runs, word_spans

SHINGLE_WORDS = 4
#: Documents link when 100 * intersection >= PERCENT * union.
PERCENT = 85
#: The most frequent shingles, which go last in the global order. Any number gives the same result.
COMMON_SHINGLES = 500_000
#: Shingles that a task counts at once, 16 bytes each.
COUNTED_SHINGLES = 2_000_000

_SALTS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344], np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text. A text of fewer words has its whole sequence as one."""
    starts, ends, at = word_spans(data, offsets, NOT_SPACE)
    hashes = byte_hash(data, starts, ends, fold_case=True)
    shingles = sequence_hash(hashes, words)
    for low, high in zip(at[:-1].tolist(), at[1:].tolist()):
        if high - low >= words:
            yield np.unique(shingles[low:high - words + 1])
        else:
            yield sequence_hash(hashes[low:high], high - low) if high > low else hashes[:0]


def _set_key(values: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set of shingles."""
    return tuple(int(mix(values ^ salt).sum(dtype=np.uint64).view(np.int64)) for salt in _SALTS)


def _repeated(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    shingles, times = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
    return shingles[times > 1].view(np.int64), times[times > 1]


def _describe(words: int):
    """Rows of (id, n, key) for texts; between them rows of (shingles, times) that several texts of a task have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n", "key_a", "key_b", "shingles", "times"]
        types = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2
        counted: dict[tuple[int, int], np.ndarray] = {}

        def common() -> pa.RecordBatch:
            shingles, times = _repeated(list(counted.values()))
            counted.clear()
            return pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64())] * 4 + [pa.array([x], types[4]) for x in (shingles, times)], names)

        held = 0
        for batch in batches:
            for first, end, data, offsets in text_runs(batch.column("text")):
                sizes, keys = [], []
                for own in shingle_sets(data, offsets, words):
                    sizes.append(len(own))
                    keys.append(_set_key(own))
                    if keys[-1] not in counted:
                        counted[keys[-1]] = own
                        held += len(own)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id")[first:end], pa.array(sizes, pa.int64()), *(pa.array([k[i] for k in keys], pa.int64()) for i in (0, 1)),
                    *(pa.nulls(end - first, t) for t in types[4:])], names)
                if held >= COUNTED_SHINGLES:
                    held = 0
                    yield common()
        yield common()

    return run


def prefix_length(n: int, percent: int) -> int:
    return n - (percent * n + 99) // 100 + 1


def _prefixes(words: int, percent: int, shared):
    """Rows of (id, n, key of the prefix, prefix, reach) under the global order.

    ``reach`` is where in the order the prefix ends: frequency class first, then the hash without its last bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, rank = shared.value
        for batch in batches:
            for first, end, data, offsets in text_runs(batch.column("text")):
                sizes, prefixes, reach = [], [], []
                for own in shingle_sets(data, offsets, words):
                    sizes.append(len(own))
                    last = prefix_length(len(own), percent) - 1 if len(own) else 0
                    ranks = np.zeros(len(own), np.uint64)
                    if len(common):
                        at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                        ranks = np.where(common[at] == own, rank[at], 0).astype(np.uint64)
                        order = np.argsort(ranks, kind="stable")
                        own, ranks = own[order], ranks[order]
                    prefixes.append(own[:last + 1])
                    reach.append(int(ranks[last] << np.uint64(57) | own[last] >> np.uint64(7)) if len(own) else 0)
                keys = [_set_key(p) for p in prefixes]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id")[first:end], pa.array(sizes, pa.int64()), *(pa.array([k[i] for k in keys], pa.int64()) for i in (0, 1)),
                    pa.array([p.view(np.int64) for p in prefixes], pa.list_(pa.int64())), pa.array(reach, pa.int64())],
                    ["id", "n", "key_a", "key_b", "prefix", "reach"])

    return run


def _whole_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_runs(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("id")[first:end], pa.array(
                    [own.view(np.int64) for own in shingle_sets(data, offsets, words)], pa.list_(pa.int64()))], ["id", "shingles"])

    return run


def _may_link(a: str, b: str, shared: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` can be similar if their prefixes have ``shared`` shingles in common.

    Of the set whose prefix ends first, everything after the prefix may be common as well, but no more.
    """
    na, nb = F.col(a), F.col(b)
    after = F.floor((F.lit(percent) * F.greatest(na, nb) + 99) / 100) - 1
    return (100 * F.least(na, nb) >= percent * F.greatest(na, nb)) & ((100 + percent) * (shared + after) >= percent * (na + nb))


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the stored pairs (a, b) whose whole sets are similar enough."""
    wanted = store(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    sets = store(keep_rows(texts, wanted, "id").mapInArrow(_whole_sets(words), "id long, shingles array<long>"), "sets")
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter((100 + percent) * shared >= percent * (F.size("of_a") + F.size("of_b"))).select("a", "b")


def _common_enough(a: str, b: str, percent: int) -> Column:
    """Whether ``a`` and ``b`` can share enough if the shingle at hand is the first that they have in common.

    Then neither shares more than ``rest``, its shingles from that one on. Besides, everything in the prefix
    that ends first would be in the other prefix too if both sets had it. So of that set no more than ``most``
    can be common. Where ranges overlap, the larger of both holds.
    """
    most = F.when(F.col(f"{a}.reach_to") < F.col(f"{b}.reach_from"), F.col(f"{a}.most")).when(
        F.col(f"{b}.reach_to") < F.col(f"{a}.reach_from"), F.col(f"{b}.most")).otherwise(F.greatest(f"{a}.most", f"{b}.most"))
    return (100 + percent) * F.least(most, f"{a}.rest", f"{b}.rest") >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _meetings(listed: DataFrame, percent: int) -> DataFrame:
    """Groups ``ga`` and ``gb`` of different components, at each shingle that can be the first they share.

    In a family of texts that each have changes of their own, those are few. Components are paired before
    their groups, so that groups of one component never meet.
    """
    present = listed.groupBy("key", "component").agg(F.struct(
        F.min("of.n").alias("n"), F.max("of.rest").alias("rest"), F.max("of.most").alias("most"),
        F.min("of.reach_from").alias("reach_from"), F.max("of.reach_to").alias("reach_to")).alias("of"))
    present = store(present, "components_of_lists")
    near = present.toDF("key", "ca", "a").join(present.toDF("key", "cb", "b"), "key").filter(F.col("ca") < F.col("cb")).filter(
        _common_enough("a", "b", percent)).select("key", "ca", "cb")
    first, second = (listed.select("key", F.col("component").alias(f"c{x}"), F.col("group").alias(f"g{x}"), F.col("of").alias(x)) for x in "ab")
    return near.join(first, ["key", "ca"]).join(second, ["key", "cb"]).filter(_common_enough("a", "b", percent)).select("ca", "cb", "ga", "gb")


def _across(lists: DataFrame, placed: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents of different components whose groups share enough of their prefixes.

    ``lists`` has the groups (key, group, n, rest, reach) of each shared shingle, ``placed`` every document's
    group and component, ``prefixes`` the prefix of every document.
    """
    parts = placed.select("group", "component").distinct()
    alone = F.col("n") - F.floor((percent * F.col("n") + 99) / 100) + 1
    groups = lists.groupBy("group", "n", "reach").agg(F.count("*").alias("listed")).select(
        "group", F.struct("n", (F.col("n") - alone + F.col("listed")).alias("most"), F.col("reach").alias("reach_from"), F.col("reach").alias("reach_to")).alias("of"))
    listed = lists.select("key", "group", "rest").join(groups, "group").join(parts, "group").select(
        "key", "group", "component", F.col("of").withField("rest", F.col("rest")).alias("of"))
    mixed = listed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    listed = store(listed.join(mixed.select("key"), "key"), "mixed_lists")
    met = _meetings(listed, percent).distinct()
    of_a, of_b = (prefixes.select(F.col("id").alias(f"g{x}"), F.col("n").alias(f"n{x}"), F.col("prefix").alias(x)) for x in "ab")
    pairs = met.join(of_a, "ga").join(of_b, "gb").filter(
        _may_link("na", "nb", F.size(F.array_intersect("a", "b")), percent)).select("ca", "cb", "ga", "gb")
    within = parts.toDF("ga", "ca").join(parts.toDF("gb", "cb"), F.col("ga") == F.col("gb")).filter("ca < cb").select("ca", "cb", "ga", "gb")
    one, other = (placed.select(F.col("id").alias(x), F.col("group").alias(f"g{x}"), F.col("component").alias(f"c{x}")) for x in "ab")
    return pairs.union(within).join(one, ["ga", "ca"]).join(other, ["gb", "cb"]).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """For every row id, n_shingles and component: the smallest id reachable through links.

    Words are runs of anything but white space; A-Z count as a-z. Rows link when their sets of
    ``words``-word shingles share at least ``percent`` of their union.

    Null, empty and blank texts have no shingles and link with nothing. Rows that share an id are one
    document. Rows without an id take the component of an equal set that has one, else null. An empty
    table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = texts_of(docs, id_column, text_column)
    described = store(texts.mapInArrow(_describe(words), "id long, n long, key_a long, key_b long, shingles array<long>, times array<long>"), "shingle_counts")
    rows = described.filter("n IS NOT NULL").select("id", "n", "key_a", "key_b")
    keys = ["n", "key_a", "key_b"]
    distinct = store(rows.filter("n > 0").groupBy(*keys).agg(F.min("id").alias("set_id")), "distinct_sets")
    sets = small_side(distinct.filter("set_id IS NOT NULL").select("set_id"))

    common = described.select(F.explode(F.arrays_zip("shingles", "times")).alias("x")).groupBy("x.shingles").agg(
        F.sum("x.times").alias("times")).orderBy(F.desc("times"), "shingles").limit(COMMON_SHINGLES).toArrow()
    order = np.argsort(common["shingles"].to_numpy().view(np.uint64))
    rank = np.ceil(np.log2(common["times"].to_numpy().astype(float))).astype(np.uint8)
    shared = spark.sparkContext.broadcast((common["shingles"].to_numpy().view(np.uint64)[order], rank[order]))

    prefixes = store(texts.mapInArrow(_prefixes(words, percent, shared), "id long, n long, key_a long, key_b long, prefix array<long>, reach long")
                     .filter("n > 0").join(sets, F.col("id") == F.col("set_id"), "left_semi"), "prefixes")
    groups = prefixes.groupBy(*keys).agg(F.min("id").alias("group"))
    members = store(prefixes.select("id", *keys).join(groups, keys).select("id", "group"), "groups")
    postings = prefixes.join(small_side(members.filter("id = group").select("id")), "id", "left_semi").select(
        F.posexplode("prefix").alias("at", "key"), F.col("id").alias("group"), F.col("n").cast("int").alias("n"), "reach").select(
        "key", "group", "n", (F.col("n") - F.col("at")).alias("rest"), "reach")
    # One shuffle gives each shingle's groups the first of them, and drops shingles of a single group.
    by_key = Window.partitionBy("key").orderBy("group")
    lists = store(postings.select("*", F.first(F.struct("group", "n")).over(by_key).alias("pivot"), F.lead("group").over(by_key).alias("next"))
                  .filter("pivot.group != group OR next IS NOT NULL").select("key", "group", "n", "rest", "reach", "pivot"), "lists")

    # First each group with the one it shares most with, and each member with the first of its group.
    nearest = lists.filter("pivot.group != group").select("group", "n", F.col("pivot.group").alias("a"), F.col("pivot.n").alias("na")).groupBy(
        "group", "n", "a", "na").agg(F.count("*").alias("shared")).filter(_may_link("n", "na", 2 * F.col("shared"), percent)).groupBy(
        "group").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a"))
    tried = store(nearest.select("a", F.col("group").alias("b")).union(members.filter("id != group").select("group", "id")), "first_pairs")
    links = store(_linked(tried, texts, words, percent), "first_links")
    reached = components(links)

    # Then what is left between components.
    placed = store(members.join(reached, "id", "left").withColumn("component", F.coalesce("component", "id")), "placed")
    left = store(_across(lists, placed, prefixes, percent).join(tried, ["a", "b"], "left_anti"), "other_pairs")
    if not left.isEmpty():
        reached = components(links.union(_linked(left, texts, words, percent)))

    found = distinct.join(reached, F.col("set_id") == F.col("id"), "left").select(*keys, F.coalesce("component", "set_id").alias("component"))
    return rows.join(store(found, "components"), keys, "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of every component."""
    found = similar_texts(docs, words=words, percent=percent)
    return keep_rows(docs, store(found.filter(F.col("id").eqNullSafe(F.col("component"))).select("id"), "kept"))
