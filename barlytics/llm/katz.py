"""Log probabilities of texts under a word-pair model with Katz backoff, learned from the corpus itself.

A pair that training texts have gets its Good-Turing discounted share of what follows its first word.
The share that discounting leaves is spread over all other words in proportion to their own
probability, by a backoff weight that makes every distribution sum to one.

Texts are tokenised once and kept in runs. Each run sends its distinct words, and later its distinct
pairs, with their training counts to the task that answers for them, and gets back the totals.
So words and pairs cross the network once per run, however often they occur in it. Pairs are dealt by
their first word, and those of a frequent one over as many tasks as its count asks for; what its backoff
weight needs is added up from one row per task. Once words are counted, a word goes by its total and its
number among the words with that total: two small values, which compress far better than a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tables import store, stored_by
from barlytics.llm.textbytes import NOT_SPACE, byte_hash, mix, text_runs, word_spans

RUN_BYTES = 4 << 20
#: Entries of a task that adds up counts, about 100 bytes each.
PART_ENTRIES = 1_000_000
#: Replies are sent whole to every executor only up to this size.
BROADCAST_BYTES = 48 << 20
#: Counts up to this are discounted.
DISCOUNTED = 5
COVERED_STEPS = 2.0 ** 40
#: Logarithms of backoff weights are sent in steps of 1 / WEIGHT_STEPS.
WEIGHT_STEPS = 2.0 ** 36
START, END = mix(np.array([1, 2], np.uint64))

_REPLY = "run long, part long, answer array<binary>, figures array<double>"


def _pack(*arrays: np.ndarray) -> list[bytes]:
    """Compressed arrays, first bytes of all values first, so that the empty high bytes take no room."""
    return [zstandard.compress(np.ascontiguousarray(np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T).tobytes(), 1) for x in arrays]


def _unpack(packed: list[bytes], *types) -> list[np.ndarray]:
    planes = (np.frombuffer(zstandard.decompress(x), np.uint8).reshape(np.dtype(t).itemsize, -1) for x, t in zip(packed, types))
    return [np.ascontiguousarray(x.T).view(t).ravel() for x, t in zip(planes, types)]


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run: ids, training flags and token ends of its texts, its distinct words, and the tokens by number."""
    run = TaskContext.get().partitionId() << 32
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.list_(pa.binary())]

    def row(ids: pa.Array, train: pa.Array, parts: list[np.ndarray], ends: list[np.ndarray]) -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate([*parts, [START]]), return_inverse=True)
        values = [run], [ids.to_pylist()], [train.to_pylist()], [np.cumsum(np.concatenate(ends))], [_pack(words, tokens[:-1].astype(np.uint32))]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(values, types)], ["run", "ids", "train", "ends", "data"])

    for batch in batches:
        begin, size, parts, lengths = 0, 0, [], []
        for _, end, data, offsets in text_runs(batch.column("text")):
            starts, stops, at = word_spans(data, offsets, NOT_SPACE)
            parts.append(np.insert(byte_hash(data, starts, stops, fold_case=True), at[1:], END))
            lengths.append(np.diff(at) + 1)
            size += len(data)
            if size >= RUN_BYTES or end == batch.num_rows:
                yield row(batch.column("id")[begin:end], batch.column("train")[begin:end], parts, lengths)
                begin, size, parts, lengths, run = end, 0, [], [], run + 1


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, tokens, the word before each token, whether each token is for training, and the token ends."""
    words, tokens = _unpack(row["data"], np.uint64, np.uint32)
    ends = np.array(row["ends"], np.int64)
    before = np.concatenate([[0], tokens[:-1]]).astype(np.int64)
    before[np.concatenate([[0], ends[:-1]])] = np.searchsorted(words, START)
    return words, tokens.astype(np.int64), before, np.repeat(np.array(row["train"], bool), np.diff(ends, prepend=0)), ends


def _part_edges(words: np.ndarray, parts: int) -> np.ndarray:
    """Where the words of each part begin and end: parts are equal ranges of hashes."""
    return np.searchsorted(words, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)) if parts > 1 else np.empty(0, np.int64)


def _blobs(run: int, slices: list[tuple[int, list[bytes]]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([run] * len(slices), pa.int64()), pa.array([p for p, _ in slices], pa.int64()),
                                       pa.array([x for _, x in slices], pa.list_(pa.binary()))], ["run", "part", "data"])


def _replies(table: pa.Table, answers: list[list[bytes]], figures: list[float], shares: list[tuple[int, list[bytes]]] = []) -> pa.Table:
    """Answers to each run, and without a run the figures and the ``shares`` that other parts add up."""
    part, more = table["part"][0].as_py(), len(shares)
    return pa.table({"run": pa.array(table["run"].to_pylist() + [None] * (1 + more), pa.int64()),
                     "part": pa.array([part] * (len(answers) + 1) + [p for p, _ in shares], pa.int64()),
                     "answer": pa.array([*answers, None, *(x for _, x in shares)], pa.list_(pa.binary())),
                     "figures": pa.array([None] * len(answers) + [figures] + [None] * more, pa.list_(pa.float64()))})


def _word_counts(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens, before, train, ends = _read(row)
                times = np.bincount(tokens[train], minlength=len(words))
                times[np.searchsorted(words, START)] = sum(row["train"])
                columns = words, times.astype(np.uint32), np.bincount(before, minlength=len(words)).astype(np.uint32)
                edges = _part_edges(words, parts)
                yield _blobs(row["run"], [(p, _pack(*own)) for p, own in enumerate(zip(*(np.split(x, edges) for x in columns))) if len(own[0])])

    return run


def _numbered(totals: np.ndarray) -> np.ndarray:
    """For every entry its number, from 0, among the entries with the same total."""
    order = np.argsort(totals, kind="stable")
    _, first, times = np.unique(totals[order], return_index=True, return_counts=True)
    number = np.empty(len(totals), np.uint64)
    number[order] = np.arange(len(totals)) - np.repeat(first, times)
    return number


#: What runs hear of each word: its training count, its number among the words with that count, and how many parts share its pairs.
_WORD_TYPES = [np.uint64, np.uint64, np.uint32]


def _add_words(parts: int):
    def add(table: pa.Table) -> pa.Table:
        rows = [_unpack(x, np.uint64, np.uint32, np.uint32) for x in table["data"].to_pylist()]
        words, inverse = np.unique(np.concatenate([r[0] for r in rows]), return_inverse=True)
        totals, leads = (np.bincount(inverse, np.concatenate([r[k] for r in rows])).astype(np.uint64) for k in (1, 2))
        number = _numbered(totals) * np.uint64(parts) + np.uint64(table["part"][0].as_py())
        shared_by = np.minimum(leads * np.uint64(4) // np.uint64(PART_ENTRIES) + np.uint64(1), np.uint64(parts)).astype(np.uint32)
        real = totals[words != START]
        answers = [_pack(totals[own], number[own], shared_by[own]) for own in np.split(inverse, np.cumsum([len(r[0]) for r in rows])[:-1])]
        return _replies(table, answers, [float(real.sum()), float((real > 0).sum())])

    return add


def _heard(row: dict, name: str, types: list) -> list[np.ndarray]:
    """The answers to a run's question, put together from all parts."""
    return [np.concatenate(x) for x in zip(*(_unpack(x["answer"], *types) for x in sorted(row[name], key=lambda x: x["part"])))]


def _pairs(row: dict):
    """A run's distinct pairs in order: numbers of first and second words, the pair of each token, and the training counts."""
    words, tokens, before, train, ends = _read(row)
    pairs, of_token = np.unique(before * len(words) + tokens, return_inverse=True)
    return words, pairs // len(words), pairs % len(words), of_token, np.bincount(of_token[train], minlength=len(pairs)), tokens, before, ends


def _deal_pairs(words: np.ndarray, first: np.ndarray, second: np.ndarray, shared_by: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs in order of their parts, and where parts end. The second word decides among the parts of a frequent first one."""
    part = ((words[first] % np.uint64(parts) + mix(words[second]) % shared_by[first].astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    return np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))[:-1]


def _pair_counts(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, first, second, _, times, *_ = _pairs(row)
                totals, number, shared_by = _heard(row, "word_totals", _WORD_TYPES)
                slices = []
                for p, own in enumerate(np.split(*_deal_pairs(words, first, second, shared_by, parts))):
                    if len(own):
                        heads, size = np.unique(first[own], return_counts=True)
                        slices.append((p, _pack(words[heads], size.astype(np.uint32), totals[second[own]], number[second[own]], times[own].astype(np.uint32))))
                yield _blobs(row["run"], slices)

    return run


#: What the backoff weight of a first word needs: numbers of pairs by count, the sum of higher counts, covered probability.
_HEAD_TYPES = [*[np.uint32] * DISCOUNTED, np.uint64, np.uint64]


def _add_pairs(tokens: float, types: float, parts: int):
    """Totals of each pair; and for each first word this part's share of the figures that its backoff weight needs."""
    def add(table: pa.Table) -> pa.Table:
        rows = [_unpack(x, np.uint64, np.uint32, np.uint64, np.uint64, np.uint32) for x in table["data"].to_pylist()]
        heads, head = np.unique(np.concatenate([r[0] for r in rows]), return_inverse=True)
        pairs = [np.repeat(head, np.concatenate([r[1] for r in rows])), *(np.concatenate([r[k] for r in rows]) for k in (2, 3))]
        order = np.lexsort(pairs)
        new = np.append(True, np.any([x[order[1:]] != x[order[:-1]] for x in pairs], axis=0))
        inverse = np.empty(len(order), np.int64)
        inverse[order] = np.cumsum(new) - 1
        totals = np.bincount(inverse, np.concatenate([r[4] for r in rows])).astype(np.int64)
        own, seen = pairs[0][order[new]], totals > 0
        chance = (pairs[1][order[new]] + 0.5) / (tokens + 0.5 * (types + 1))
        size = len(heads)
        few = [np.bincount(own[totals == r], minlength=size).astype(np.uint32) for r in range(1, DISCOUNTED + 1)]
        many = np.bincount(own, np.where(totals > DISCOUNTED, totals, 0), minlength=size).astype(np.uint64)
        # In steps of 2^-40, which leaves out digits that no score needs and that would not compress.
        covered = np.round(np.bincount(own, np.where(seen, chance, 0), minlength=size) * COVERED_STEPS).astype(np.uint64)
        answers = [_pack(t.astype(np.uint64)) for t in np.split(totals[inverse], np.cumsum([len(r[2]) for r in rows])[:-1])]
        edges = _part_edges(heads, parts)
        shares = [(p, _pack(*x)) for p, x in enumerate(zip(*(np.split(x, edges) for x in (heads, *few, many, covered)))) if len(x[0])]
        return _replies(table, answers, [float((totals == r).sum()) for r in range(1, DISCOUNTED + 2)], shares)

    return add


def _ask_heads(parts: int):
    """The distinct first words of each run's pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, _, before, *_ = _read(row)
                heads = words[np.unique(before)]
                yield _blobs(row["run"], [(p, _pack(x)) for p, x in enumerate(np.split(heads, _part_edges(heads, parts))) if len(x)])

    return run


def discounts(counts: np.ndarray) -> np.ndarray:
    """Katz's discount factors of counts 1 to DISCOUNTED from the numbers of pairs that occur 1, 2, ... times.

    Where too few pairs give no factor between 0 and 1, it is 1 - 1 / (2 r).
    """
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        last = (DISCOUNTED + 1) * counts[DISCOUNTED] / counts[0]
        factor = ((r + 1) * counts[1:] / counts[:-1] / r - last) / (1 - last)
    return np.where((factor > 0) & (factor < 1), factor, 1 - 0.5 / r)


def _add_heads(factors: np.ndarray):
    """For the first words that each run asks for, the logarithms of their backoff weights, from the sums of all shares."""
    def add(table: pa.Table) -> pa.Table:
        asked = table.filter(pc.is_valid(table["run"]))
        shares = [_unpack(x, np.uint64, *_HEAD_TYPES) for x in table.filter(pc.is_null(table["run"]))["data"].to_pylist()]
        heads, at = np.unique(np.concatenate([x[0] for x in shares]), return_inverse=True)
        *few, many, covered = (np.bincount(at, np.concatenate([x[k] for x in shares])) for k in range(1, len(_HEAD_TYPES) + 1))
        # One more than the count of the first word, so that something is always left for unseen pairs.
        given = sum(r * x for r, x in enumerate(few, 1)) + many + 1
        kept = sum(f * r * x for r, (f, x) in enumerate(zip(factors, few), 1)) + many
        weight = np.log10((1 - kept / given) / np.maximum(1 - covered / COVERED_STEPS, 1e-12))
        steps = np.round(weight * WEIGHT_STEPS).astype(np.int64)
        return _replies(asked, [_pack(steps[np.searchsorted(heads, _unpack(x, np.uint64)[0])]) for x in asked["data"].to_pylist()], [])

    return add


def _score(tokens: float, types: float, factors: np.ndarray, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, first, second, of_token, _, token, before, ends = _pairs(row)
                totals, _, shared_by = _heard(row, "word_totals", _WORD_TYPES)
                totals, pair_total = totals.astype(float), np.empty(len(first))
                pair_total[_deal_pairs(words, first, second, shared_by, parts)[0]] = _heard(row, "pair_totals", [np.uint64])[0]
                weight = _heard(row, "head_weights", [np.int64])[0] / WEIGHT_STEPS
                word = np.log10((totals + 0.5) / (tokens + 0.5 * (types + 1)))
                factor = np.concatenate([[1.0], factors, [1.0]])[np.minimum(pair_total, DISCOUNTED + 1).astype(int)]
                at = np.searchsorted(np.unique(first), first)
                score = np.where(pair_total > 0, np.log10(np.maximum(factor * pair_total, 1e-300) / (totals[first] + 1)), weight[at] + word[second])
                begin = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"], pa.int64()), pa.array(np.diff(ends, prepend=0)), pa.array(np.add.reduceat((totals[token] > 0).astype(np.int64), begin)),
                    pa.array([int(tokens)] * len(ends), pa.int64()), pa.array(np.add.reduceat(word[token], begin)), pa.array(np.add.reduceat(score[of_token], begin))],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def _with_answers(runs: DataFrame, replies: DataFrame, name: str) -> DataFrame:
    """The runs with the stored replies to each; small replies go to the runs, else both are shuffled."""
    own = replies.filter("run IS NOT NULL")
    size = own.agg(F.sum(F.aggregate("answer", F.lit(0), lambda a, x: a + F.length(x)))).first()[0] or 0
    by_run = own.groupBy("run").agg(F.collect_list(F.struct("part", "answer")).alias(name))
    return runs.join(F.broadcast(by_run) if size <= BROADCAST_BYTES else by_run, "run")


def score_texts(docs: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row id, n_tokens, n_known, train_tokens, base_score and score, learned where ``may_learn`` holds.

    Tokens are runs of anything but white space, A-Z as a-z, and one end per text. ``n_known`` tokens occur
    in training texts. ``base_score`` is the log10 probability under single words with 0.5 added to each
    count, ``score`` under the pair model. Null and empty texts have just the end. Repeated rows count and
    are scored each. An empty table gives an empty result. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), F.coalesce(may_learn, F.lit(False)).alias("train"))
    with stored_by(texts.mapInArrow(_tokenise, "run long, ids array<long>, train array<boolean>, ends array<long>, data array<binary>"), "runs", "run") as runs:
        return store(_scored(runs), "scores")


def _scored(runs: DataFrame) -> DataFrame:
    total = runs.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    parts = int(total // PART_ENTRIES + 1)
    blob = "run long, part long, data array<binary>"

    words = store(runs.mapInArrow(_word_counts(parts), blob).groupBy("part").applyInArrow(_add_words(parts), _REPLY), "word_totals")
    tokens, types = (words.agg(F.sum(F.get("figures", F.lit(k)))).first()[0] or 0.0 for k in range(2))
    informed = _with_answers(runs, words, "word_totals")
    pairs = store(informed.mapInArrow(_pair_counts(parts), blob).groupBy("part").applyInArrow(_add_pairs(tokens, types, parts), _REPLY), "pair_totals")
    counts = pairs.agg(*(F.sum(F.get("figures", F.lit(k))) for k in range(DISCOUNTED + 1))).first()
    factors = discounts(np.array([x or 0.0 for x in counts]))
    shares = pairs.filter("run IS NULL AND answer IS NOT NULL").select("run", "part", F.col("answer").alias("data"))
    heads = store(runs.mapInArrow(_ask_heads(parts), blob).unionByName(shares).groupBy("part").applyInArrow(_add_heads(factors), _REPLY), "head_weights")
    return _with_answers(_with_answers(informed, pairs, "pair_totals"), heads, "head_weights").mapInArrow(
        _score(tokens, types, factors, parts), "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
