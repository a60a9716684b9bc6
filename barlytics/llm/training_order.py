"""Documents as fixed-length token sequences in a random training order, ready for sequential reads.

Texts are encoded, joined end to end and cut into sequences of equal length. A keyed Feistel
permutation gives each sequence its slot in the training order; where it leaves the range, it is
applied again until it comes back (cycle-walking). Slots are dealt into shards by range. In a shard
every sequence takes the same number of bytes, so a reader that stops at slot s goes on at byte
(s - first slot) * stride of the same file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.pieces import load, read_model
from barlytics.llm.tables import store, texts_of
from barlytics.llm.textbytes import mix, text_runs
from barlytics.llm.token_counts import encode_whole

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 512
ROUNDS = 6
#: Ids of the end of a text and of the filling after a task's last text.
END, FILL = 2, 0


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each index: a permutation of range(size) that depends on the key alone."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % (1 << 64)))

    def once(values: np.ndarray) -> np.ndarray:
        left, right = values >> half, values & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        return left << half | right

    slots = once(index.astype(np.uint64))
    while (outside := slots >= size).any():
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def _pack(model, length: int):
    """Rows of (task, place, tokens): all texts of a task end to end, in compressed sequences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encode_whole(load(model.value))
        task, place, rest = TaskContext.get().partitionId(), 0, np.empty(0, np.uint16)

        def rows(tokens: np.ndarray) -> pa.RecordBatch:
            sequences = [pa.compress(own.tobytes(), "zstd", asbytes=True) for own in tokens.reshape(-1, length)]
            return pa.RecordBatch.from_arrays([pa.array([task] * len(sequences), pa.int64()), pa.array(range(place, place + len(sequences)), pa.int64()),
                                               pa.array(sequences, pa.binary())], ["task", "place", "tokens"])

        for batch in batches:
            for _, _, data, offsets in text_runs(batch.column("text")):
                ids, at = encode(data, offsets)
                rest = np.concatenate([rest, np.insert(ids, at[1:], END)])
                whole = len(rest) // length * length
                yield rows(rest[:whole])
                place, rest = place + whole // length, rest[whole:]
        if len(rest):
            yield rows(np.concatenate([rest, np.full(length - len(rest), FILL, np.uint16)]))

    return run


def training_shards(docs: DataFrame, key: int, model_path: str | None = None, id_column: str = "doc_id", text_column: str = "text",
                    length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """The shards in training order: shard, first_slot, sequences, stride (bytes) and tokens.

    ``tokens`` holds the sequences of the slots in order, each token as two bytes, low byte first. Every
    text, null and empty ones included, is followed by an end token; only the last sequence of a task is
    filled up. Repeated rows are all written. An empty table gives no shards. Other columns are not read.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_model(model_path))
    packed = store(texts_of(docs, id_column, text_column).select("text").mapInArrow(_pack(model, length), "task long, place long, tokens binary"), "sequences")
    # One number per task: where its sequences begin.
    counts = packed.groupBy("task").count().orderBy("task").toArrow()
    tasks, ends = counts["task"].to_numpy(), np.cumsum(counts["count"].to_numpy())
    size = int(ends[-1]) if len(ends) else 0
    first = spark.sparkContext.broadcast((tasks, ends - counts["count"].to_numpy()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, begin = first.value
        for batch in batches:
            index = begin[np.searchsorted(of, batch.column("task").to_numpy())] + batch.column("place").to_numpy()
            slots = permute(index, size, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots // shard_sequences), pa.array(slots), batch.column("tokens")], ["shard", "slot", "tokens"])

    def assemble(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("slot")
        tokens = b"".join(pa.decompress(x, 2 * length, "zstd", asbytes=True) for x in rows["tokens"].to_pylist())
        return pa.table({"shard": rows["shard"][:1], "first_slot": rows["slot"][:1], "sequences": pa.array([len(rows)], pa.int64()),
                         "stride": pa.array([2 * length], pa.int64()), "tokens": pa.array([tokens], pa.binary())})

    return packed.mapInArrow(place, "shard long, slot long, tokens binary").groupBy("shard").applyInArrow(
        assemble, "shard long, first_slot long, sequences long, stride long, tokens binary")


def write_shards(shards: DataFrame, folder: str) -> DataFrame:
    """Write each shard as one file ``shard-<number>.bin`` in a folder that all executors reach; returns shard and path.

    A file appears under its name only when it is complete, so tasks may run again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        for batch in batches:
            paths = []
            for shard, tokens in zip(batch.column("shard").to_pylist(), batch.column("tokens")):
                path = f"{root}/shard-{shard:08d}.bin"
                part = f"{path}.{TaskContext.get().taskAttemptId()}"
                with files.open_output_stream(part) as out:
                    out.write(tokens.as_buffer())
                files.move(part, path)
                paths.append(path)
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(paths, pa.string())], ["shard", "path"])

    return store(shards.select("shard", "tokens").mapInArrow(run, "shard long, path string"), "shard_files")
