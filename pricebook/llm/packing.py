"""Pack token runs into sequences of a fixed capacity by hierarchical best fit.

Every task packs its own items, longest first, each into the sequence that it fills best. Nearly full
sequences are done. The others become items of the next round, on fewer tasks, until one task has seen all
that is left or a round no longer joins any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.common import drop_repeated_rows, sized, stored, table, text_slices
from pricebook.llm.tokens import id_type, tokenizer_file, word_encoder

CAPACITY = 2048
NEARLY_FULL = 0.995
TASK_ITEMS = 1 << 17
TASK_BYTES = 32 << 20
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item. One bit per free length marks where bins have room; the lowest fitting bit wins."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := free >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = chosen, capacity - room
        if left := room - length:
            rooms[left].append(chosen)
            free |= 1 << left
    return bins, offsets


def pack_batches(batches: Iterable[pa.RecordBatch], capacity: int, level: int) -> Iterator[pa.RecordBatch]:
    """Add bin and bin_offset to the items, TASK_ITEMS or TASK_BYTES of them at a time."""
    first = (level << 58) + (TaskContext.get().partitionId() << 34)
    waiting: list[pa.RecordBatch] = []

    def packed() -> Iterator[pa.RecordBatch]:
        nonlocal first
        items = pa.Table.from_batches(waiting)
        bins, offsets = best_fit(items["length"].to_numpy(), capacity)
        yield from items.append_column("bin", pa.array(bins + first)).append_column("bin_offset", pa.array(offsets)).to_batches()
        first += int(bins.max()) + 1

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= TASK_ITEMS or sum(b.nbytes for b in waiting) >= TASK_BYTES:
            yield from packed()
            waiting = []
    if waiting:
        yield from packed()


def pack(items: DataFrame, capacity: int = CAPACITY, nearly_full: float = NEARLY_FULL) -> DataFrame:
    """Add sequence_id and offset to items that have a ``length`` from 1 to ``capacity``.

    Items keep all their columns; equal items are packed as separate ones. No sequence exceeds the capacity
    and none has gaps.
    """
    def one_round(df: DataFrame, level: int) -> DataFrame:
        names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        return stored(df.mapInArrow(partial(pack_batches, capacity=capacity, level=level),
                                    f"{names}, bin long, bin_offset long"), "packing")

    def open_bins(df: DataFrame) -> DataFrame:
        used = df.groupBy("bin").agg(F.sum("length").alias("length"))
        return stored(used.where(F.col("length") < nearly_full * capacity).withColumnRenamed("bin", "item"), "open-bins")

    packed = one_round(items, 0)
    left = open_bins(packed)
    moves = left.select("item", F.col("item").alias("bin"), F.lit(0).cast("long").alias("moved"))
    count, level, tasks = left.count(), 0, 0
    while count > 1 and tasks != 1:
        tasks, level = -(-count // TASK_ITEMS), level + 1
        merged = one_round(left.repartition(tasks, "item"), level)
        step = merged.select(F.col("item").alias("bin"), F.col("bin").alias("new_bin"), "bin_offset")
        moves = stored(moves.join(sized(step, 32), "bin", "left").select(
            "item", F.coalesce("new_bin", "bin").alias("bin"),
            (F.col("moved") + F.coalesce("bin_offset", F.lit(0))).alias("moved")), "moved-bins")
        left = open_bins(merged)
        before, count = count, left.count()
        if count == before:
            break
    moves = moves.select(F.col("item").alias("bin"), F.col("bin").alias("final_bin"), "moved")
    return packed.join(sized(moves, 32), "bin", "left").select(
        *items.columns, F.coalesce("final_bin", "bin").alias("sequence_id"),
        (F.col("bin_offset") + F.coalesce("moved", F.lit(0))).alias("offset"))


def cut_pieces(batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int, capacity: int, dtype: str,
               keep_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder, end = word_encoder(tokenizer_json, dtype), np.array(end_id, dtype).tobytes()
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    for rows in text_slices(batches):
        out = []
        for doc_id, data in zip(rows["doc_id"].to_pylist(), encoder.encode(rows["text"].to_pylist())):
            ids = np.frombuffer(data + end, dtype).astype("<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                run = ids[start:stop].tobytes()
                out.append((doc_id, piece, start, stop - start, zlib.crc32(run), run if keep_ids else None))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)],
                              ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY,
                 keep_ids: bool = True) -> DataFrame:
    """Encode whole texts (null: empty), add ``end_id``, and cut what exceeds the capacity; the first piece is the short one."""
    cut = partial(cut_pieces, tokenizer_json=tokenizer_json, end_id=end_id, capacity=capacity,
                  dtype=id_type(tokenizer_json, end_id), keep_ids=keep_ids)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def packed_documents(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", end_id: int = 0,
                     tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = token_pieces(docs, tokenizer_file(tokenizer, tokenizer_dir), end_id, keep_ids=keep_ids)
    return pack(pieces if keep_ids else pieces.drop("ids"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return packed_documents(table(spark, tables_dir, "documents"))


def pack_kept_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The last step of a corpus: the packed pieces with their token ids. Rows that repeat doc_id and text are packed once."""
    return packed_documents(drop_repeated_rows(docs)[0], keep_ids=True)
