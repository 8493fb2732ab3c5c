"""Helpers shared by the corpus operators: stored steps, bounded Arrow slices, small joins, repeated ids."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.sources.tables import stored

SLICE_BYTES = 2 << 20
BROADCAST_BYTES = 8 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def sized(df: DataFrame, row_bytes: int) -> DataFrame:
    """Offer a stored table for broadcast if its rows take at most BROADCAST_BYTES; otherwise Spark shuffles it."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def bounded_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """All rows if there are at most ``most``; otherwise about that many, picked by a hash of ``key``, and never more."""
    share = min(1.0, most / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(share * (1 << 40))).limit(most)


_kept: dict[int | None, dict] = {}


def free_other_stages() -> int | None:
    """Forget what this worker process has kept for other stages than that of its task; returns the task's stage.

    Every function that reads texts calls this first, so that no idle tokenizer takes memory from the stages after it.
    """
    stage = context.stageId() if (context := TaskContext.get()) else None
    if others := _kept.keys() - {stage}:
        for other in others:
            del _kept[other]
        return_free_memory()
    return stage


def return_free_memory() -> None:
    """Hand freed memory back to the system, where the C library can; it would else stay with this worker process."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def kept_for_stage(key: Hashable, make: Callable[[], Any]) -> Any:
    """The value that ``make`` returns, made once per worker process and stage.

    Workers live on after a stage; what they keep is freed as soon as a task of another one reads texts.
    """
    values = _kept.setdefault(free_other_stages(), {})
    if key not in values:
        values[key] = make()
    return values[key]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that begin within the same ``most`` bytes of text; no row is left out."""
    free_other_stages()
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts joined in UTF-8, and where each begins and the last one ends; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    return data.slice(int(offsets[0]), int(offsets[-1] - offsets[0])).to_pybytes() if data else b"", (offsets - offsets[0]).astype(np.int64)


def drop_repeated_rows(docs: DataFrame) -> tuple[DataFrame, bool]:
    """Of rows that repeat both doc_id and text, keep the one that sorts last by all columns; all others stay.

    Also says whether different texts still share a doc_id. Only ids are shuffled unless there are repeated ones.
    """
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                      "repeated-ids")
    if repeated.isEmpty():
        return docs, False
    others = [c for c in docs.columns if c not in ("text", "doc_id")]
    last = stored(docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id", "text").agg(
        F.max(F.struct(F.lit(0).alias("c"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(others)))).alias("row")), "repeated-rows")
    shared = not last.groupBy("doc_id").count().where("count > 1").isEmpty()
    rows = last.select("doc_id", "text", *(F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(others)))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(rows).select(docs.columns), shared


def drop_copies(docs: DataFrame, find: Callable[[DataFrame], DataFrame], purpose: str) -> DataFrame:
    """Documents without those that ``find`` (doc_id and text; returns doc_id and kept) does not keep.

    Where different texts share a doc_id, rows are told apart by a hash of both. Rows without doc_id stay.
    """
    docs, shared = drop_repeated_rows(docs)
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")) if shared else F.col("doc_id")
    row_key = "row_key" + "_" * max(map(len, docs.columns))  # longer than any column's name
    rows = docs.withColumn(row_key, key)
    found = find(rows.where(F.col(row_key).isNotNull()).select(F.col(row_key).alias("doc_id"), "text"))
    dropped = stored(found.where("not kept").select(F.col("doc_id").alias(row_key)), purpose)
    return rows.join(sized(dropped, 16), row_key, "left_anti").select(docs.columns)
