"""Exact deduplication against an index of digests seen before, addressed by minimal perfect hashing.

The distinct digests of a history are dealt into shards. Each shard gets a minimal perfect hash: n digests
fill n slots without gaps, and a slot holds the whole digest, the id of the document that stays, and how many
documents carry the text. A lookup computes the slot and compares all 32 bytes, so a text outside the history
is never taken for a member. Members are repeats of their slot's document; the others are grouped by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.common import drop_copies, sized, stored, table, text_slices

SHARD_DIGESTS = 1 << 16
PROBE_ROWS = 1 << 19
INDEX = "shard long, level_sizes binary, levels binary, digests binary, keep_ids binary, named binary, counts binary"


def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        texts = rows["text"].cast(pa.binary()).to_pylist()
        digests = [hashlib.sha256((text or b"").lower()).digest() for text in texts]  # bytes.lower changes A-Z only
        yield pa.record_batch([rows["doc_id"], pa.array(digests, pa.binary())], ["doc_id", "digest"])


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and SHA-256 of each whole text, A-Z lower-cased; null counts as empty."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(digest_batches, "doc_id long, digest binary")


def digest_history(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest doc_id (null if none has one) and the number of documents."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def slot_position(lanes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each digest (four 64-bit lanes) in one level of the hash."""
    mixed = lanes[:, level % 4] ^ (lanes[:, (level + 1) % 4] >> np.uint64(level % 61 + 1))
    mixed = (mixed + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def perfect_levels(lanes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Levels of marks and the slot of each digest: a digest alone at its place takes it, others go one level down."""
    slots, left, levels, used = np.empty(len(lanes), np.int64), np.arange(len(lanes)), [], 0
    while left.size:
        size = 2 * left.size
        at = slot_position(lanes[left], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        slots[left[placed]] = used + np.cumsum(alone)[at[placed]] - 1
        used += int(placed.sum())
        levels.append(alone)
        left = left[~placed]
    return levels, slots


def find_slots(lanes: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each digest, or -1 where no level has a mark."""
    slots, left, used = np.full(len(lanes), -1), np.arange(len(lanes)), 0
    for depth, marks in enumerate(levels):
        at = slot_position(lanes[left], depth, len(marks))
        hit = marks[at]
        ranks = np.cumsum(marks)
        slots[left[hit]] = used + ranks[at[hit]] - 1
        used += int(ranks[-1])
        left = left[~hit]
    return slots


def as_lanes(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)


def build_shard(rows: pa.Table) -> pa.Table:
    lanes = as_lanes(rows["digest"])
    levels, slots = perfect_levels(lanes)
    order = np.argsort(slots)
    keep_ids = rows["keep_id"].fill_null(0).to_numpy()[order]
    named = rows["keep_id"].is_valid().to_numpy()[order]
    parts = {
        "level_sizes": np.array([len(marks) for marks in levels], "<i8"),
        "levels": np.packbits(np.concatenate(levels)),
        "digests": lanes[order], "keep_ids": keep_ids.astype("<i8"), "named": named,
        "counts": rows["group_size"].to_numpy()[order].astype("<i8"),
    }
    return pa.table({"shard": rows["shard"][:1]} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in parts.items()})


def with_shard(digests: DataFrame, shards: int) -> DataFrame:
    return digests.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """One row per shard with its minimal perfect hash and slots; ``history`` has digest, keep_id, group_size."""
    return with_shard(history, shards).groupBy("shard").applyInArrow(build_shard, INDEX)


def probe_shard(key: tuple, rows: pa.Table, index: pa.Table) -> pa.Table:
    keep = np.zeros(rows.num_rows, np.int64)
    size, member, named = keep.copy(), np.zeros(rows.num_rows, bool), np.zeros(rows.num_rows, bool)
    if index.num_rows and rows.num_rows:
        part = {name: index[name][0].as_py() for name in index.column_names if name not in ("shard", "salt")}
        sizes = np.frombuffer(part["level_sizes"], "<i8")
        marks = np.unpackbits(np.frombuffer(part["levels"], np.uint8))[: sizes.sum()].astype(bool)
        lanes = as_lanes(rows["digest"])
        slots = find_slots(lanes, np.split(marks, np.cumsum(sizes)[:-1]))
        stored_lanes = np.frombuffer(part["digests"], "<u8").reshape(-1, 4)
        member = (slots >= 0) & (stored_lanes[slots] == lanes).all(axis=1)
        keep = np.frombuffer(part["keep_ids"], "<i8")[slots]
        named = np.frombuffer(part["named"], bool)[slots]
        size = np.frombuffer(part["counts"], "<i8")[slots]
    return pa.table({
        "doc_id": rows["doc_id"], "digest": rows["digest"], "member": pa.array(member),
        "keep_id": pa.array(keep, mask=~(member & named)), "group_size": pa.array(size, mask=~member),
    })


def probe(digests: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Look up every digest in the index. A shard with many rows, as of one very common text, is dealt over tasks."""
    rows = with_shard(digests, shards)
    loads = rows.groupBy("shard").agg(F.ceil(F.count("*") / PROBE_ROWS).alias("salts"))
    loads = stored(loads, "shard-loads")  # one row a shard
    rows = rows.join(sized(loads, 24), "shard").withColumn("salt", F.pmod(F.xxhash64("doc_id"), "salts")).drop("salts")
    copies = index.join(sized(loads, 24), "shard").withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)))
    return rows.groupBy("shard", "salt").cogroup(copies.drop("salts").groupBy("shard", "salt")).applyInArrow(
        probe_shard, "doc_id long, digest binary, member boolean, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical after lower-casing A-Z; null counts as empty. Of equal texts the
    largest doc_id stays. ``history`` (digest, keep_id, group_size; see ``digest_history``) holds texts seen
    before: documents with such a text go, and only the others are grouped among themselves. Without it, the
    documents themselves are the history. Rows that repeat a doc_id and text get equal results; a document
    without doc_id stays only if no equal text has one.
    """
    digests = stored(text_digests(docs), "digests")
    known = stored(digest_history(digests) if history is None else history, "digest-history")
    shards = max(1, -(-known.count() // SHARD_DIGESTS))
    found = probe(digests, build_index(known, shards), shards)
    if history is not None:
        found = stored(found, "probed-digests")
        new = found.where("not member").select("doc_id", "digest")
        found = found.where("member").unionByName(
            new.join(digest_history(new), "digest").withColumn("member", F.lit(False)))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def duplicate_texts(spark, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def drop_exact_duplicates(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those whose text a document with a larger doc_id repeats.

    If different texts share a doc_id, any one of equal texts stays. Rows without doc_id stay as they are.
    """
    return drop_copies(docs, exact_duplicates, "exact-copies")
