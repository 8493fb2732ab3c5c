"""Byte-level BPE by merge ranks, with a rank queue that stays fast on very long unbroken text.

A piece of text is a linked list of byte runs. Each neighbouring pair that a merge can join waits in the
bucket of its rank. A two-level bitmap over the ranks finds the lowest filled bucket by its first set bit, so
a step costs the same for ten bytes or ten million. Entries whose pair has changed since are skipped.
Short pieces share one queue, so that a bucket found once serves all of them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.common import kept_for_stage, table, text_slices
from pricebook.llm.tokens import MARK_AND_LINE_END, WordEncoder, cut_spaced, tokenizer_file, with_spaces

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BARRIER = b"\xff"  # never part of UTF-8 text
MERGED = -2
SHARED_BYTES = 1 << 12


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Ranks from the text of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, rank_file.splitlines())}


class RankQueue:
    """Merges pieces of UTF-8 text by the ranks of a rank file.

    All pieces of a call share one queue. They stand in one row of bytes between BARRIERs, which no token holds, so
    that no pair reaches across two pieces.
    """

    def __init__(self, rank_file: str):
        self.ranks = {token: rank for token, rank in read_ranks(rank_file).items() if BARRIER not in token}
        self.byte_ids, self.pair_ranks = np.full(1 << 8, -1), np.full(1 << 16, -1)
        for token, rank in self.ranks.items():
            if len(token) <= 2:
                (self.byte_ids if len(token) == 1 else self.pair_ranks)[int.from_bytes(token)] = rank

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece: always join the lowest-ranked pair, the leftmost of equal ones.

        ``buckets`` hold the starts of waiting pairs by rank, ``marks`` a bit for each bucket in use of 256 ranks, and
        ``filled`` a bit for each such word of marks.
        """
        text, find = b"".join(BARRIER + piece for piece in pieces) + BARRIER, self.ranks.get
        size, codes = len(text), np.frombuffer(text, np.uint8).astype(np.int64)
        ends, before, ids = list(range(1, size + 1)), list(range(-1, size)), self.byte_ids[codes].tolist()
        first_pairs = self.pair_ranks[codes[:-1] << 8 | codes[1:]]
        pairs = first_pairs.tolist()
        buckets: dict[int, list[int]] = {}
        for start in np.flatnonzero(first_pairs >= 0).tolist():
            buckets.setdefault(pairs[start], []).append(start)
        marks: dict[int, int] = {}
        for rank in buckets:
            marks[rank >> 8] = marks.get(rank >> 8, 0) | 1 << (rank & 255)
        filled = sum(1 << word for word in marks)
        while filled:
            word = (filled & -filled).bit_length() - 1
            found = marks[word]
            rank = word << 8 | (found & -found).bit_length() - 1
            bucket, lowest = buckets[rank], rank
            while bucket and lowest == rank:
                start = heappop(bucket)
                if pairs[start] != rank:
                    continue
                middle = ends[start]
                end = ends[start] = ends[middle]
                before[end], ids[start], ids[middle], pairs[middle] = start, rank, MERGED, -1
                left = before[start]
                for first, last in ((start, ends[end]), (left, end)):
                    new = pairs[first] = find(text[first: last], -1)
                    if new < 0:
                        continue
                    if new in buckets:
                        heappush(buckets[new], first)
                        continue
                    buckets[new] = [first]
                    marks[new >> 8] = marks.get(new >> 8, 0) | 1 << (new & 255)
                    filled |= 1 << (new >> 8)
                    lowest = min(lowest, new)
            if not bucket:
                del buckets[rank]
                marks[word] &= ~(1 << (rank & 255))
                if not marks[word]:
                    filled &= ~(1 << word)
        left_ids = [i for i in ids if i != MERGED]
        stops = [at for at, i in enumerate(left_ids) if i < 0]
        return [left_ids[start + 1: stop] for start, stop in zip(stops, stops[1:])]


def rank_encoder(rank_file: str, pattern: str) -> WordEncoder:
    queue, split = RankQueue(rank_file), regex.compile(pattern)
    ranks = queue.ranks

    def encode_words(words: list[str]) -> Iterator[tuple[str, bytes]]:
        cut = [[piece.encode() for piece in split.findall(word)] for word in with_spaces(words)]
        known = {piece: [ranks[piece]] if piece in ranks else None for pieces in cut for piece in pieces}
        new = [piece for piece, ids in known.items() if ids is None]
        group = np.cumsum([len(piece) for piece in new]) // SHARED_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(new)]
        for start, end in zip(cuts, cuts[1:]):
            known.update(zip(new[start: end], queue.merge(new[start: end])))
        for word, pieces in zip(words, cut):
            ids = known[pieces[0]] if len(pieces) == 1 else [i for piece in pieces for i in known[piece]]
            yield word, pack(f"<{len(ids)}i", *ids)

    apart = len(split.findall(MARK_AND_LINE_END)) == 4
    return WordEncoder(encode_words, partial(cut_spaced, line_ends_apart=apart), lowers=False)


def id_bytes(rank_file: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def encode_batches(batches: Iterable[pa.RecordBatch], rank_file: str, pattern: str) -> Iterator[pa.RecordBatch]:
    encoder = kept_for_stage((rank_file, pattern), lambda: rank_encoder(rank_file, pattern))
    for rows in text_slices(batches):
        ids = encoder.encode(rows["text"].to_pylist())
        offsets = np.cumsum([0, *(len(run) // 4 for run in ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), "<i4"))
        yield pa.record_batch([rows["doc_id"], lists], ["doc_id", "ids"])


def decode_batches(batches: Iterable[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    find = kept_for_stage(rank_file, lambda: id_bytes(rank_file)).__getitem__
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = batch.slice(start, 1000)
            decoded = [b"".join(map(find, ids.values.to_numpy().tolist())) for ids in rows["ids"]]
            yield pa.record_batch([*rows.columns, pa.array(decoded, pa.binary())], [*rows.schema.names, "decoded"])


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id and ids of every whole text; null counts as empty, and no string is a special token."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(partial(encode_batches, rank_file=rank_file, pattern=pattern), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for."""
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(decode_batches, rank_file=rank_file), "doc_id long, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, tables_dir: str, ranks: str = "byte_bpe_50k.tiktoken",
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids again, and give digests of both."""
    rank_file = tokenizer_file(ranks, tokenizer_dir)
    both = decode(encode(table(spark, tables_dir, "documents"), rank_file), rank_file)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
