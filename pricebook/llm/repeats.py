"""Repeated passages: find word sequences that occur in several documents and remove all but the first.

A suffix tree over all texts would show every repeat as an inner node. It is built in parts, each small enough
for a task's memory. All suffixes of a part share a marker: of the runs of GRAM words in the suffix's first
``words`` words, the one with the least hash. Equal passages have equal markers, and neighbouring suffixes
mostly share theirs, so their common text is sent once. Suffixes below a frequent marker would overfill a part;
they are told apart by a longer prefix, all ``words`` words.

Suffixes whose marker occurs in one document only cannot repeat and are left out beforehand. That is looked up
in a filter of fixed size: it may let others through, but never holds a repeated one back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.common import stored, table, text_bytes, text_slices
from pricebook.llm.near_dedup import mix

GRAM = 5
PART_RUNS = 1 << 15
FOUND_PLACES = 1 << 17
FILTER_BITS = 1 << 27
BITMAP_BITS = 1 << 15  # of one value of Spark's bitmap functions
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
PLACES = mix(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)


class Words:
    """The words of a slice of texts: where each lies in the joined bytes, its document, and its hash."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = text_bytes(texts)
        codes = np.frombuffer(self.data, np.uint8)
        visible = ~BLANK[codes]
        begins = visible.copy()
        begins[1:] &= ~visible[:-1]
        firsts = offsets[:-1][np.diff(offsets) > 0]
        begins[firsts] = visible[firsts]
        ends = visible.copy()
        ends[:-1] &= ~visible[1:] | begins[1:]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.doc = np.searchsorted(offsets, self.starts, "right") - 1
        self.hashes = np.empty(0, np.uint64)
        if len(self.starts):
            at = np.arange(len(codes))
            within = at - np.maximum.accumulate(np.where(begins, at, 0))
            values = np.where(visible, (codes + np.uint64(1)) * PLACES[within % len(PLACES)], np.uint64(0))
            self.hashes = mix(np.add.reduceat(values, self.starts))

    def grams(self, length: int) -> np.ndarray:
        n = max(0, len(self.starts) - length + 1)
        out = np.zeros(n, np.uint64)
        for place in range(length):
            out = mix(out + self.hashes[place: place + n])
        return out

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of neighbouring suffixes with the same marker: the marker, the first suffix and their number.

        Suffixes with fewer than ``length`` words before their document ends are left out.
        """
        n = len(self.starts) - length + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        grams = self.grams(min(GRAM, length))
        least, at = grams[:n].copy(), np.arange(n)
        for place in range(1, length - min(GRAM, length) + 1):
            less = grams[place: place + n] < least
            least[less], at[less] = grams[place: place + n][less], np.flatnonzero(less) + place
        whole = np.flatnonzero(self.doc[:n] == self.doc[length - 1:])
        new = np.ones(len(whole), bool)
        new[1:] = (at[whole][1:] != at[whole][:-1]) | (np.diff(whole) > 1)
        first = np.flatnonzero(new)
        return least[whole[first]], whole[first], np.diff(np.r_[first, len(whole)])


def marker_batches(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Each marker of a slice with the least and largest doc_id that have it, and its number of runs."""
    for rows in text_slices(batches):
        found = Words(rows["text"])
        markers, first, _ = found.runs(words)
        ids = rows["doc_id"].to_numpy(zero_copy_only=False)[found.doc[first]]
        order = np.lexsort((ids, markers))
        markers, ids = markers[order], ids[order]
        new = np.flatnonzero(np.r_[True, markers[1:] != markers[:-1]]) if len(markers) else np.empty(0, np.int64)
        last = np.r_[new[1:], len(markers)] - 1 if len(new) else new
        yield pa.record_batch([markers[new].view(np.int64), ids[new].astype(np.int64), ids[last].astype(np.int64), last - new + 1],
                              ["marker", "low", "high", "runs"])


def filter_bits(markers: DataFrame) -> np.ndarray:
    """A bitmap of FILTER_BITS bits with the bit of every marker set."""
    bit = F.pmod("marker", F.lit(FILTER_BITS)) + 1
    cells = markers.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("position"))
    parts = cells.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("position"))
    bits = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for bucket, part in parts.toLocalIterator():
        bits[bucket - 1] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def has_bit(bits: np.ndarray, markers: np.ndarray) -> np.ndarray:
    cells = markers.view(np.int64) % FILTER_BITS
    return (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1


def suffix_batches(batches: Iterable[pa.RecordBatch], words: int, filters) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes that may repeat, with the text that their first ``words`` words cover.

    Below a frequent marker every suffix is a run of its own, and all its words are its prefix.
    """
    repeated, frequent = filters.value
    for rows in text_slices(batches):
        found = Words(rows["text"])
        prefix, first, n = found.runs(words)
        kept = has_bit(repeated, prefix)
        prefix, first, n = prefix[kept], first[kept], n[kept]
        alone = has_bit(frequent, prefix)
        single = np.repeat(first[alone], n[alone]) + np.arange(n[alone].sum()) - np.repeat(np.cumsum(n[alone]) - n[alone], n[alone])
        prefix = np.r_[prefix[~alone], found.grams(words)[single]]
        first, n = np.r_[first[~alone], single], np.r_[n[~alone], np.ones(len(single), np.int64)]
        doc = found.doc[first]
        begins = found.starts[first].tolist()
        ends = found.ends[first + n + words - 2].tolist()
        place = first - np.searchsorted(found.doc, doc)
        several = len(n) - len(single)
        texts = [found.data[a:b] for a, b in zip(begins[:several], ends)]
        texts += [b" ".join(found.data[a:b].split()) for a, b in zip(begins[several:], ends[several:])]
        yield pa.record_batch(
            [prefix.view(np.int64), rows["doc_id"].take(pa.array(doc)), rows["row_hash"].take(pa.array(doc)), place, n,
             pa.array(texts, pa.binary()), np.arange(len(n)) >= several],
            ["prefix", "doc_id", "row_hash", "place", "n", "text", "alone"])


def as_ranges(places: list[tuple[int, int, int]]) -> pa.RecordBatch:
    """Join neighbouring places of a row: where a range of suffixes begins, and how many it has."""
    ids, hashes, at = np.array(sorted(places), np.int64).reshape(-1, 3).T
    new = np.r_[True, (np.diff(ids) != 0) | (np.diff(hashes) != 0) | (np.diff(at) != 1)][: len(at)]
    first = np.flatnonzero(new)
    return pa.record_batch([ids[first], hashes[first], at[first], np.diff(np.r_[first, len(at)])], ["doc_id", "row_hash", "place", "n"])


def repeated_leaves(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Suffixes whose first ``words`` words also occur in a document with a smaller doc_id.

    Rows come by prefix. The sorted suffixes of a part are the leaves of its tree; neighbours that share
    ``words`` words hang below the same deep node.
    """
    columns = ("prefix", "doc_id", "row_hash", "place", "n", "text")
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns)))
    found: list[tuple[int, int, int]] = []
    for _, part in groupby(rows, key=lambda row: row[0]):
        leaves = []
        for _, doc_id, row_hash, place, n, text in part:
            suffix = text.split()
            leaves += [(suffix[i: i + words], doc_id, row_hash, place + i) for i in range(n)]
        leaves.sort()
        node, owner = None, 0
        for passage, doc_id, row_hash, place in leaves:
            if passage != node:
                node, owner = passage, doc_id
            elif doc_id > owner:
                found.append((doc_id, row_hash, place))
        if len(found) >= FOUND_PLACES:
            yield as_ranges(found)
            found = []
    yield as_ranges(found)


def cut_batches(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        kept, counts = [], []
        for text, ranges in zip(rows["text"].cast(pa.binary()).to_pylist(), rows["repeats"]):
            found = (text or b"").split()
            covered = np.zeros(len(found) + 1, np.int64)
            if ranges.is_valid:
                place, n = (ranges.values.field(c).to_numpy() for c in ("place", "n"))
                np.add.at(covered, place, 1)
                np.add.at(covered, place + n + words - 1, -1)
            stays = np.cumsum(covered[:-1]) == 0
            kept.append(b" ".join([found[i] for i in np.flatnonzero(stays)] if ranges.is_valid else found))
            counts.append((len(found), len(found) - int(stays.sum())))
        yield pa.record_batch([rows["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), *(pa.array(c, pa.int64()) for c in zip(*counts))],
                              ["doc_id", "text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, words: int = 50) -> DataFrame:
    """One row per document: doc_id, text without repeated passages, n_words and n_removed.

    A word goes if it lies in a sequence of ``words`` words that also occurs in a document with a smaller doc_id.
    Sequences are judged on the texts as they came. Words are whatever white space (ASCII) parts; the words that
    stay are joined by one space. Null texts have no words. Rows with the same doc_id never remove each other's
    words; rows without doc_id lose nothing and count for no other.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("row_hash"))
    named = rows.where("doc_id is not null")
    markers = named.select("doc_id", "text").mapInArrow(partial(marker_batches, words=words), "marker long, low long, high long, runs long")
    repeated = stored(markers.groupBy("marker").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("runs").alias("runs"))
                      .where("low < high").select("marker", "runs"), "repeated-markers")
    filters = docs.sparkSession.sparkContext.broadcast(
        (filter_bits(repeated), filter_bits(repeated.where(F.col("runs") > PART_RUNS))))

    suffixes = named.mapInArrow(
        partial(suffix_batches, words=words, filters=filters),
        "prefix long, doc_id long, row_hash long, place long, n long, text binary, alone boolean")
    passage = F.when(F.col("alone"), F.xxhash64("text"))
    suffixes = stored(suffixes.select("prefix", "doc_id", "row_hash", "place", "n", passage.alias("passage"),
                                      F.when(~F.col("alone"), F.col("text")).alias("text")), "suffixes")
    below = suffixes.where("passage is null").repartition("prefix").sortWithinPartitions("prefix").mapInArrow(
        partial(repeated_leaves, words=words), "doc_id long, row_hash long, place long, n long")
    alone = suffixes.where("passage is not null").select("prefix", "passage", "doc_id", "row_hash", "place", "n")
    owners = stored(alone.groupBy("prefix", "passage").agg(F.min("doc_id").alias("owner")), "passage-owners")
    later = alone.join(owners, ["prefix", "passage"]).where("doc_id > owner").select("doc_id", "row_hash", "place", "n")
    by_row = below.unionByName(later).groupBy("doc_id", "row_hash").agg(F.collect_set(F.struct("place", "n")).alias("repeats"))
    return rows.join(by_row, ["doc_id", "row_hash"], "left").select("doc_id", "text", "repeats").mapInArrow(
        partial(cut_batches, words=words), "doc_id long, text string, n_words long, n_removed long")


def first_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document what 13 words or more repeat of an earlier one, and sum up what is left."""
    return without_repeats(table(spark, tables_dir, "documents"), words=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
