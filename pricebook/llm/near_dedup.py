"""Near-duplicate documents: MinHash with tensored banding, then exact comparison of shingle sets.

A banding table needs a key of several minhashes, and many tables are needed to miss nothing. Instead of fresh
minhashes for each table, two small collections of half keys are computed, and every pair of a half key from
the first with one from the second is the key of a table: HALF_KEYS ** 2 tables from 2 * HALF_KEYS half keys.

1.  Documents with the same shingle set are one node from here on, so copies cost nothing more.
2.  Nodes that share a table key and look alike by their sketches are gathered into families.
3.  Within a family all links are found on the full sets. A family is read in blocks; no pair is written out.

Neither a bucket nor a family has to fit into one task. Texts of a large bucket are dealt into chunks, and what each
chunk finds to differ is compared across them. A large family's blocks are joined by a few texts that all of them
compare with; only texts outside the family's largest group then meet the texts of the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.common import drop_copies, sized, stored, table, text_slices
from pricebook.llm.components import connected_components

HALF_KEYS = 8
HALF_KEY_HASHES = 2
CHECK_HASHES = 32
ALIKE = 0.55
ALIKE_LEADERS = 0.3
CHUNK_ROWS = 4096
SHARED_TEXTS = 64
BLOCK_SHINGLES = 4 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, 2 * HALF_KEYS * HALF_KEY_HASHES + CHECK_HASHES)).astype(np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * GOLDEN
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one text after the other, and how many each text has.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text with fewer than ``width`` words
    has its whole sequence as one shingle; without words it has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False))
    words, codes = hashes[coded.indices.to_numpy()], coded.indices.to_numpy()
    doc = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    real = codes != (coded.dictionary.index("").as_py() if len(coded.dictionary) else -1)
    words, doc = words[real], doc[real]
    counts = np.bincount(doc, minlength=len(lists))
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    n = max(0, len(words) - width + 1)
    whole = np.zeros(n, np.uint64)
    for place in range(width):
        whole = mix(whole + words[place: place + n])
    inside = doc[:n] == doc[width - 1: width - 1 + n]
    parts, owners = [whole[inside]], [doc[:n][inside]]
    for i in short.tolist():
        value = np.array([counts[i]], np.uint64)
        for word in words[ends[i] - counts[i]: ends[i]]:
            value = mix(value + word)
        parts.append(value)
        owners.append(np.array([i]))
    shingles, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(lists))


def sketch_batches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per text: set size, a 128-bit key of the set, the half keys of both collections, and one byte per minhash."""
    half = HALF_KEYS * HALF_KEY_HASHES
    for rows in text_slices(batches):
        shingles, sizes = shingle_sets(rows["text"], width)
        full = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[full]
        least = np.zeros((len(sizes), SEEDS.shape[1]), np.uint64)
        sums = np.zeros((len(sizes), 2), np.uint64)
        if len(full):
            for i, (shift, factor) in enumerate(SEEDS.T):
                least[full, i] = np.minimum.reduceat((shingles ^ shift) * (factor | np.uint64(1)), starts)
            sums[full] = np.stack([np.add.reduceat(mix(shingles + s), starts) for s in SEEDS[0, :2]], axis=1)
        mixed = mix(least)
        pairs = mixed[:, : 2 * half].reshape(len(sizes), 2 * HALF_KEYS, HALF_KEY_HASHES)
        keys = np.zeros(pairs.shape[:2], np.uint64)
        for i in range(HALF_KEY_HASHES):
            keys = mix(keys + pairs[:, :, i])
        keys = keys.view(np.int64)

        def lists(values: np.ndarray) -> pa.Array:
            return pa.FixedSizeListArray.from_arrays(np.ascontiguousarray(values).ravel(), HALF_KEYS).cast(pa.list_(pa.int64()))

        marks = (mixed >> np.uint64(56)).astype(np.uint8)
        yield pa.record_batch(
            [rows["doc_id"], pa.array(sizes), pa.array([s.tobytes() for s in sums], pa.binary()),
             lists(keys[:, :HALF_KEYS]), lists(keys[:, HALF_KEYS:]), pa.array([m.tobytes() for m in marks], pa.binary())],
            ["doc_id", "n_shingles", "set_key", "first_keys", "second_keys", "marks"])


def leaders(batches: Iterable[pa.RecordBatch], least: float = ALIKE) -> Iterator[pa.RecordBatch]:
    """Link the rows of each bucket, which come together, to earlier rows that look alike.

    Rows that look like no leader of their bucket become leaders, so memory holds only texts that differ. A row that
    looks like several is linked to one of each group of leaders, and so joins them: links stay in proportion to rows. Rows
    come in the same order in every bucket, so that buckets with nearly the same rows repeat the same links.
    Leaders of a bucket that is one of several chunks are linked to themselves, for comparison across chunks.
    """
    bucket, leader_ids, leader_marks = None, np.empty(0, np.int64), np.empty((0, SEEDS.shape[1]), np.uint8)
    groups = np.empty(0, np.int64)  # of each leader: the place of one that it is linked with
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets, nodes = batch["bucket"].to_numpy(), batch["node"].to_numpy()
        marks = np.frombuffer(b"".join(batch["marks"].to_pylist()), np.uint8).reshape(len(nodes), -1)
        starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
        first = np.repeat(starts, np.diff(np.r_[starts, len(nodes)]))
        like_first = (marks == marks[first]).mean(axis=1) >= least
        # Most buckets end here. Look closer where a row differs from the first, or the bucket began or ends elsewhere.
        closer = set(np.searchsorted(starts, np.flatnonzero(~like_first), "right") - 1) | {len(starts) - 1}
        closer |= {0} if buckets[0] == bucket else set()
        stops = np.r_[starts[1:], len(nodes)]
        for run in closer:
            if buckets[starts[run]] != bucket or run:  # its first row is a leader, and is compared below
                like_first[starts[run]: stops[run]] = False
        rows, others = [np.flatnonzero(like_first)], [nodes[first[like_first]]]
        for run in sorted(closer):
            if buckets[starts[run]] != bucket:
                bucket, leader_ids, leader_marks, groups = buckets[starts[run]], leader_ids[:0], leader_marks[:0], groups[:0]
            for row in range(starts[run], stops[run]):
                alike = (leader_marks == marks[row]).mean(axis=1) >= least
                if alike.any():
                    joined, one_each = np.unique(groups[alike], return_index=True)
                    others.append(leader_ids[alike][one_each])
                    rows.append(np.full(len(joined), row))
                    if len(joined) > 1:
                        groups[np.isin(groups, joined)] = joined[0]
                else:
                    others.append(nodes[row: row + 1])
                    rows.append(np.array([row]))
                    groups = np.r_[groups, len(groups)]
                    leader_ids, leader_marks = np.r_[leader_ids, nodes[row]], np.r_[leader_marks, marks[row: row + 1]]
        rows, others = np.concatenate(rows), np.concatenate(others)
        wanted = (nodes[rows] != others) | (batch["chunks"].to_numpy()[rows] > 1)
        rows, others = rows[wanted], others[wanted]
        yield pa.record_batch([batch["key"].take(pa.array(rows)), pa.array(nodes[rows]), pa.array(others)], ["key", "a", "b"])


def alike_texts(keys: DataFrame, marks: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that share a table key and look alike; ``keys`` has node and key, ``marks`` node and marks.

    No task reads more than two chunks of a bucket, however many texts share its key.
    """
    def linked(rows: DataFrame, least: float) -> DataFrame:
        return rows.join(marks, "node").select("bucket", "key", "chunks", "node", "marks").repartition("bucket").sortWithinPartitions(
            "bucket", "node").mapInArrow(partial(leaders, least=least), "key long, a long, b long")

    def with_chunks(rows: DataFrame, fewest: int) -> DataFrame:
        counts = rows.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)
        counts = stored(counts.select("key", F.ceil(F.col("n") / CHUNK_ROWS).alias("chunks")), "key-chunks")
        return rows.join(sized(counts, 24), "key").withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks"))

    shared = stored(with_chunks(keys, 2).withColumn("bucket", F.xxhash64("key", "chunk")), "shared-keys")
    found = stored(linked(shared, ALIKE), "alike-texts")
    heads = found.where("a = b").select("key", F.col("a").alias("node")).distinct()
    if heads.isEmpty():
        return found.select("a", "b")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    pairs = with_chunks(heads, 1).withColumn("other", other).select(
        "node", "key", F.lit(1).cast("long").alias("chunks"),
        F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("bucket"))
    return found.unionByName(linked(pairs, ALIKE_LEADERS)).select("a", "b")


def family_links(rows: pa.Table, percent: int) -> pa.Table:
    """Link every node of a block to the smallest node it is connected to by exact similarity.

    A pivot is compared with all others at once. Whatever lies outside the largest component must have been a
    pivot at the end; as any link between two components has such an end, none is missed.
    """
    nodes = rows["node"].to_numpy()
    sets = [np.frombuffer(s, "<u8") for s in rows["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, codes, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts, stops = np.cumsum(sizes) - sizes, np.cumsum(sizes)
    common = np.add.reduceat(spread[codes], starts) / sizes
    labels, waiting, marked = np.arange(len(nodes)), np.ones(len(nodes), bool), np.zeros(len(spread), bool)
    while True:
        outside = waiting & (labels != np.bincount(labels).argmax()) if not waiting.all() else waiting
        if not outside.any():
            break
        pivot = int(np.argmax(np.where(outside, common, -1)))
        waiting[pivot] = False
        own = codes[starts[pivot]: stops[pivot]]
        marked[own] = True
        both = np.add.reduceat(marked[codes].astype(np.int64), starts)
        marked[own] = False
        linked = np.unique(labels[100 * both >= percent * (sizes + sizes[pivot] - both)])
        labels[np.isin(labels, linked)] = linked[0]
    smallest = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(smallest, labels, nodes)
    return pa.table({"a": nodes, "b": smallest[labels]})


def shingle_batches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        shingles, sizes = shingle_sets(rows["text"], width)
        runs = np.split(shingles, np.cumsum(sizes)[:-1])
        yield pa.record_batch([rows["node"], rows["places"], pa.array([r.tobytes() for r in runs], pa.binary())],
                              ["node", "places", "shingles"])


def numbers_below(n: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)


def exact_components(texts: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """node and component for all nodes of ``families`` (node, family, n_shingles) that have a link; ``texts`` has node and text.

    A family's texts are dealt into blocks, and each block is compared in itself and with a few texts that all
    blocks of the family share. Of any link still missing, one end lies outside the family's largest component.
    So only texts outside it are compared with all others.
    """
    def compared(rows: DataFrame) -> DataFrame:
        full = texts.join(sized(rows, 64), "node").select("node", "places", "text").mapInArrow(
            partial(shingle_batches, width=width), "node long, places array<long>, shingles binary")
        return full.select("node", "shingles", F.explode("places").alias("place")).groupBy("place").applyInArrow(
            block_links, "a long, b long")

    def block_links(block: pa.Table) -> pa.Table:
        return family_links(block, percent)

    def with_parts(rows: DataFrame, purpose: str) -> DataFrame:
        parts = rows.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias(purpose))
        return sized(stored(parts, f"family-{purpose}"), 24)

    families = stored(families.join(with_parts(families, "blocks"), "family").withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")), "family-members")
    large = families.where("blocks > 1")
    everywhere = large.where(F.col("block") < SHARED_TEXTS).groupBy("family", "block").agg(F.min("node").alias("node"))
    everywhere = stored(everywhere.select("node", F.lit(True).alias("shared")), "shared-texts")
    all_blocks = F.transform(numbers_below("blocks"), lambda block: F.xxhash64("family", block))
    links = stored(compared(stored(families.join(sized(everywhere, 16), "node", "left").select(
        "node", F.when(F.col("shared"), all_blocks).otherwise(F.array(F.xxhash64("family", "block"))).alias("places")),
        "block-places")), "block-links")
    components = stored(connected_components(links), "block-components")
    if large.isEmpty():
        return components

    large = stored(large.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")), "large-families")
    largest = stored(large.groupBy("family", "component").count().groupBy("family").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest")), "largest-components")
    outside = stored(large.join(sized(largest, 16), "family").where("component <> largest").drop("largest"), "outside-texts")
    if outside.isEmpty():
        return components
    parts = with_parts(outside, "parts")
    every_part = F.transform(numbers_below("parts"), lambda part: F.xxhash64("family", "block", part))
    every_block = F.transform(numbers_below("blocks"), lambda block: F.xxhash64("family", block, F.pmod(F.xxhash64("node"), "parts")))
    places = stored(large.join(parts, "family").select("node", every_part.alias("places")).unionByName(
        outside.join(parts, "family").select("node", every_block.alias("places"))), "outside-places")
    return connected_components(links.unionByName(compared(places)))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingle sets (``width`` words) overlap in at least ``percent`` of their union.
    component_id is the smallest doc_id reachable over links, and that document is kept. Null or empty texts are
    linked with nothing. Rows that repeat a doc_id share its component; a row without doc_id is never kept.
    The exact step decides every link; a link at the threshold reaches it with a probability of 0.999 or more, but
    for texts that only share keys of more than CHUNK_ROWS texts: those are found through texts that resemble both.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(rows.mapInArrow(partial(sketch_batches, width=width),
                                      "doc_id long, n_shingles long, set_key binary, first_keys array<long>, "
                                      "second_keys array<long>, marks binary"), "sketches")
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = stored(named.groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
        *(F.first(c).alias(c) for c in ("first_keys", "second_keys", "marks"))), "distinct-sets")

    firsts = sets.select("node", "second_keys", F.posexplode("first_keys").alias("i", "first"))
    keys = firsts.select("node", "i", "first", F.posexplode("second_keys").alias("j", "second")).select(
        "node", F.xxhash64("i", "first", "j", "second").alias("key"))
    families = connected_components(alike_texts(keys, sets.select("node", "marks"))).withColumnRenamed("component", "family")
    families = stored(families.join(sets.select("node", "n_shingles"), "node"), "families")
    components = exact_components(rows.withColumnRenamed("doc_id", "node"), families, width, percent)

    by_set = stored(sets.select("set_key", "node", "copies").join(components, "node", "left")
                    .where("copies > 1 or component is not null")
                    .select("set_key", F.coalesce("component", "node").alias("component")), "set-components")
    component = F.coalesce("component", "doc_id")
    return sketches.join(sized(by_set, 48), "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are nearly the same, by shingles of four words."""
    return near_duplicates(table(spark, tables_dir, "documents"), width=4)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with one of each near-duplicate group, by shingles of five words.

    Rows without doc_id stay as they are.
    """
    return drop_copies(docs, near_duplicates, "near-copies")
