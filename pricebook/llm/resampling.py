"""Importance resampling: draw the documents whose words are most like those of a target.

A feature is a run of consecutive words. Features are hashed into buckets, and a bucket's gain says how much more
frequent it is in the target than in the documents. A document scores the sum of its gains plus random noise of
the Gumbel distribution; the highest scores are a draw without replacement, weighted by likeness.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.llm.common import stored, table, text_slices

#: For each byte of UTF-8: A-Z lower-cased; digits, letters and all bytes of other characters kept; the rest blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def feature_hashes(text: str | None, longest: int) -> tuple[int, list[int]]:
    """Number of words, and the CRC-32 of every run of up to ``longest`` words joined by one space."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    runs = list(map(crc32, words))
    hashes = runs[:]
    for n in range(1, longest):
        runs = list(map(crc32, [b" " + word for word in words[n:]], runs))
        hashes += runs
    return len(words), hashes


def bucket_batches(batches: Iterable[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(buckets, np.int64)
    for rows in text_slices(batches):
        counts: Counter[int] = Counter()
        for text in rows["text"].to_pylist():
            counts.update(feature_hashes(text, longest)[1])
        hashes = np.fromiter(counts.keys(), np.int64, len(counts))
        np.add.at(totals, hashes % buckets, np.fromiter(counts.values(), np.int64, len(counts)))
    found = np.flatnonzero(totals)
    yield pa.record_batch([pa.array(found), pa.array(totals[found])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Occurrences of all features in each bucket; the driver gets one number a bucket, however many texts there are."""
    rows = texts.select(F.col("text").cast("string")).mapInArrow(
        partial(bucket_batches, longest=longest, buckets=buckets), "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its smoothed frequency in the target over that in the source."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weight_batches(batches: Iterable[pa.RecordBatch], longest: int, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        found = []
        for text in rows["text"].to_pylist():
            n_words, hashes = feature_hashes(text, longest)
            found.append((n_words, len(hashes), int(gains[np.array(hashes, np.int64) % len(gains)].sum())))
        yield pa.record_batch([rows["doc_id"], *(pa.array(c, pa.int64()) for c in zip(*found))],
                              ["doc_id", "n_words", "n_features", "weight"])


def importance_ranks(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000, percent: int = 10,
                     least_words: int = 20, seed: int = 2024) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank.

    Of the N documents with at least ``least_words`` words, the N * percent / 100 with the highest scores are drawn
    and ranked from 1, ties to the smaller doc_id; all others have no rank. The noise depends on ``seed`` and
    doc_id alone, so a draw can be repeated. Null and empty texts have no features and weigh 0; rows without doc_id
    have no score and are never drawn; rows that repeat a doc_id are drawn each for itself. Without a target
    text, all gains follow from the documents alone.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    gains = bucket_gains(bucket_counts(rows, longest, buckets), bucket_counts(target, longest, buckets))
    weights = rows.mapInArrow(partial(weight_batches, longest=longest, gains=gains),
                              "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = stored(weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")

    drawable = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    order = [F.desc("score"), F.asc("doc_id")]
    # The place of a row is its partition's number, shifted by 33 bits, and the row's number in the partition.
    placed = stored(scored.where(drawable).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "sorted-scores")
    part = F.shiftright("place", 33)
    parts = placed.groupBy(part.alias("part")).count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))  # a row a partition
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    drawn = placed.count() * percent // 100
    ranked = placed.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", F.when(rank <= drawn, rank))
    others = scored.where(~drawable).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(others.select(columns))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those that use words as the benchmark texts do."""
    return importance_ranks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), longest=1)
