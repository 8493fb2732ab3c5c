"""Nearest neighbours by inner product with an inverted multi-index.

The two halves of a vector are quantised apart: CENTROIDS centroids for each half make CENTROIDS ** 2 cells.
A query visits the cells in the order of the summed scores of their two centroids, with a heap, until they
hold the wanted share of all vectors, and at least as many as it asks for besides itself. The vectors in those cells are ranked by the exact product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.llm.common import bounded_sample, stored, table

CENTROIDS = 32
SAMPLE_VECTORS = 20_000
VISITED_SHARE = 0.7
ROWS_TOGETHER = 4
BLOCK_VECTORS = 1 << 15
BLOCK_QUERIES = 1 << 14
RESULT = "query_id long, vec_id long, score double"


def k_means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    centroids = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = nearest_centroid(points, centroids)
        for j in np.unique(nearest):
            centroids[j] = points[nearest == j].mean(axis=0)
    return centroids


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids ** 2).sum(axis=1) / 2, axis=1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (doubles), without vectors that are null, zero, or hold a null, NaN or infinite component."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(len(values), -1)


def cells_to_visit(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> list[int]:
    """Cells by falling sum of their centroids' scores, until they hold ``wanted`` vectors."""
    a, b = np.argsort(-first), np.argsort(-second)
    x, y = first[a], second[b]
    heap, cells, found = [(-(x[0] + y[0]), 0, 0)], [], 0
    while heap and found < wanted:
        _, i, j = heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        cells.append(cell)
        found += counts[cell]
        if j + 1 < len(b):
            heappush(heap, (-(x[i] + y[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (-(x[i + 1] + y[0]), i + 1, 0))
    return cells


def best_in_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k best vectors of a block for each query, among the cells that it visits; ties go to the smaller vec_id."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and vectors.num_rows:
        points, ids, cells = as_matrix(vectors["vector"]), vectors["vec_id"].to_numpy(), vectors["cell"].to_numpy()
        asked, query_ids = as_matrix(queries["vector"]), queries["query_id"].to_numpy()
        visits = np.frombuffer(b"".join(queries["visits"].to_pylist()), np.uint8).reshape(len(asked), -1)
        for start in range(0, len(asked), 128):
            scores = asked[start: start + 128] @ points.T
            seen = np.unpackbits(visits[start: start + 128], axis=1)[:, cells].astype(bool)
            scores[~seen | (ids == query_ids[start: start + 128, None])] = -np.inf
            for row, query in enumerate(range(start, start + len(scores))):
                own = scores[row]
                least = np.partition(own, len(own) - k)[len(own) - k] if len(own) > k else -np.inf
                near = np.flatnonzero((own >= least - 1e-9 * max(1, abs(least)) if np.isfinite(least) else own > -np.inf))
                exact = (points[near] * asked[query]).sum(axis=1)  # rounds alike for equal vectors, which a matrix product need not
                best = np.lexsort((ids[near], -exact))[:k]
                out.append((np.full(len(best), query_ids[query]), ids[near][best], exact[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(vectors: DataFrame, is_query: Callable[[DataFrame], object], k: int = 20,
                       share: float = VISITED_SHARE, centroids: int = CENTROIDS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k vectors with the largest inner product for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` gives the condition that marks queries. All vectors but
    the query's own are candidates. Ties go to the smaller vec_id. Vectors that ``usable_vectors`` leaves out,
    or whose length is not the sample's commonest, take no part; of queries that repeat a vec_id the largest is used.
    The codebooks are fitted on at most SAMPLE_VECTORS vectors; every vector is indexed.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    sample = bounded_sample(usable, "vec_id", SAMPLE_VECTORS).toArrow()["vector"].to_pylist()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = [len(v) for v in sample]
    size = max(set(lengths), key=lambda n: (lengths.count(n), n))
    points = np.array([v for v in sample if len(v) == size])
    half = size // 2
    books = [k_means(part, min(centroids, len(points))) for part in (points[:, :half], points[:, half:])]
    wide = len(books[1])

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                own = as_matrix(rows["vector"])
                cell = nearest_centroid(own[:, :half], books[0]) * wide + nearest_centroid(own[:, half:], books[1])
                yield pa.record_batch([*rows.columns, pa.array(cell)], ["vec_id", "vector", "cell"])

    entries = stored(usable.where(F.size("vector") == size).mapInArrow(assign, "vec_id long, vector array<double>, cell long"),
                     "indexed-vectors")
    counts = np.zeros(len(books[0]) * wide, np.int64)
    for cell, n in entries.groupBy("cell").count().collect():  # at most one row a cell
        counts[cell] = n
    groups = np.add.reduceat(counts.reshape(-1, wide).sum(axis=1), np.arange(0, len(books[0]), ROWS_TOGETHER))
    blocks = -(-groups // BLOCK_VECTORS)
    queries = entries.where(is_query(entries)).groupBy(F.col("vec_id").alias("query_id")).agg(F.max("vector").alias("vector"))

    def plan_visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            own, visits, visited = as_matrix(rows["vector"]), [], []
            for x, y in zip(own[:, :half] @ books[0].T, own[:, half:] @ books[1].T):
                marks = np.zeros(len(counts), np.uint8)
                marks[cells_to_visit(x, y, counts, max(share * counts.sum(), k + 1))] = 1
                visits.append(np.packbits(marks).tobytes())
                visited.append(np.unique(np.flatnonzero(marks & (counts > 0)) // (wide * ROWS_TOGETHER)))
            yield pa.record_batch([*rows.columns, pa.array(visits, pa.binary()), pa.array(visited, pa.list_(pa.int64()))],
                                  ["query_id", "vector", "visits", "groups"])

    planned = stored(queries.mapInArrow(plan_visits, "query_id long, vector array<double>, visits binary, groups array<long>"),
                     "planned-queries")
    parts = max(1, -(-planned.count() // BLOCK_QUERIES))
    blocks_of = F.array(*(F.lit(int(n)) for n in blocks))  # one number for every few centroids

    def numbers(count: object) -> object:
        return F.explode(F.sequence(F.lit(0), count - 1))

    asking = (planned.withColumn("group", F.explode("groups")).drop("groups")
              .withColumn("block", numbers(F.get(blocks_of, F.col("group").cast("int"))))
              .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")))
    group = F.floor(F.col("cell") / (wide * ROWS_TOGETHER))
    answering = (entries.withColumn("group", group)
                 .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.get(blocks_of, F.col("group").cast("int"))).cast("int"))
                 .withColumn("part", numbers(F.lit(parts))))
    keys = ["group", "block", "part"]

    def compare(asked: pa.Table, points: pa.Table) -> pa.Table:
        return best_in_block(asked, points, k)

    found = asking.groupBy(*keys).cogroup(answering.groupBy(*keys)).applyInArrow(compare, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(table(spark, tables_dir, "embeddings"), lambda rows: rows.vec_id % 20 == 0)
