"""How the sources of each language differ in their use of words.

The counts of a source are the leaves of a segment tree over the terms. Trees are built from the leaves up, and
equal subtrees are one node, within a tree and between trees. To compare two sources, both trees are walked
from the roots down at once; a pair of nodes met several times is followed once, with the number of times.
At the leaves only different pairs of counts are left to be priced.

Terms are dealt into blocks, so that a task holds one subtree of each source, and the blocks' prices are added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.llm.common import sized, stored, table, text_bytes, text_slices

#: For each byte of UTF-8: A-Z lower-cased; letters and all bytes of other characters kept; the rest blank.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
COUNTED_BYTES = 16 << 20
BLOCK_CELLS = 1 << 20
SCALE = 1_000_000_000


def term_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents that have it, per language and source of a slice of texts."""
    for rows in text_slices(batches, most=COUNTED_BYTES):
        data, offsets = text_bytes(rows["text"])
        blanked = pa.py_buffer(data.translate(TERM_BYTES))
        texts = pa.Array.from_buffers(pa.string(), len(rows), [None, pa.py_buffer(offsets.astype(np.int32)), blanked])
        lists = pc.ascii_split_whitespace(texts)
        terms = lists.flatten().dictionary_encode()
        codes = terms.indices.to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy())
        size = max(1, len(terms.dictionary))
        langs, sources = (rows[c].dictionary_encode() for c in ("lang", "source"))
        of_doc = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        in_docs, occurrences = np.unique(doc * size + codes, return_counts=True)
        found, at, n_docs = np.unique(of_doc[in_docs // size] * size + in_docs % size, return_inverse=True, return_counts=True)
        counts = np.zeros(len(found), np.int64)
        np.add.at(counts, at, occurrences)
        term = terms.dictionary.take(pa.array(found % size))
        lang = langs.dictionary.take(pa.array(found // size // len(sources.dictionary)))
        source = sources.dictionary.take(pa.array(found // size % len(sources.dictionary)))
        real = pc.not_equal(term, "")
        yield pa.record_batch([lang, source, term, pa.array(counts), pa.array(n_docs)],
                              ["lang", "source", "term", "n", "docs"]).filter(real)


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Segment trees over the columns of ``counts``, one per row, with equal nodes shared.

    Returns the distinct counts (leaves), the root of each row, and for each level from the leaves up the two
    children of every node. Rows are padded with -1 to a power of two.
    """
    width = 1 << max(0, counts.shape[1] - 1).bit_length()
    padded = np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1)
    leaves, nodes = np.unique(padded, return_inverse=True)
    nodes, levels = nodes.reshape(padded.shape), []
    while nodes.shape[1] > 1:
        below = int(nodes.max()) + 1
        pairs, ids = np.unique(nodes[:, ::2] * below + nodes[:, 1::2], return_inverse=True)
        levels.append(np.stack([pairs // below, pairs % below]))
        nodes = ids.reshape(len(nodes), -1)
    return leaves, nodes[:, 0], levels


def leaf_pairs(one: int, others: np.ndarray, roots: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Walk the tree of ``one`` together with each of ``others``: other, both leaves, and how often they meet."""
    other, a, b, times = others, np.full(len(others), roots[one]), roots[others], np.ones(len(others), np.int64)
    for children in reversed(levels):
        a, b = np.concatenate(children[:, a]), np.concatenate(children[:, b])
        other, times = np.tile(other, 2), np.tile(times, 2)
        span_a, span_b = int(a.max()) + 1, int(b.max()) + 1
        met, at = np.unique((other * span_a + a) * span_b + b, return_inverse=True)
        merged = np.zeros(len(met), np.int64)
        np.add.at(merged, at, times)
        other, a, b, times = met // span_b // span_a, met // span_b % span_a, met % span_b, merged
    return other, a, b, times


def shares(counts: np.ndarray, total: int, n_terms: int) -> np.ndarray:
    """Smoothed share of each count in ``total``, in billionths and at least 1; exact for totals of any size."""
    return np.array([1 + SCALE * (c + 1) // (total + n_terms) for c in counts.tolist()], np.int64)


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare_block(rows: pa.Table, top: int) -> pa.Table:
    """Prices of all pairs of sources over one block of terms, and the terms that each source uses most beyond its language.

    Rows without term name the sources, each with its total count in ``n``.
    """
    is_source = pc.is_null(rows["term"])
    named, used = rows.filter(is_source).sort_by("source"), rows.filter(pc.invert(is_source))
    sources, totals, n_terms = named["source"].combine_chunks(), named["n"].to_pylist(), named["n_terms"][0].as_py()
    terms = used["term"].combine_chunks().unique().sort()
    counts = np.zeros((len(sources), len(terms)), np.int64)
    counts[pc.index_in(used["source"], sources).to_numpy(), pc.index_in(used["term"], terms).to_numpy()] = used["n"].to_numpy()
    found = [(np.empty(0, np.int64), pa.array([], pa.string()), np.empty(0, np.int64), "pair")]

    if len(terms):
        in_all, in_lang = np.unique(counts.sum(axis=0), return_inverse=True)
        usual = shares(in_all, sum(totals), n_terms)[in_lang]
        for one, total in enumerate(totals):
            at = np.flatnonzero(counts[one])
            own, code = np.unique(counts[one, at], return_inverse=True)
            p = shares(own, total, n_terms)[code]
            at, p = at[p > usual[at]], p[p > usual[at]]
            value = gaps(p, usual[at])
            first = np.lexsort((at, -value))[:top]
            found.append((np.full(len(first), one), terms.take(pa.array(at[first])), value[first], "term"))

    leaves, roots, levels = shared_trees(counts[:, np.lexsort(counts)] if len(terms) else np.full((len(sources), 1), -1))
    priced = np.stack([shares(np.maximum(leaves, 0), total, max(1, n_terms)) for total in totals])
    for one in range(len(sources) - 1):
        others = np.arange(one + 1, len(sources))
        other, a, b, times = leaf_pairs(one, others, roots, levels)
        p, q, times = priced[one, a], priced[other, b], np.where(leaves[a] < 0, 0, times)
        there, back = np.zeros(len(sources), np.int64), np.zeros(len(sources), np.int64)
        np.add.at(there, other, times * gaps(p, q))
        np.add.at(back, other, times * gaps(q, p))
        found.append((np.full(len(others), one), sources.take(pa.array(others)), there[others], "pair"))
        found.append((others, sources.take(pa.array(np.full(len(others), one))), back[others], "pair"))

    at = np.concatenate([f[0] for f in found])
    return pa.table({
        "lang": pa.array([rows["lang"][0].as_py()] * len(at), pa.string()), "source": sources.take(pa.array(at)),
        "part": pa.array([f[3] for f in found for _ in range(len(f[0]))], pa.string()),
        "item": pa.concat_arrays([f[1] for f in found]), "value": pa.array(np.concatenate([f[2] for f in found]))})


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Per language and source: its distance to every other source, and the terms that set it apart.

    Terms are runs of letters, A-Z lower-cased, that at least ``least_docs`` documents of the language have. Each
    source gives each term a smoothed share p in billionths; the distance to a source with shares q is the sum of
    (p - q)**2 / q, rounded down term by term. Part ``pair`` ranks the other sources by it. Part ``term`` ranks
    the ``top`` terms used more than in the whole language by their own gap. Ties go to the smaller item.

    Null lang, source or text counts as empty. Repeated rows count each. Sources without any kept term still
    take part; a language with a single source has no pairs.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = rows.mapInArrow(term_batches, "lang string, source string, term string, n long, docs long")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    kept = stored(by_source.select("lang", "source", "term", "n", F.sum("docs").over(of_term).alias("docs"),
                                   (F.min("source").over(of_term) == F.col("source")).cast("long").alias("first"))
                  .where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.sum("first").alias("first"))
    of_lang = Window.partitionBy("lang")
    n_terms = F.coalesce(F.sum("first").over(of_lang), F.lit(0))
    sources = stored(rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("n", F.lit(0)).alias("n"), n_terms.alias("n_terms"),
        F.greatest(F.lit(1), F.ceil(n_terms * F.count("*").over(of_lang) / BLOCK_CELLS)).alias("blocks")), "term-sources")

    blocks = stored(sources.select("lang", "blocks").distinct(), "term-blocks")
    dealt = kept.join(sized(blocks, 64), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "n", F.lit(0).cast("long").alias("n_terms"))
    present = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                             "source", F.lit(None).cast("string").alias("term"), "n", "n_terms")

    def compare(block: pa.Table) -> pa.Table:
        return compare_block(block, top)

    priced = stored(dealt.unionByName(present).groupBy("lang", "block").applyInArrow(
        compare, "lang string, source string, part string, item string, value long"), "term-prices")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = priced.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = priced.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(terms)


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return source_divergence(table(spark, tables_dir, "documents"))
