"""Language of a text from several kinds of evidence, combined by Bayes' rule.

    text       likelihood of its byte pairs in each language
    declared   how often texts of each language carry that declaration (a page's lang attribute)
    suffix     how often texts of each language lie under that address suffix (.de, .org)
    host       what else the host publishes, smoothed by its domain, and that by all texts

The last three are learned from the texts at hand by grouped sums of the text evidence, so a declaration that
is often wrong, or a suffix that says nothing, counts for little.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from pricebook.llm.common import free_other_stages, stored, table, text_slices

SAMPLE_TEXTS = 2000  # of each language
COMMON_PAIRS = 1000  # weight of the pairs of all languages in each model, so that a few texts make a fair one
TEXT_WEIGHT = 0.25  # neighbouring byte pairs overlap, so they count for less than independent evidence
SMOOTHING = 20.0
SURE = 0.9
NOT_TEXT = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)
LETTER = re.compile(r"[^\W\d_]")


def byte_pairs(text: str) -> np.ndarray:
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.int32)
    return data[:-1] * 256 + data[1:]


def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        counts: dict[str, np.ndarray] = {}
        for text, lang in zip(rows["text"].to_pylist(), rows["lang"].to_pylist()):
            counts.setdefault(lang, np.zeros(1 << 16, np.int64))
            counts[lang] += np.bincount(byte_pairs(text), minlength=1 << 16)
        for lang, seen in counts.items():
            pairs = np.flatnonzero(seen)
            yield pa.record_batch([pa.array([lang] * len(pairs), pa.string()), pa.array(pairs), pa.array(seen[pairs])],
                                  ["lang", "pair", "n"])


def learn_languages(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of all rows (doc_id, text, lang), and for each the log probability of every byte pair.

    A model is learned from all texts of its language, or from about SAMPLE_TEXTS if there are more. Only a language
    whose texts hold no byte pair has none.
    """
    pick = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40))
    rows = texts.where("text is not null and lang is not null").select("text", "lang", pick.alias("pick"))
    pairs = F.length(F.encode("text", "UTF-8")) > 1
    known = stored(rows.where(pairs).groupBy("lang").agg(F.count("*").alias("texts"), F.min("pick").alias("least")), "languages")
    share = F.least(F.lit(1.0), F.lit(float(SAMPLE_TEXTS)) / F.col("texts"))
    sample = rows.where(pairs).join(F.broadcast(known), "lang").where(  # one row a language
        F.col("pick") <= F.greatest("least", (share * (1 << 40)).cast("long")))
    seen = sample.select("text", "lang").mapInArrow(count_pairs, "lang string, pair long, n long").groupBy("lang", "pair").agg(
        F.sum("n").alias("n")).toArrow()
    names = sorted(set(seen["lang"].to_pylist()))
    places = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(names), 1 << 16))
    counts[[places[lang] for lang in seen["lang"].to_pylist()], seen["pair"].to_numpy()] = seen["n"].to_numpy()
    common = (counts.sum(axis=0) + 1) / (counts.sum() + (1 << 16))
    return names, np.log((counts + COMMON_PAIRS * common) / (counts.sum(axis=1, keepdims=True) + COMMON_PAIRS)).astype(np.float32)


def text_evidence(names: list[str], pairs: np.ndarray, markup: bool) -> object:
    """A column function: the log likelihood of a whole text in each language, null if it has no letters."""
    @F.arrow_udf(ArrayType(DoubleType()))
    def evidence(texts: pa.Array) -> pa.Array:
        free_other_stages()
        out = []
        for value in texts:
            text = value.as_py() or ""
            text = html.unescape(NOT_TEXT.sub(" ", text)) if markup else text
            if not LETTER.search(text):
                out.append(None)
                continue
            seen = byte_pairs(text)
            scores = np.array([p[seen].sum(dtype=float) for p in pairs]) * TEXT_WEIGHT
            out.append(scores - scores.max())
        return pa.array(out, pa.list_(pa.float64()))

    return evidence


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once a row however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def shares(logs: Column) -> Column:
    """Probabilities from log weights."""
    def divided(weights: Column) -> Column:
        return bound(total(weights), lambda whole: F.transform(weights, lambda x: x / whole))

    return bound(logs, lambda own: bound(F.array_max(own), lambda top: bound(F.transform(own, lambda x: F.exp(x - top)), divided)))


def fuse(rows: DataFrame, names: list[str]) -> DataFrame:
    """Add language and probability to stored rows (declared, suffix, domain, host, evidence; all may be null).

    Every kind of evidence leaves a text's own share out. Without letters a text is judged by the rest alone;
    without any evidence it gets the commonest language of all texts.
    """
    n = len(names)
    flat = F.array(*(F.lit(0.0) for _ in names))
    rows = rows.withColumn("own", F.when(F.col("evidence").isNotNull(), shares(F.coalesce("evidence", flat))).otherwise(flat))
    sums = [F.sum(F.col("own")[i]).alias(f"s{i}") for i in range(n)]

    def totals(key: str) -> DataFrame:
        grouped = rows.where(F.col(key).isNotNull()).groupBy(key).agg(*sums)
        return stored(grouped.select(key, F.array(*(f"s{i}" for i in range(n))).alias(f"{key}_sums")), f"language-by-{key}")

    overall = [float(x or 0) for x in rows.agg(*sums).first()]
    for key in ("declared", "suffix", "domain", "host"):
        rows = rows.join(totals(key), key, "left")

    def with_others(key: str, use: Callable[[Column, Column], Column]) -> Column:
        """Use what the other texts with this value add up to, for each language and in all."""
        left = F.zip_with(F.coalesce(f"{key}_sums", flat), "own", lambda x, own: F.greatest(x - own, F.lit(0.0)))
        return bound(left, lambda others: bound(total(others), lambda seen: use(others, seen)))

    def smoothed(key: str, prior: Column) -> Column:
        return with_others(key, lambda others, seen: F.zip_with(
            others, prior, lambda x, p: (x + SMOOTHING * p) / (seen + SMOOTHING)))

    def likelihood(key: str) -> Column:
        # The share of each language's texts with this value, against the share of all texts.
        return with_others(key, lambda others, seen: F.zip_with(
            others, F.array(*map(F.lit, overall)),
            lambda x, texts: F.log((x + 1) / (texts + n)) - F.log((seen + n) / (sum(overall) + n * n))))

    prior = F.array(*(F.lit((x + 1) / (sum(overall) + n)) for x in overall))
    for key in ("domain", "host"):
        prior = smoothed(key, prior)
    logs = F.zip_with(prior, F.coalesce("evidence", flat), lambda p, e: F.log(p) + e)
    for key in ("declared", "suffix"):
        logs = F.zip_with(logs, likelihood(key), lambda a, b: a + b)
    chances = shares(logs)
    best = F.array_max("chances")
    return rows.withColumn("chances", chances).withColumn("probability", best).withColumn(
        "language", F.get(F.array(*(F.lit(x) for x in names)), (F.array_position("chances", best) - 1).cast("int")))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, declared, host, language and probability of every page.

    The language models are learned from the documents' texts; no page is left out. A page without text, address
    or declaration is judged by what it has.
    """
    documents, pages = table(spark, tables_dir, "documents"), table(spark, tables_dir, "pages")
    names, pairs = learn_languages(documents)
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z]+)", 1))
    rows = pages.select(
        "page_id", F.nullif(declared, F.lit("")).alias("declared"), F.nullif(host, F.lit("")).alias("host"),
        text_evidence(names, pairs, markup=True)(F.col("html")).alias("evidence"))
    rows = rows.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("domain", F.substring_index("host", ".", -2))
    return fuse(stored(rows, "language-evidence"), names).select("page_id", "declared", "host", "language", "probability")


def drop_wrong_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the language that ``lang`` declares; all columns stay.

    A document goes if another language is surely (SURE) its own, or if it has no letter. ``source`` stands for
    the host. Without ``lang``, or with one that has no model, any language will do.
    """
    known = table(spark, tables_dir, "documents")
    names, pairs = learn_languages(known)
    if not names:
        return docs
    evidence = text_evidence(names, pairs, markup=False)
    none = F.lit(None).cast("string")
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.col("lang").alias("declared"), F.col("source").alias("host"),
        none.alias("suffix"), none.alias("domain"), evidence(F.col("text")).alias("evidence"))
    judged = fuse(stored(rows, "language-evidence"), names)
    wrong = F.col("declared").isin(names) & (F.col("language") != F.col("declared")) & (F.col("probability") >= SURE)
    rejected = judged.where(F.col("evidence").isNull() | F.coalesce(wrong, F.lit(False)))
    rejected = stored(rejected.select(F.col("doc_id").alias("rejected_id"), "text_key", F.col("declared").alias("rejected_lang"))
                      .distinct(), "wrong-language")
    same = (docs["doc_id"].eqNullSafe(rejected["rejected_id"]) & (F.xxhash64(docs["text"]) == rejected["text_key"])
            & docs["lang"].eqNullSafe(rejected["rejected_lang"]))
    return docs.join(rejected, same, "left_anti")
