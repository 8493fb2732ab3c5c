"""Text quality by pairwise ranking: a Bradley-Terry model over signs of junk, with a threshold from score quantiles.

Each preference pair is an accepted and a rejected document. The chance that the first wins is the logistic
function of the difference of their strengths, which are linear in the signs, so learning is a logistic loss on
differences of signs. The threshold is the strength below which the share of rejected labels lies.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from pricebook.llm.common import bounded_sample, free_other_stages, stored, table

SAMPLE_LABELS = 20_000
PAIRS_EACH = 8
THRESHOLD = 0.3
SIGNS = ("upper case", "symbols", "exclamations", "digits", "repeated words", "repeated lines", "control characters")


def byte_class(characters: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(characters, np.uint8), minlength=256).astype(bool)


CLASSES = np.stack([
    byte_class(bytes(range(65, 91))), byte_class(b"#$%&*+/<=>@[\\]^_`{|}~"), byte_class(b"!"), byte_class(b"0123456789"),
    byte_class(bytes([*range(9), *range(14, 32), 127])), byte_class(bytes([*range(65, 91), *range(97, 123)]))])


def signs_of_junk(text: str | None) -> list[float]:
    """Shares from 0 to 1, in the order of SIGNS, over the whole text; all 0 for null and empty texts."""
    data = (text or "").encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if len(line) > 20]
    size = max(1, len(data) - len(words))
    upper, symbols, marks, digits, control, letters = (CLASSES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)).tolist()
    repeated = max(0, sum(map(eq, words, words[1:])) - 1) / (len(words) + 20)  # one "that that" is no sign
    return [upper / max(1, letters) if letters > 10 else 0.0, symbols / size, marks / size, digits / size, repeated,
            1 - len(set(lines)) / len(lines) if lines else 0.0, control / size]


@F.arrow_udf(ArrayType(DoubleType()))
def junk_signs(texts: pa.Array) -> pa.Array:
    free_other_stages()
    return pa.array([signs_of_junk(text.as_py()) for text in texts], pa.list_(pa.float64()))


def saturate(signs: np.ndarray) -> np.ndarray:
    """Small shares count in proportion, large ones level off: a tenth of a text is plain enough."""
    return np.minimum(signs * 10, 1)


def fit_ranking(good: np.ndarray, bad: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights that minimise the logistic loss over pairs of a good and a bad row, by Newton's method."""
    rng = np.random.default_rng(1)
    pairs = max(len(good), len(bad)) * PAIRS_EACH
    gaps = good[rng.integers(len(good), size=pairs)] - bad[rng.integers(len(bad), size=pairs)]
    weights = np.zeros(good.shape[1])
    for _ in range(25):
        lost = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        slope = penalty * weights - gaps.T @ lost / pairs
        curve = gaps.T @ (gaps * (lost * (1 - lost))[:, None]) / pairs + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def picked_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from: at most SAMPLE_LABELS, picked by a hash of their doc_id."""
    return bounded_sample(labels.where("doc_id is not null and quality in (0, 1)"), "doc_id", SAMPLE_LABELS)


def learn_scores(signs: DataFrame, picked: DataFrame) -> Callable[[Column], Column]:
    """A score expression over ``signs`` (doc_id, signs), learned from ``picked`` labels (doc_id, quality: 1 accepted, 0 rejected).

    The score is 0.3 at the threshold. If either label is missing, every document scores 0.5.
    """
    rows = picked.join(signs, "doc_id").select("signs", "quality", "doc_id").toPandas().sort_values(["doc_id", "quality"])
    if rows.quality.nunique() < 2:
        return lambda signs: F.lit(0.5)
    values, accepted = saturate(np.stack(rows.signs)), rows.quality.to_numpy() == 1
    weights = fit_ranking(values[accepted], values[~accepted])
    strengths = values @ weights
    # Between the last strength of the rejected share and the next higher one.
    cut = np.quantile(strengths, (~accepted).mean())
    higher, lower = strengths[strengths > cut], strengths[strengths <= cut]
    cut = (lower.max() + higher.min()) / 2 if len(higher) and len(lower) else cut
    base = float(np.log(THRESHOLD / (1 - THRESHOLD)) - cut)

    def score(signs: Column) -> Column:
        strength = sum((F.least(signs[i] * 10, F.lit(1.0)) * float(w) for i, w in enumerate(weights)), F.lit(base))
        return 1 / (1 + F.exp(-strength))

    return score


def document_signs(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), junk_signs(F.col("text").cast("string")).alias("signs"))


def held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    Labels of held-out documents (a fifth, by the checksum of their id) are never learned from. Null and empty
    texts show no signs of junk and score by that. Repeated rows score alike; a null doc_id is not held out.
    """
    signs = stored(document_signs(docs), "junk-signs")
    score = learn_scores(signs, picked_labels(labels.where(~held_out())))(F.col("signs"))
    return signs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score"),
                        (score >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the stored labels."""
    return quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score at least the threshold; all columns stay.

    The few labels to learn from are picked first and sent to the documents, so that no text is shuffled.
    """
    picked = stored(picked_labels(table(spark, tables_dir, "labels").where(~held_out())), "picked-labels")
    labelled = docs.join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi")
    score = learn_scores(stored(document_signs(labelled), "labelled-signs"), picked)
    return docs.where(score(junk_signs(docs["text"].cast("string"))) >= THRESHOLD)
