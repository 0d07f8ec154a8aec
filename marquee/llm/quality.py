"""Quality scores learned from trusted good documents and unlabelled text.

Labels vouch for good documents; everything else is an unlabelled mixture.  A linear
model on the shape of the text is fitted by the non-negative unbiased risk estimator: the
risk on bad text is the risk on unlabelled text less the share that good documents
contribute, and never less than zero.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.blocks import Words, add_text_columns
from marquee.llm.linear import sigmoid
from marquee.llm.tables import fold, free_name, read_corpus

# One bit for each property of a single token.
_TOKEN_TESTS = [
    re.compile(r"^[^\W\d_]*[^\W\d_][^\w\s]*$"),  # letters, then punctuation at most
    re.compile(r"^\W+$"),  # no letter or digit
    re.compile(r"\d"),  # a digit
    re.compile(r"[^\w\s.,;:'’()\"-]"),  # a sign that prose seldom has
    re.compile(r"([^\w\s])\1"),  # a doubled sign
]
FEATURES = len(_TOKEN_TESTS) + 7


def text_shape(texts: pa.Array) -> np.ndarray:
    """Features of each text: shares of its tokens with certain shapes, and repetition.

    An empty text has only zeros besides the constant.
    """
    words = Words(texts)
    tokens = words.vocabulary.to_pylist()
    flags = np.zeros((len(tokens), len(_TOKEN_TESTS) + 2), dtype=np.float32)
    for i, token in enumerate(tokens):
        flags[i] = [*(t.search(token) is not None for t in _TOKEN_TESTS), token.isupper() and len(token) > 3, len(token)]
    n = np.maximum(words.lengths, 1)
    columns = [words.per_document(flags[:, j][words.codes]) / n for j in range(flags.shape[1])]
    # Roots of the shares: a few odd tokens in a hundred already tell.
    columns = [*map(np.sqrt, columns[:-1]), np.minimum(columns[-1], 30) / 10]
    again = np.zeros(len(words.codes), dtype=np.float32)
    again[1:] = words.codes[1:] == words.codes[:-1]
    owner = np.repeat(np.arange(len(n), dtype=np.int64), words.lengths)
    if len(again):
        again[words.starts[:-1][words.lengths > 0]] = 0
    pairs = np.sort(owner * max(1, len(tokens)) + words.codes)
    fresh = np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)]
    distinct = np.bincount(pairs[fresh] // max(1, len(tokens)), minlength=len(n))
    columns += [
        np.sqrt(words.per_document(again) / n),
        # Expected distinct tokens grow more slowly than the text; this ratio hardly depends on length.
        np.log1p(distinct) / np.log1p(n),
        np.log1p(words.lengths) / 10,
        (words.lengths == 0).astype(float),
        np.ones(len(n)),
    ]
    return np.column_stack(columns).astype(np.float64)


@dataclass
class QualityModel:
    weights: np.ndarray
    prior: float


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05
) -> np.ndarray:
    """Weights of the least non-negative unbiased risk met under the logistic loss."""
    spread = np.maximum(unlabelled.std(axis=0), 1e-3)
    spread[-1] = 1
    p, u = positive / spread, unlabelled / spread
    w = np.zeros(p.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    best, least = w.copy(), np.inf
    for step in range(1, steps + 1):
        at_p, at_u = sigmoid(p @ w), sigmoid(u @ w)
        bad = -np.log(1 - at_u + 1e-12).mean() + prior * np.log(1 - at_p + 1e-12).mean()
        risk = max(bad, 0) - prior * np.log(at_p + 1e-12).mean() + 5e-4 * (w @ w)
        if risk < least:
            best, least = w.copy(), risk
        bad_slope = u.T @ at_u / len(u) - prior * (p.T @ at_p) / len(p)
        good_slope = -prior * (p.T @ (1 - at_p)) / len(p)
        # Where the estimated risk on bad text turns negative, the model fits noise: step back.
        slope = (good_slope + bad_slope if bad >= 0 else -bad_slope) + 1e-3 * w
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return best / spread


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Fit on at most ``max_rows`` trusted and ``max_rows`` unlabelled documents.

    Trusted documents carry label 1 in a training fold.  The unlabelled ones are any
    documents of the training folds.  The class prior is the share of label 1 among the
    labelled rows of the training folds.  Without trusted documents every score is 0.5.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & (fold() != 0)).select("doc_id", "quality")
    share = marked.agg(F.avg("quality"), F.count_if(F.col("quality") == 1)).first()
    if not share[1]:
        return QualityModel(np.zeros(FEATURES), 0.5)

    def first(ids: DataFrame) -> DataFrame:
        # Ids whose hash is above this share of all hashes are hardly ever among the first ones,
        # so only about twice as many as are taken leave their partitions to be put in order.
        share = min(1.0, 2 * max_rows / max(1, ids.count()))
        place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
        near = ids.where(place <= F.lit(min(2**63 - 1, int(share * 2**63))))
        return near.orderBy(place, "doc_id").limit(max_rows)

    trusted = first(marked.where("quality = 1").select("doc_id")).withColumn("trusted", F.lit(True))
    others = first(docs.where(fold() != 0).select("doc_id")).withColumn("trusted", F.lit(False))
    chosen = docs.select("doc_id", "text").join(F.broadcast(trusted.union(others)), "doc_id")
    rows = shape_column(chosen, ["trusted"]).toArrow()
    x = np.array(rows["shape"].combine_chunks().flatten()).reshape(-1, FEATURES)
    good = rows["trusted"].to_numpy()
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES), 0.5)
    prior = min(float(share[0]), 0.99)
    weights = fit_positive_unlabelled(x[good], x[~good], prior)
    # Partly spoiled texts lie between the two kinds.  Trusted ones bound the good side: the
    # constant is lowered until the least of a thousand of them is only fairly sure to be good.
    weights[-1] += min(0.0, 1.0 - float(np.quantile(x[good] @ weights, 0.001)))
    return QualityModel(weights, prior)


def shape_column(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and the feature vector ``shape`` of each text."""

    def make():
        return lambda texts: [pa.FixedSizeListArray.from_arrays(pa.array(text_shape(texts).ravel()), FEATURES).cast(pa.list_(pa.float64()))]

    return add_text_columns(docs, "text", make, [T.StructField("shape", T.ArrayType(T.DoubleType()))], keep)


def score_columns(
    docs: DataFrame, model: QualityModel, keep: list[str] | None = None, name: str = "quality_score"
) -> DataFrame:
    """``docs`` with a score from 0 to 1 in column ``name``; null texts count as empty.

    Input columns are kept; one already named like the new column is replaced.
    """
    weights = model.weights

    def make():
        return lambda texts: [sigmoid(text_shape(texts) @ weights)]

    return add_text_columns(docs, "text", make, [T.StructField(name, T.DoubleType())], keep)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Documents that score ``threshold`` or more, with their own columns."""
    score = free_name(docs, "quality_score")
    scored = score_columns(docs, fit_quality(docs, labels), name=score)
    return scored.where(F.col(score) >= threshold).drop(score)


def run_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; the labels of fold 0 are never used."""
    docs, labels = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")
    scored = score_columns(docs, fit_quality(docs, labels), keep=["doc_id"])
    return scored.select(
        "doc_id",
        (fold() == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )
