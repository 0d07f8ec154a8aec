"""Toxicity scores from class-conditional Kneser-Ney models.

Two models are counted from labelled documents, one of toxic and one of ordinary text.
As in the lower orders of a Kneser-Ney model, an expression counts by the number of
distinct tokens it follows, so a word repeated over and over counts once.  Counts are
discounted, and the freed mass goes first to the counts of the word's opening letters in
the same class, then to counts that both classes share.  Rare words therefore get nearly
the same likelihood from both models and say little.

A document is compared twice: the difference of the two log-likelihoods per word over
the whole text, and the highest difference of a single expression, since one insult makes
a long text toxic.  A logistic curve fitted on a training fold that the counts did not see
turns both into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.blocks import Words, add_text_columns, text_slices
from marquee.llm.linear import fit_logistic, sigmoid
from marquee.llm.tables import fold, free_name, labelled_sample, read_corpus

DISCOUNT = 0.75
PREFIX = 4
_EXPRESSION = re.compile(r"[^\W_]+")
_CALIBRATION_FOLD = 1
CERTAIN = 30.0  # its logistic value is 1, and that of its negative 0, to 12 places


def expressions(token: str) -> list[str]:
    """Lower-case runs of letters and digits inside a token."""
    return _EXPRESSION.findall(token.lower())


def hash_token(token: str) -> int:
    """A stable 63-bit hash of a token."""
    return xxhash.xxh64_intdigest(token) >> 1


class Differences:
    """Numbers by text, kept as sorted hashes: a tenth of the memory of a dictionary."""

    def __init__(self, texts: pa.Array, values: np.ndarray):
        keys = np.fromiter((hash_token(t.as_py()) for t in texts), np.int64, len(texts))
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.float32)

    def of(self, texts: list[str]) -> np.ndarray:
        """The number of each text, NaN where there is none."""
        if not len(self.keys):
            return np.full(len(texts), np.nan)
        keys = np.fromiter(map(hash_token, texts), np.int64, len(texts))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], np.nan)


@dataclass
class ClassModels:
    """Log-likelihood differences (toxic minus ordinary) by word and by opening letters."""

    words: Differences
    openings: Differences
    weights: np.ndarray  # logistic weights: whole text, worst expression, constant

    def difference(self, words: list[str]) -> np.ndarray:
        found = self.words.of(words)
        missing = np.flatnonzero(np.isnan(found))
        found[missing] = np.nan_to_num(self.openings.of([words[i][:PREFIX] for i in missing.tolist()]))
        return found


def smooth(counts: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Probabilities per class from counts (rows: keys, columns: ordinary, toxic); each class sums to 1.

    Counts are discounted, and the freed mass is dealt out by ``shared``, whose columns sum to
    1.  Both classes give it the larger of their two weights; otherwise every rare key would
    speak for the class with less text.
    """
    kept = np.maximum(counts - DISCOUNT, 0)
    backoff = max(DISCOUNT * (column > 0).sum() / max(column.sum(), 1) for column in counts.T)
    total = kept.sum(axis=0)
    own = kept / np.maximum(total, 1e-300)
    weight = np.where(total > 0, 1 - backoff, 0)  # a class without text has the shared counts only
    return weight * own + (1 - weight) * shared


def class_probabilities(counts: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per class, probabilities of words and of opening letters (``opening`` numbers each word's).

    Words back off to their opening letters in the same class, shared out among the words
    with these letters by the counts of both classes.  Opening letters count by the number
    of different words, and back off to the counts of both classes.
    """
    words_per_opening = np.column_stack([np.bincount(opening, c > 0) for c in counts.T])
    pooled = words_per_opening.sum(axis=1, keepdims=True)
    by_opening = smooth(words_per_opening, pooled / pooled.sum())
    both = counts.sum(axis=1)
    share = both / np.bincount(opening, both)[opening]
    return smooth(counts, by_opening[opening] * share[:, None]), by_opening


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct (label, expression, preceding token) of each block."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            labels = part.column("label").to_numpy(zero_copy_only=False)
            words = Words(part.column("text").fill_null(""))
            if not len(words.codes):
                continue
            width = len(words.vocabulary) + 1
            before = np.concatenate([[width - 1], words.codes[:-1]]).astype(np.int64)
            before[words.starts[:-1][words.lengths > 0]] = width - 1  # nothing stands before a first word
            label = np.repeat(labels, words.lengths).astype(np.int64)
            keys = np.sort((label * width + words.codes) * width + before)
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
            text = words.vocabulary.to_pylist()
            names = [expressions(t) for t in text]
            left_of = [hash_token(t) for t in text] + [0]
            rows: dict[str, list] = {"label": [], "word": [], "before": []}
            for k, w, b in zip(
                (keys // width // width).tolist(), (keys // width % width).tolist(), (keys % width).tolist(), strict=True
            ):
                for name in names[w]:
                    rows["label"].append(k)
                    rows["word"].append(name)
                    rows["before"].append(left_of[b])
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([("label", pa.int32()), ("word", pa.string()), ("before", pa.int64())]))


def _measure(texts: pa.Array, models: ClassModels) -> np.ndarray:
    """Per document: difference per word over the text, and of its worst expression."""
    words = Words(texts)
    inside = [expressions(token) for token in words.vocabulary.to_pylist()]
    count = np.fromiter(map(len, inside), np.int64, len(inside))
    total, worst = np.zeros(len(inside)), np.zeros(len(inside))
    some = np.flatnonzero(count)
    if len(some):
        found = models.difference([w for names in inside for w in names])
        starts = (np.cumsum(count) - count)[some]
        total[some], worst[some] = np.add.reduceat(found, starts), np.maximum.reduceat(found, starts)
    n = np.maximum(words.per_document(count[words.codes]), 1)
    return np.column_stack(
        [
            words.per_document(total[words.codes]) / n,
            words.per_document(worst[words.codes], np.maximum),
            np.ones(len(texts)),
        ]
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows_per_class: int = 10_000) -> ClassModels:
    """Count both models and fit the logistic curve.

    The fit uses at most ``max_rows_per_class`` labelled documents of each class, never
    those of the held-out fold.  If only one class has text, every score is 1 (toxic) or 0;
    without any, it is 0.  If the fold that the curve is fitted on lacks a class, a fixed
    curve judges the worst expression.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows_per_class)
    counted = (
        sample.where(fold() != _CALIBRATION_FOLD)
        .select("text", "label")
        .mapInArrow(_contexts, "label int, word string, before long")
        .distinct()
        .groupBy("word")
        .agg(F.count_if(F.col("label") == 0).alias("ordinary"), F.count_if(F.col("label") == 1).alias("toxic"))
    ).toArrow()  # bounded by the sample
    words = counted["word"].combine_chunks()
    openings = pc.utf8_slice_codeunits(words, 0, PREFIX).dictionary_encode()
    counts = np.column_stack([counted["ordinary"].to_numpy(), counted["toxic"].to_numpy()])
    if not (counts.sum(axis=0) > 0).all():
        nothing = Differences(words[:0], np.zeros(0))
        return ClassModels(nothing, nothing, np.array([0.0, 0.0, CERTAIN if counts[:, 1].sum() else -CERTAIN]))
    by_word, by_opening = (
        np.log(p[:, 1] / p[:, 0]) for p in class_probabilities(counts, openings.indices.to_numpy(zero_copy_only=False))
    )
    models = ClassModels(Differences(words, by_word), Differences(openings.dictionary, by_opening), np.array([0.0, 1.0, -4.0]))
    measured = sample.where(fold() == _CALIBRATION_FOLD)
    rows = score_columns(measured, models, raw=True).select("label", "per_word", "worst").toArrow()
    y = rows["label"].to_numpy()
    if len(set(y.tolist())) == 2:
        models.weights = fit_logistic(np.column_stack([rows["per_word"].to_numpy(), rows["worst"].to_numpy(), np.ones(len(y))]), y)
    return models


def score_columns(
    docs: DataFrame, models: ClassModels, keep: list[str] | None = None, raw: bool = False, name: str = "toxicity"
) -> DataFrame:
    """``docs`` with a score from 0 to 1 in column ``name``, or with the two raw differences.

    Null and empty texts hold no expression and get the score of two zero differences.
    Input columns are kept; one already named like a new column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)  # bounded by the training sample

    def make():
        models = shared.value

        def compute(texts: pa.Array) -> list:
            x = _measure(texts, models)
            return [x[:, 0], x[:, 1]] if raw else [sigmoid(x @ models.weights)]

        return compute

    names = ["per_word", "worst"] if raw else [name]
    return add_text_columns(docs, "text", make, [T.StructField(n, T.DoubleType()) for n in names], keep)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents whose toxicity is below ``threshold``, with their own columns."""
    score = free_name(docs, "toxicity")
    scored = score_columns(docs, fit_toxicity(docs, labels), name=score)
    return scored.where(F.col(score) < threshold).drop(score)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; the labels of fold 0 are never used."""
    docs, labels = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")
    scored = score_columns(docs, fit_toxicity(docs, labels), keep=["doc_id"])
    return scored.select(
        "doc_id",
        (fold() == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
