"""How text filters interact: what each removes in every order they could run in.

A document's failures are one bit mask, so all orders are answered from counts per mask.
A Gray-code walk visits every subset of filters by switching one filter on or off at a
time.  Each mask keeps the number of active filters that it fails; when that number leaves
or reaches zero, the running survivors change.  The survivors of every subset are stored,
and each step of an order is the difference of two of them.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.blocks import Words, add_text_columns
from marquee.llm.tables import read_corpus
from marquee.session import ensure_checkpointing

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SIGNS = b"#$%&*|"

REPORT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _per_text(texts: pa.Array, wanted: np.ndarray) -> np.ndarray:
    """How many bytes of each text the table ``wanted`` (one flag per byte value) marks."""
    data = texts.cast(pa.large_binary())
    ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    body = np.frombuffer(data.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    seen = np.concatenate([[0], np.cumsum(wanted[body], dtype=np.int64)])
    return np.diff(seen[ends - ends[0]])


def _byte_table(values: Sequence[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


def failed_filters(texts: pa.Array) -> np.ndarray:
    """Bits of the filters A to D that each text fails.

    A: fewer than 100 words.  B: under 80 % of the words are distinct.  C: over 10 % of the
    characters are capitals A to Z.  D: it holds one of ``#$%&*|``.  An empty text fails A only.
    """
    words = Words(texts)
    size = max(1, len(words.vocabulary))
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), words.lengths)
    distinct = np.bincount(np.unique(owner * size + words.codes) // size, minlength=len(texts))
    characters = _per_text(texts, _byte_table([b for b in range(256) if b & 0xC0 != 0x80]))
    capitals = _per_text(texts, _byte_table(range(ord("A"), ord("Z") + 1)))
    fails = [
        words.lengths < LEAST_WORDS,
        100 * distinct < LEAST_DISTINCT_PERCENT * words.lengths,
        100 * capitals > MOST_CAPITALS_PERCENT * characters,
        _per_text(texts, _byte_table(SIGNS)) > 0,
    ]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part (language) and failure mask: part, mask, documents, good, toxic.

    E fails a document whose text a document with a smaller id has too.  Of each text just
    the first document passes, so copies are never joined with each other: all documents
    are counted as copies, and the first of each text is then moved.  A row that repeats an
    id and a text counts as a copy.  Null texts are empty, a null language is the part ``''``.
    ``good`` and ``toxic`` count documents that carry these labels.
    """
    ensure_checkpointing(docs.sparkSession)

    def make():
        def compute(texts: pa.Array) -> list:
            digests = [hashlib.blake2b(t, digest_size=16).digest() for t in texts.cast(pa.binary()).to_pylist()]
            return [failed_filters(texts), pa.array(digests, pa.binary())]

        return compute

    fields = [T.StructField("mask", T.IntegerType()), T.StructField("digest", T.BinaryType())]
    named = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    judged = add_text_columns(named, "text", make, fields, keep=["doc_id", "part"])
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = judged.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]).checkpoint()
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("d"))

    def counted(df: DataFrame, mask: str, n: int) -> DataFrame:
        return df.select("part", F.expr(mask).alias("mask"), F.lit(n).alias("n"), (n * F.col("good")).alias("good"), (n * F.col("toxic")).alias("toxic"))

    passing = first.select("d.*")
    moves = [counted(rows, f"mask | {COPY}", 1), counted(passing, f"mask | {COPY}", -1), counted(passing, "mask", 1)]
    return moves[0].union(moves[1]).union(moves[2]).groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
    )


def survivors_of_subsets(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Row S of the result: the summed ``counts`` of the masks that fail no filter of subset S."""
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    failing = np.zeros(len(masks), np.int64)  # active filters that each mask fails
    running = counts.sum(axis=0)
    states[0] = running
    active = 0
    for step in range(1, 1 << filters):
        bit = (step & -step).bit_length() - 1  # the one filter that the Gray code switches
        active ^= 1 << bit
        touched = (masks >> bit & 1).astype(bool)
        before = failing[touched] == 0
        failing[touched] += 1 if active >> bit & 1 else -1
        after = failing[touched] == 0
        running = running + (after.astype(np.int64) - before) @ counts[touched]
        states[active] = running
    return states


def order_report(masks: np.ndarray, counts: np.ndarray, filters: str = FILTERS) -> dict[str, list]:
    """One row per order of the filters and step; ``counts`` holds documents, good and toxic."""
    n = len(filters)
    states = survivors_of_subsets(masks, counts, n)
    everything = (1 << n) - 1
    shapley, alone, failing = [], [], []
    for i in range(n):
        bit = 1 << i
        without = [s for s in range(1 << n) if not s & bit]
        # A subset comes before filter i in (its size)! * (the others after it)! orders.
        orders = [math.factorial(s.bit_count()) * math.factorial(n - 1 - s.bit_count()) for s in without]
        shapley.append(sum(k * int(states[s, 0] - states[s | bit, 0]) for k, s in zip(orders, without, strict=True)))
        alone.append(int(states[everything ^ bit, 0] - states[everything, 0]))
        failing.append(int(states[0, 0] - states[bit, 0]))
    rows: dict[str, list] = {name: [] for name in REPORT_SCHEMA.replace(",", "").split()[2::2]}
    for order in itertools.permutations(range(n)):
        done = 0
        for step, i in enumerate(order, 1):
            lost = (states[done] - states[done | 1 << i]).tolist()
            done |= 1 << i
            values = ["".join(filters[j] for j in order), step, int(states[done, 0]), lost[0], failing[i] - lost[0], alone[i], *lost[1:], shapley[i]]
            for name, value in zip(rows, values, strict=True):
                rows[name].append(value)
    return rows


def audit_filters(counts: DataFrame) -> DataFrame:
    """The report of every part from its counts per failure mask (at most 32 rows a part)."""
    columns = REPORT_SCHEMA.replace(",", "").split()[::2]

    def report(cells: pa.Table) -> pa.Table:
        values = np.column_stack([cells[c].to_numpy() for c in ("documents", "good", "toxic")])
        rows = order_report(cells["mask"].to_numpy(), values)
        made = [pa.array(v, pa.string() if k == "filter_order" else pa.int32() if k == "step" else pa.int64()) for k, v in rows.items()]
        return pa.table([pa.array([cells["part"][0].as_py()] * len(made[0]), pa.string()), *made], names=columns)

    return counts.groupBy("part").applyInArrow(report, REPORT_SCHEMA)


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit five filters over all documents, per language."""
    docs, labels = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")
    return audit_filters(count_failures(docs, labels))
