"""Remove passages that an earlier document, or an earlier place in the same one, has too.

A window of ``window`` words that occurs again is found level by level.  A short part is
looked at first, and only windows whose part repeats are extended to a part twice as long,
until the part is the whole window or no candidate survives.  The part that stands for a
window is the one with the least hash among all parts of that length inside it.  Equal
windows have equal least parts, so no repeat is lost, and neighbouring windows mostly share
theirs, so few parts need to be compared.

Texts are kept as blocks of word codes in a table bucketed by block.  At every level a block
sends each distinct part once, however often it holds it, so a passage that fills a third of
the corpus has one row per block.  The answers are joined to the blocks where these lie.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.blocks import Words, text_slices
from marquee.llm.tables import read_corpus
from marquee.session import scratch_path

WINDOW_WORDS = 20
FIRST_WORDS = 5
_BLOCK_BYTES = 8 << 20
_BLOCK_SCHEMA = "block long, doc_ids array<bigint>, lengths binary, codes binary, vocabulary string"
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)]


def _join_hashes(a: np.ndarray, b: np.ndarray, k: int = 0) -> np.ndarray:
    h = (a ^ (a >> np.uint64(29))) * _MIX[k] + b
    h = (h ^ (h >> np.uint64(32))) * _MIX[k + 1]
    return h ^ (h >> np.uint64(29))


def make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (doc_id, text) as blocks of word codes, each block in order of the ids."""
    from pyspark import TaskContext

    pa.set_cpu_count(1)
    serial = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in text_slices(batch, "text", _BLOCK_BYTES):
            part = part.take(pc.sort_indices(part.column("doc_id"), null_placement="at_start"))
            words = Words(pc.fill_null(part.column("text"), ""))
            yield pa.RecordBatch.from_pydict(
                {
                    "block": [serial],
                    "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "lengths": [words.lengths.astype(np.int32).tobytes()],
                    "codes": [words.codes.astype(np.int32).tobytes()],
                    "vocabulary": [" ".join(words.vocabulary.to_pylist())],
                }
            )
            serial += 1


def _spread(values: np.ndarray, width: int, how: np.ufunc) -> np.ndarray:
    """``how`` over each run of ``width`` values from a place on (shorter runs at the end)."""
    out, span = values.copy(), 1
    while span < width:
        step = min(span, width - span)
        rest = max(0, len(out) - step)
        out[:rest] = how(out[:rest], out[len(out) - rest :])
        span += step
    return out


class Block:
    """The windows of a block and the parts that stand for them."""

    def __init__(self, row: dict, window: int, first: int):
        self.doc_ids, self.block, self.window, self.first = row["doc_ids"], row["block"], window, first
        self.lengths = np.frombuffer(row["lengths"], np.int32).astype(np.int64)
        self.codes = np.frombuffer(row["codes"], np.int32)
        self.words = row["vocabulary"].split(" ")
        self.starts = np.cumsum(self.lengths) - self.lengths
        ends = np.repeat(self.starts + self.lengths, self.lengths)
        self.whole = np.arange(len(self.codes)) + window <= ends
        self.hashes = np.array([xxhash.xxh64_intdigest(w) for w in self.words], np.uint64)[self.codes]

    def parts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the ``length`` words from each place on, and a second hash of the same words.

        Both are only right where the words lie in one text.
        """

        def later(a: np.ndarray, by: int) -> np.ndarray:
            return np.concatenate([a[by:], a[:by]])

        h = other = self.hashes
        for i in range(1, self.first):
            h = _join_hashes(h, later(self.hashes, i))
        size = self.first
        while size < length:
            other = _join_hashes(h, later(h, size), 1)
            h = _join_hashes(h, later(h, size))
            size *= 2
        return h, other

    def surviving(self, length: int, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All parts of this length, and the windows whose least part is among ``repeated``."""
        h, _ = self.parts(length)
        if not len(repeated):
            return h, np.zeros(len(h), bool)
        least = _spread(h, self.window - length + 1, np.minimum)
        repeated = np.sort(repeated)
        return h, self.whole & (repeated[np.minimum(np.searchsorted(repeated, least), len(repeated) - 1)] == least)

    def distinct_parts(self, h: np.ndarray, length: int, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parts that stand for the windows ``alive``: hash, first place, and whether it occurs twice here."""
        width = self.window - length + 1
        least = np.where(alive, _spread(h, width, np.minimum), np.uint64(0))
        # A part stands for a window that holds it if no other part there has a smaller hash.
        chosen = np.flatnonzero(_spread(least[::-1], width, np.maximum)[::-1] == h)
        keys, at, n = np.unique(h[chosen], return_index=True, return_counts=True)
        return keys, chosen[at], n > 1


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _unsigned(values: list | None) -> np.ndarray:
    return np.array(values or [], np.int64).view(np.uint64)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, first: int = FIRST_WORDS, output: str | None = None
) -> DataFrame:
    """Texts without the words of any ``window``-word passage that starts earlier too.

    Returns doc_id, n_words, n_removed and ``kept`` (the other words, joined by spaces), one
    row per input row.  Earlier means a smaller id or, in the same text, an earlier place;
    missing ids come first, and rows with equal ids count in the order they are stored in.
    Passages are judged on the input, not on what is left of it.  Null texts are empty, and
    texts of fewer than ``window`` words stay whole.  ``window`` must be ``first`` doubled
    some times.  The result is written to ``output`` (default: a fresh scratch folder).
    """
    if first < 1 or window % first or (window // first).bit_count() != 1:
        raise ValueError("the window must be the first length, doubled some times")
    spark = docs.sparkSession
    table = f"passage_blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def each_block(rows: DataFrame, work: Callable[[Block, dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pa.set_cpu_count(1)
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    yield from work(Block(row, window, first), row)

        return rows.mapInArrow(run, schema)

    try:
        made = docs.select("doc_id", "text").mapInArrow(make_blocks, _BLOCK_SCHEMA)
        made.write.option("compression", "zstd").bucketBy(buckets, "block").saveAsTable(table)
        blocks = spark.table(table)
        answers, length = None, first
        while True:
            whole = length == window

            def ask(block: Block, row: dict, length=length, whole=whole) -> Iterator[pa.RecordBatch]:
                alive = block.whole
                if length > first:
                    _, alive = block.surviving(length // 2, _unsigned(row["repeated"]))
                h, other = block.parts(length)
                keys, at, twice = block.distinct_parts(h, length, alive)
                columns = {"key": _signed(keys), "block": np.full(len(keys), block.block), "twice": twice}
                if whole:  # a block is in order of ids, so its first place is in its first text
                    text = np.searchsorted(block.starts + block.lengths, at, side="right")
                    columns |= {"other": _signed(other[at]), "doc_id": pa.array(block.doc_ids, pa.int64()).take(pa.array(text))}
                yield pa.RecordBatch.from_pydict(columns)

            rows = blocks if answers is None else blocks.join(answers, "block")
            schema = "key long, block long, twice boolean" + (", other long, doc_id long" if whole else "")
            asked = each_block(rows, ask, schema)
            same = Window.partitionBy("key", *(["other"] if whole else []))
            repeats = asked.withColumn("blocks", F.count(F.lit(1)).over(same))
            if whole:
                repeats = repeats.withColumn("earliest", F.min(F.struct("doc_id", "block")).over(same)["block"])
            repeats = repeats.where("twice or blocks > 1").groupBy("block")
            if whole:
                leads = F.collect_list(F.when(F.col("earliest") == F.col("block"), F.col("key")))
                answers = repeats.agg(F.collect_list("key").alias("repeated"), leads.alias("leads"))
                break
            answers = repeats.agg(F.collect_list("key").alias("repeated"))
            length *= 2

        def cut(block: Block, row: dict) -> Iterator[pa.RecordBatch]:
            covered = np.zeros(len(block.codes) + 1, np.int64)
            if row["repeated"]:
                h, alive = block.surviving(window, _unsigned(row["repeated"]))
                at = np.flatnonzero(alive)
                keys, first_at = np.unique(h[at], return_index=True)
                stays = at[first_at[np.isin(keys, _unsigned(row["leads"]))]]
                goes = np.setdiff1d(at, stays, assume_unique=True)
                covered += np.bincount(goes, minlength=len(covered)) - np.bincount(goes + window, minlength=len(covered))
            gone = np.cumsum(covered)[:-1] > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[np.append(block.starts, len(gone))])
            words = np.array(block.words, object)
            kept = [" ".join(words[block.codes[a : a + n][~gone[a : a + n]]]) for a, n in zip(block.starts, block.lengths, strict=True)]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(block.doc_ids, pa.int64()), "n_words": block.lengths, "n_removed": removed, "kept": pa.array(kept, pa.string())}
            )

        result = each_block(blocks.join(answers, "block", "left"), cut, "doc_id long, n_words long, n_removed long, kept string")
        output = output or scratch_path(spark, "passages_removed")
        result.write.option("compression", "zstd").parquet(output)
        return spark.read.parquet(output)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 20-word passages from all documents; what is kept is given by its digest."""
    kept = remove_repeated_passages(read_corpus(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
