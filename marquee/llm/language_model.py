"""Word bigram scores by deleted interpolation.

The probability of a word after another mixes three estimates: the bigram's relative
frequency, the word's own, and an even share for every known word and one unknown.  The
mixture weights depend on how often the preceding word occurs.  Expectation-maximisation
learns them from documents that are left out of the counts at first; the final counts then
take in these documents too.

Counts cover the whole corpus and grow with it, so no task holds them all.  Documents are
kept as blocks of word codes in a table bucketed by block.  Each block sends its distinct
words and bigrams, as hashes with local counts, to the slices of the hash range.  A slice
adds up its share over all blocks and answers each block with the totals of just the keys it
sent.  Answers are bucketed like the blocks, so both later passes join them without moving
data.  A hot word is one key in a block like any other.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.blocks import Words, text_slices
from marquee.llm.tables import fold, read_corpus
from marquee.session import ensure_checkpointing

HELD_OUT, DELETED = 1, 4  # folds: never counted; counted only after the weights are learned
BUCKETS = 24
_GRID = 4  # steps per octave when probabilities are tallied for the mixture weights
_BLOCK_BYTES = 8 << 20
_KEYS_PER_SLICE = 1_000_000
_END = np.uint64(xxhash.xxh64_intdigest(b"\n"))
_BLOCK_SCHEMA = "block long, doc_ids array<bigint>, folds binary, lengths binary, codes binary, keys binary"


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers in the narrowest type that holds them, compressed."""
    kind = np.min_scalar_type(int(values.max()) if len(values) else 0)
    return kind.char.encode() + zlib.compress(values.astype(kind).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(memoryview(data)[1:]), np.dtype(data[:1].decode())).astype(np.int64)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes as steps, of 4 bytes each where they fit."""
    steps = np.diff(keys, prepend=np.uint64(0))
    narrow = len(steps) < 2 or int(steps[1:].max()) < 1 << 32
    return keys[:1].tobytes() + steps[1:].astype("<u4" if narrow else "<u8").tobytes() + bytes([narrow])


def unpack_keys(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data[8:-1], "<u4" if data[-1] else "<u8").astype(np.uint64)
    return np.cumsum(np.concatenate([np.frombuffer(data[:8], np.uint64), steps]), dtype=np.uint64)


def make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (doc_id, fold, text) as blocks of word codes, each text closed by an end token."""
    from pyspark import TaskContext

    serial = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in text_slices(batch, "text", _BLOCK_BYTES):
            words = Words(part.column("text").fill_null(""), lower_ascii=True)
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.vocabulary.cast(pa.binary()).to_pylist()] + [_END], np.uint64)
            order = np.argsort(hashes)
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order), dtype=np.int32)
            lengths = words.lengths + 1
            codes = np.full(int(lengths.sum()), place[-1], np.int32)
            inside = np.ones(len(codes), bool)
            inside[np.cumsum(lengths) - 1] = False
            codes[inside] = place[:-1][words.codes]
            yield pa.RecordBatch.from_pydict(
                {
                    "block": [serial],
                    "doc_ids": [part.column("doc_id").to_pylist()],
                    "folds": [part.column("fold").to_numpy(zero_copy_only=False).astype(np.int8).tobytes()],
                    "lengths": [lengths.astype(np.int32).tobytes()],
                    "codes": [codes.tobytes()],
                    "keys": [hashes[order].tobytes()],
                }
            )
            serial += 1


class Block:
    """Token sequence of a block and its distinct bigrams."""

    def __init__(self, row: dict, key_bits: int):
        self.doc_ids = row["doc_ids"]
        folds = np.frombuffer(row["folds"], np.int8)
        self.lengths = np.frombuffer(row["lengths"], np.int32).astype(np.int64)
        self.folds = np.repeat(folds, self.lengths)
        self.codes = np.frombuffer(row["codes"], np.int32)
        self.keys = np.frombuffer(row["keys"], np.uint64)
        self.before = np.empty_like(self.codes)
        self.before[1:] = self.codes[:-1]  # the first word of a text follows an end token
        if len(self.codes):
            self.before[0] = self.codes[-1]
        a, b = self.keys[self.before], self.keys[self.codes]
        pair = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
        pair = (pair ^ (pair >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        pair >>= np.uint64(64 - key_bits)
        self.order = np.argsort(pair)
        self.sorted_pairs = pair[self.order]
        self.fresh = np.concatenate([[True], self.sorted_pairs[1:] != self.sorted_pairs[:-1]])
        self.pairs = self.sorted_pairs[self.fresh]

    def local_counts(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(keys, kept counts, deleted counts) of words and of bigrams."""
        kept = (self.folds != HELD_OUT) & (self.folds != DELETED)
        deleted = self.folds == DELETED
        starts = np.flatnonzero(self.fresh)
        by_word = [np.bincount(self.codes[m], minlength=len(self.keys)) for m in (kept, deleted)]
        by_pair = [np.add.reduceat(m[self.order], starts, dtype=np.int64) for m in (kept, deleted)]
        return [(self.keys, *by_word), (self.pairs, *by_pair)]

    def pair_totals(self, totals: np.ndarray) -> np.ndarray:
        """Spread the totals of distinct bigrams to all tokens."""
        out = np.empty(len(self.order), np.int64)
        out[self.order] = totals[np.cumsum(self.fresh) - 1]
        return out


def _add_up(table: pa.Table) -> pa.Table:
    """Add up one slice of the hash range over all blocks and answer each block."""
    keys = [unpack_keys(k.as_buffer().to_pybytes()) for k in table["keys"]]
    sizes = list(map(len, keys))
    joined = np.concatenate(keys)
    order = np.argsort(joined)
    joined = joined[order]
    fresh = np.concatenate([[True], joined[1:] != joined[:-1]])
    starts, group = np.flatnonzero(fresh), np.cumsum(fresh) - 1
    answers, known = [], 0
    for name in ("kept", "deleted"):
        local = np.concatenate([unpack(k.as_py()) for k in table[name]])
        total = np.add.reduceat(local[order], starts)
        known = known + total
        spread = np.empty(len(order), np.int64)
        spread[order] = total[group]
        answers.append([pack(part) for part in np.split(spread, np.cumsum(sizes)[:-1])])
    distinct = [int((known > 0).sum())] + [0] * (len(sizes) - 1)  # once per slice
    return pa.table([table["block"], table["family"], table["slice"], *map(pa.array, answers), pa.array(distinct)], names=["block", "family", "slice", "kept", "deleted", "distinct"])


def _grid_steps(p: np.ndarray) -> np.ndarray:
    """Each probability as a step of the grid, -999 for 0."""
    return np.where(p > 0, np.rint(_GRID * np.log2(np.maximum(p, 1e-300))), -999).astype(np.int64)


def learn_weights(tally: dict[str, np.ndarray], even: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights (bigram, word, even share) of each bucket, by expectation-maximisation."""
    weights = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))

    def power(steps: np.ndarray) -> np.ndarray:
        return np.where(steps > -999, 2.0 ** (steps / _GRID), 0.0)

    for b in range(BUCKETS):
        here = tally["bucket"] == b
        if not here.any():
            weights[b] = weights[b - 1] if b else weights[b]
            continue
        parts = np.column_stack([power(tally["pair"][here]), power(tally["word"][here]), np.full(here.sum(), even)])
        n = tally["n"][here]
        for _ in range(rounds):
            share = parts * weights[b]
            share *= (n / share.sum(axis=1))[:, None]
            weights[b] = share.sum(axis=0) / n.sum()
        weights[b] = (weights[b] * n.sum() + [0, 0.5, 0.5]) / (n.sum() + 1)  # no estimate is ruled out
    return weights


def _bucket(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(count + 1.0).astype(np.int64), BUCKETS - 1)


def score_documents(docs: DataFrame) -> DataFrame:
    """Log-probabilities of all texts, under this model and under smoothed word counts.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.  Words
    are lower-cased in A to Z; each text ends with an end token, so an empty or null text
    has one token.  Counts leave out the held-out fold.
    """
    spark = docs.sparkSession
    ensure_checkpointing(spark)
    run = uuid.uuid4().hex
    tables = {name: f"language_model_{name}_{run}" for name in ("blocks", "totals")}
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").bucketBy(buckets, "block").saveAsTable(tables[name])
        return spark.table(tables[name])

    source = docs.select("doc_id", F.coalesce(fold(), F.lit(0)).cast("int").alias("fold"), "text")
    blocks = store(source.mapInArrow(make_blocks, _BLOCK_SCHEMA), "blocks")
    tokens = blocks.agg(F.sum(F.octet_length("codes")) / 4).first()[0] or 0
    # Two different bigrams share a hash with a chance of about one in a million at any size.
    key_bits = min(63, max(32, int(tokens).bit_length() + 20))
    slices = int(tokens // _KEYS_PER_SLICE) + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for family, (keys, kept, deleted) in enumerate(Block(row, key_bits).local_counts()):
                    bits = key_bits if family else 64
                    top = (keys >> np.uint64(bits - 32)) * np.uint64(slices) >> np.uint64(32)
                    cuts = np.searchsorted(top, np.arange(slices + 1, dtype=np.uint64)).tolist()
                    for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        if b > a:
                            yield pa.RecordBatch.from_pydict(
                                {
                                    "block": pa.array([row["block"]], pa.int64()),
                                    "family": pa.array([family], pa.int32()),
                                    "slice": pa.array([s], pa.int32()),
                                    "keys": [pack_keys(keys[a:b])],
                                    "kept": [pack(kept[a:b])],
                                    "deleted": [pack(deleted[a:b])],
                                }
                            )

    asked = blocks.mapInArrow(ask, "block long, family int, slice int, keys binary, kept binary, deleted binary")
    answered = asked.groupBy("family", "slice").applyInArrow(
        _add_up, "block long, family int, slice int, kept binary, deleted binary, distinct long"
    )
    per_block = answered.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("family", "slice", "kept", "deleted"))).alias("answers"),
        F.sum(F.when(F.col("family") == 0, F.col("distinct")).otherwise(0)).alias("distinct"),
    )
    totals = store(per_block, "totals")
    vocabulary = totals.agg(F.sum("distinct")).first()[0] or 0
    joined = blocks.join(totals.drop("distinct"), "block")

    def counted(batches: Iterator[pa.RecordBatch]):
        """Each block with its totals: kept and deleted counts of words and of tokens' bigrams."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row, key_bits)
                found = [
                    np.concatenate([unpack(a[name]) for a in row["answers"] if a["family"] == family])
                    for family in (0, 1)
                    for name in ("kept", "deleted")
                ]
                yield block, found[0], found[1], block.pair_totals(found[2]), block.pair_totals(found[3])

    def count_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lengths, folds in zip(batch.column("lengths").to_pylist(), batch.column("folds").to_pylist(), strict=True):
                n, f = np.frombuffer(lengths, np.int32).astype(np.int64), np.frombuffer(folds, np.int8)
                yield pa.RecordBatch.from_pydict(
                    {"kept": [int(n[(f != HELD_OUT) & (f != DELETED)].sum())], "deleted": [int(n[f == DELETED].sum())]}
                )

    sizes = blocks.select("lengths", "folds").mapInArrow(count_end, "kept long, deleted long").agg(F.sum("kept"), F.sum("deleted")).first()
    kept_tokens, train_tokens = sizes[0] or 0, (sizes[0] or 0) + (sizes[1] or 0)
    even = 1 / (vocabulary + 1)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, kept, _, pairs, _ in counted(batches):
            use = block.folds == DELETED
            context, word, pair = kept[block.before[use]], kept[block.codes[use]], pairs[use]
            of_pair = _grid_steps(pair / np.maximum(context, 1))
            of_word = _grid_steps(word / max(kept_tokens, 1))
            keys, n = np.unique((_bucket(context) * 1000 - of_pair) * 1000 - of_word, return_counts=True)
            yield pa.RecordBatch.from_pydict(
                {"bucket": keys // 1_000_000, "pair": -(keys // 1000 % 1000), "word": -(keys % 1000), "n": n.astype(np.int64)}
            )

    # The grid bounds the rows that reach the driver, whatever the size of the corpus.
    seen = joined.mapInArrow(tally, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toArrow()
    weights = learn_weights({c: seen[c].to_numpy() for c in ("bucket", "pair", "word", "n")}, even)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, kept, deleted, kept_pairs, deleted_pairs in counted(batches):
            count = kept + deleted
            word, context = count[block.codes], count[block.before]
            mix = weights[_bucket(context)]
            p = mix[:, 0] * (kept_pairs + deleted_pairs) / np.maximum(context, 1)
            p += mix[:, 1] * word / max(train_tokens, 1) + mix[:, 2] * even
            starts = np.cumsum(block.lengths) - block.lengths
            base = np.log10((count + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(block.doc_ids, pa.int64()),
                    "held_out": block.folds[starts] == HELD_OUT,
                    "n_tokens": block.lengths,
                    "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
                    "train_tokens": np.full(len(starts), train_tokens, np.int64),
                    "base_score": np.add.reduceat(base[block.codes], starts),
                    "score": np.add.reduceat(np.log10(p), starts),
                }
            )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = joined.mapInArrow(score, schema).checkpoint()
    for name in tables.values():
        spark.sql(f"DROP TABLE {name}")
    return scored


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; held-out documents show how well the model predicts new text."""
    return score_documents(read_corpus(spark, folder, "documents"))
