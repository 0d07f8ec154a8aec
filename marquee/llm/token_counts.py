"""Token counts of documents, from the pieces of each distinct pre-token of the corpus.

A pre-token here is a word with the white space before it: byte-level tokenizers never
merge across that boundary.  Texts are cut into pre-tokens in blocks, each kept as its
distinct pre-tokens and how often each document has them.  All blocks' pre-tokens are then
sorted, so equal ones meet and the tokenizer says just once how many pieces they have.
These numbers go back, packed, to the blocks that asked for them, are joined to the documents'
frequencies and summed.  The ids of the texts are never built, and what moves grows with the
distinct pre-tokens per block, not with the square of the corpus.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.blocks import BLOCK_BYTES, add_text_columns, text_slices
from marquee.llm.language_model import pack, unpack
from marquee.llm.tables import read_corpus
from marquee.session import remove_own_folder, scratch_path

# What tokenizers' patterns call white space; Python and Arrow add control characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PRE_TOKEN = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_RE2_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_UNEVEN_SPACE = f"[{_RE2_SPACE}] | [{_RE2_SPACE}]|^ | $"
# Signs that close a word are a pre-token of their own; without them far fewer words differ.
_CLOSING = ".,;:!?"
_CLOSED_WORD = rf"([\pL\pN])[{_CLOSING}]+$"
_COUNT_AT_ONCE = 20_000
_ANSWERS_AT_ONCE = 1 << 20


class PieceCounter:
    """Counts the pieces of short strings with a .json or .model tokenizer file."""

    def __init__(self, name: str, content: bytes):
        self.sentencepiece = name.endswith(".model")
        if self.sentencepiece:
            from sentencepiece import SentencePieceProcessor

            self.library = SentencePieceProcessor(model_proto=content)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(content.decode())
            self.library.no_padding()
            self.library.no_truncation()

    def count(self, texts: list[str]) -> np.ndarray:
        out = np.empty(len(texts), dtype=np.int64)
        for i in range(0, len(texts), _COUNT_AT_ONCE):
            some = texts[i : i + _COUNT_AT_ONCE]
            if self.sentencepiece:
                found = self.library.encode(some, num_threads=1)
            else:
                found = self.library.encode_batch_fast(some, add_special_tokens=False)
            out[i : i + len(some)] = list(map(len, found))
        return out


@functools.lru_cache(maxsize=1)
def piece_counter(name: str, content: bytes) -> PieceCounter:
    """The counter of a tokenizer file, loaded once per Python worker."""
    return PieceCounter(name, content)


def split_closing(pre_tokens: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut closing signs off: distinct parts, and the places of each one's word and signs (or -1)."""
    cut = pc.replace_substring_regex(pa.array(pre_tokens, pa.string()), _CLOSED_WORD, r"\1")
    coded = cut.dictionary_encode()
    parts, word = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    closing = np.full(len(pre_tokens), -1, np.int64)
    place: dict[str, int] = {}
    for i in np.flatnonzero(pc.not_equal(cut, pa.array(pre_tokens, pa.string())).to_numpy(zero_copy_only=False)).tolist():
        signs = pre_tokens[i][len(parts[word[i]]) :]
        closing[i] = place.setdefault(signs, len(parts) + len(place))
    return parts + list(place), word, closing


def pre_token_frequencies(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pre-tokens of a block, and (document, pre-token, frequency) triples."""
    uneven = pc.match_substring_regex(texts, _UNEVEN_SPACE).to_numpy(zero_copy_only=False)
    even = np.flatnonzero(~uneven)
    # With single spaces between words, cutting at the spaces is enough: the first part
    # of a text stands as it is, and a space belongs before every other part.
    parts = pc.split_pattern(texts.take(pa.array(even)), " ")
    coded = parts.flatten().dictionary_encode()
    lengths = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    plain = coded.dictionary.to_pylist()
    vocabulary = [" " + w for w in plain]
    place = {}
    first = np.cumsum(lengths) - lengths
    for at in first.tolist():
        word = plain[codes[at]]
        if word not in place:
            place[word] = len(vocabulary)
            vocabulary.append(word)
        codes[at] = place[word]
    owner = np.repeat(even, lengths)
    more_codes, more_owner = [], []
    for d in np.flatnonzero(uneven).tolist():
        for word in _PRE_TOKEN.findall(texts[d].as_py()):
            if word not in place:
                place[word] = len(vocabulary)
                vocabulary.append(word)
            more_codes.append(place[word])
            more_owner.append(d)
    owner = np.concatenate([owner, np.array(more_owner, np.int64)])
    codes = np.concatenate([codes, np.array(more_codes, np.int64)])
    vocabulary, word, closing = split_closing(vocabulary)
    closed = closing[codes] >= 0
    keys = np.concatenate([owner, owner[closed]]) * len(vocabulary)
    keys = np.sort(keys + np.concatenate([word[codes], closing[codes[closed]]]))
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    keys, counts = keys[begins], np.diff(np.append(begins, len(keys)))
    return vocabulary, keys // len(vocabulary) if len(keys) else keys, keys % len(vocabulary) if len(keys) else keys, counts


def count_distinct(batches: Iterator[pa.RecordBatch], counter: PieceCounter) -> Iterator[pa.RecordBatch]:
    """Rows (word, block, place) sorted by word, with the pieces of each word, counted once."""
    last, last_pieces = None, 0
    for batch in batches:
        coded = batch.column("word").dictionary_encode()
        words = coded.dictionary.to_pylist()
        if not words:
            continue
        known = int(words[0] == last)  # a word may go on from the batch before
        pieces = np.concatenate([[last_pieces] * known, counter.count(words[known:])]).astype(np.int64)
        last, last_pieces = words[-1], pieces[-1]
        yield pa.RecordBatch.from_arrays(
            [batch.column("block"), batch.column("place"), pa.array(pieces[coded.indices.to_numpy()])],
            names=["block", "place", "pieces"],
        )


def pack_answers(batches: Iterator[pa.RecordBatch], max_rows: int = _ANSWERS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Rows (block, place, pieces) packed into one row per block for every ``max_rows`` or so."""
    waiting, size = [], 0
    for batch in itertools.chain(batches, [None]):
        if waiting and (batch is None or size >= max_rows):
            block, place, pieces = (column.to_numpy() for column in pa.Table.from_batches(waiting).select(["block", "place", "pieces"]))
            order = np.lexsort((place, block))
            begins = np.flatnonzero(np.diff(block[order], prepend=-1))
            own = np.split(order, begins[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block[order[begins]]),
                    pa.array([pack(np.diff(place[rows], prepend=0)) for rows in own]),
                    pa.array([pack(pieces[rows]) for rows in own]),
                ],
                names=["block", "steps", "pieces"],
            )
            waiting, size = [], 0
        if batch is not None:
            waiting.append(batch)
            size += len(batch)


def unpack_answers(answers: pa.Table, n_words: int) -> np.ndarray:
    """The pieces of each of a block's ``n_words`` pre-tokens, from its packed rows."""
    out = np.zeros(n_words, np.int64)
    for steps, pieces in zip(answers["steps"].to_pylist(), answers["pieces"].to_pylist()):
        out[np.cumsum(unpack(steps))] = unpack(pieces)
    return out


def gather(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Batches of about ``max_bytes`` of text, from smaller or larger ones."""
    waiting, size = [], 0
    for batch in batches:
        for part in text_slices(batch, column, max_bytes):
            waiting.append(part)
            size += pc.sum(pc.binary_length(part.column(column))).as_py() or 0
            if size >= max_bytes // 2:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def _check_byte_level(content: bytes) -> None:
    tokenizer = json.loads(content)
    cut = tokenizer.get("pre_tokenizer") or {}
    if tokenizer.get("normalizer") or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
        raise ValueError("expected a byte-level tokenizer that neither changes texts nor adds a space before them")
    if any(set(token["content"]) & set(_CLOSING) or re.search(r"\s", token["content"]) for token in tokenizer.get("added_tokens", [])):
        raise ValueError(f"added tokens must hold no white space and none of {_CLOSING}")


def count_tokens(docs: DataFrame, tokenizer_path: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens``, without special tokens added.

    For byte-level ``.json`` files; others raise ``ValueError``.  A sentencepiece ``.model``
    normalises and merges over spaces, so its texts are counted whole.  Null texts count as
    empty, with 0 of both.  Input columns (``keep``: only these) are kept; one already named
    like a new column is replaced.  They are stored with the blocks and checkpointed with the
    result, so name the few that are needed.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    shared = spark.sparkContext.broadcast(content)
    new = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    if tokenizer_path.endswith(".model"):

        def count_whole():
            counter = piece_counter(tokenizer_path, shared.value)
            return lambda texts: [pc.binary_length(texts).cast(pa.int64()), counter.count(texts.to_pylist())]

        return add_text_columns(docs, "text", count_whole, new, keep)

    _check_byte_level(content)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in {f.name for f in new}]
    # Columns are numbered on the way, so that their names can't clash or hold a dot.
    numbered = {f"c{i}": c for i, c in enumerate(kept)}
    source = docs.select(*[F.col(f"`{c}`").alias(n) for n, c in numbered.items()], F.col("text").alias("text"))
    own = [source.schema[n] for n in numbered] + [T.StructField("n_bytes", T.LongType())]
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("docs", T.ArrayType(T.StructType(own))),
            T.StructField("words", T.ArrayType(T.StringType())),
            *(T.StructField(name, T.BinaryType()) for name in ("distinct", "steps", "frequency")),
        ]
    )

    def make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        serial = TaskContext.get().partitionId() << 32
        for part in gather(batches, "text", 2 * BLOCK_BYTES):
            texts = pc.fill_null(part.column("text"), "")
            words, document, place, frequency = pre_token_frequencies(texts)
            columns = [*(part.column(n) for n in numbered), pc.binary_length(texts).cast(pa.int64())]
            rows = pa.StructArray.from_arrays(columns, names=[f.name for f in own])
            # Places ascend within a document: their steps are small and compress well.
            steps = np.diff(place, prepend=0)
            steps[np.flatnonzero(np.diff(document)) + 1] = place[np.flatnonzero(np.diff(document)) + 1]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([serial], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                    pa.array([words], pa.list_(pa.string())),
                    *(pa.array([pack(v)]) for v in (np.bincount(document, minlength=len(rows)), steps, frequency)),
                ],
                names=schema.names,
            )
            serial += 1

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_answers(count_distinct(batches, piece_counter(tokenizer_path, shared.value)))

    def add_up(block: pa.Table, answers: pa.Table) -> pa.Table:
        pieces = unpack_answers(answers, block["n_words"][0].as_py())
        distinct, steps, frequency = (unpack(block[n][0].as_py()) for n in ("distinct", "steps", "frequency"))
        document = np.repeat(np.arange(len(distinct)), distinct)
        place = np.cumsum(steps)
        place -= np.repeat((place - steps)[(np.cumsum(distinct) - distinct)[distinct > 0]], distinct[distinct > 0])
        tokens = np.bincount(document, weights=pieces[place] * frequency, minlength=len(distinct))
        rows = block["docs"].combine_chunks().flatten()
        return pa.table([*rows.flatten(), pa.array(tokens.astype(np.int64))], names=[*(f.name for f in own), "n_tokens"])

    path = scratch_path(spark, "token_counts")
    try:
        source.mapInArrow(make_blocks, schema).write.option("compression", "zstd").parquet(path)
        blocks = spark.read.schema(schema).parquet(path)
        asked = blocks.select("block", F.posexplode("words").alias("place", "word"))
        answers = asked.repartition("word").sortWithinPartitions("word").mapInArrow(count_pieces, "block long, steps binary, pieces binary")
        frequencies = blocks.withColumn("n_words", F.size("words")).drop("words").groupBy("block")
        counted = frequencies.cogroup(answers.groupBy("block")).applyInArrow(add_up, T.StructType([*own, new[1]]))
        return counted.checkpoint().toDF(*kept, *(f.name for f in new))
    finally:
        remove_own_folder(spark, path)


def run_token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens per document, and whether they exceed a context of ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_corpus(spark, folder, "documents"), path, keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
