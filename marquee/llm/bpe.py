"""BPE encoding and decoding of whole documents.

A block's distinct words are cut into the tokenizer's pieces, the distinct pieces are
merged together over a pair occurrence index, and the ids are then strung together per
document.  Normalising and cutting follow the tokenizer file: words of Latin letters go
through its own pattern in one pass, all others through the tokenizers library.
"""

from __future__ import annotations

import functools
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

from marquee.llm.blocks import Words, add_text_columns
from marquee.llm.pair_index import MergeRules, byte_alphabet, encode_pieces
from marquee.llm.tables import read_corpus

# Ids put together at a time; bounds the memory of the arrays behind them.
_IDS_AT_ONCE = 2_000_000


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one after another."""
    ends = np.cumsum(lengths)
    shift = starts - (ends - lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, lengths)


class WordEncoder:
    """Encodes texts as the tokenizer file does, for files that lower-case their text,
    drop white space and cut inside words only."""

    def __init__(self, tokenizer_json: str):
        import regex
        from tokenizers import Tokenizer

        self.rules = MergeRules(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_padding()
        self.library.no_truncation()
        parts = json.loads(tokenizer_json)
        steps = [n["type"] for n in parts["normalizer"]["normalizers"]]
        cut = parts["pre_tokenizer"]["pretokenizers"][0]
        if steps != ["NFC", "Replace", "Lowercase"] or cut["behavior"] != "Removed" or not cut["invert"]:
            raise ValueError("expected a tokenizer that lower-cases text and drops white space")
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._cut = regex.compile(cut["pattern"]["Regex"] + r"|\n")
        self._split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        # Below U+0300 composing changes nothing and all Unicode versions agree on letters.
        self._unusual = "|".join([r"[^\x{00}-\x{2ff}]", *map(re.escape, self.added)])
        self._to_byte = {c: b for b, c in enumerate(byte_alphabet())}
        self.tokens = pa.array([self.library.id_to_token(i) or "" for i in range(self.library.get_vocab_size())])

    def _library_pieces(self, word: str) -> list[bytes | int]:
        """Pieces of one word by the library; added tokens come as their ids."""
        out: list[bytes | int] = []
        for part in self._split_added.split(word) if self._split_added else [word]:
            if part in self.added:
                out.append(self.added[part])
            elif part:
                normal = self.library.normalizer.normalize_str(part)
                pieces = self.library.pre_tokenizer.pre_tokenize_str(normal)
                out += [bytes(self._to_byte[c] for c in piece) for piece, _ in pieces if piece]
        return out

    def vocabulary_ids(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """ids, and where each word's ids start and how many they are."""
        odd = pc.match_substring_regex(vocabulary, self._unusual).to_numpy(zero_copy_only=False)
        plain = np.flatnonzero(~odd)
        joined = "".join(w + "\n" for w in vocabulary.take(pa.array(plain)).to_pylist()).lower()
        flat = pa.array(self._cut.findall(joined), pa.string()).dictionary_encode()
        pieces: list[bytes | int] = [p.encode() for p in flat.dictionary.to_pylist()]
        codes = flat.indices.to_numpy(zero_copy_only=False)
        owner = np.empty(0, np.int64)
        if len(codes):
            breaks = codes == pieces.index(b"\n")
            owner = plain[np.cumsum(breaks) - breaks][~breaks] if breaks[-1] else owner
            codes = codes[~breaks]
        known = {p: i for i, p in enumerate(pieces)} if odd.any() else {}
        more_codes, more_owner = [], []
        for w in np.flatnonzero(odd).tolist():
            for piece in self._library_pieces(vocabulary[w].as_py()):
                if piece not in known:
                    known[piece] = len(pieces)
                    pieces.append(piece)
                more_codes.append(known[piece])
                more_owner.append(w)
        codes = np.concatenate([codes, np.array(more_codes, dtype=np.int64)]).astype(np.int64)
        owner = np.concatenate([owner, np.array(more_owner, dtype=np.int64)]).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        codes, owner = codes[order], owner[order]

        # An added token takes the place of a one-byte piece, whose single id is then set.
        ids, starts = encode_pieces([p if isinstance(p, bytes) else b"x" for p in pieces], self.rules)
        for i, piece in enumerate(pieces):
            if isinstance(piece, int):
                ids[starts[i]] = piece
        counts = np.diff(starts)
        per_word = np.bincount(owner, weights=counts[codes], minlength=len(vocabulary)).astype(np.int64)
        flat_ids = ids[ranges(starts[codes], counts[codes])]
        return flat_ids, np.cumsum(per_word) - per_word, per_word

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """(documents, all their ids in a row, ids per document), a bounded number at a time."""
        words = Words(texts)
        ids, starts, counts = self.vocabulary_ids(words.vocabulary)
        per_word = counts[words.codes]
        per_doc = words.per_document(per_word)
        ends, first = np.cumsum(per_doc), 0
        while first < len(texts):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + _IDS_AT_ONCE, side="right")))
            span = slice(int(words.starts[first]), int(words.starts[last]))
            yield slice(first, last), ids[ranges(starts[words.codes[span]], per_word[span])], per_doc[first:last]
            first = last

    def decode(self, ids: np.ndarray, per_doc: np.ndarray) -> pa.Array:
        """The text of each document's ids, special tokens included."""
        offsets = pa.array(np.concatenate([[0], np.cumsum(per_doc)]).astype(np.int64))
        lists = pa.LargeListArray.from_arrays(offsets, self.tokens.take(pa.array(ids)))
        if self.library.decoder is None:
            return pc.binary_join(lists, " ")
        return pa.array([self.library.decoder.decode(tokens) for tokens in lists.to_pylist()], pa.string())


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return WordEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_path: str, keep: list[str] | None = None, decode: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, ``token_ids`` and, if asked for, ``decoded``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers.  ``decoded`` is
    the text that the ids stand for.  Null texts count as empty: no ids, an empty text.
    Input columns are kept; one already named like a new column is replaced.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def make():
        encoder = word_encoder(tokenizer.value)

        def compute(texts: pa.Array):
            for rows, ids, per_doc in encoder.encode(texts):
                ends = np.cumsum(per_doc) * 4
                offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32)).buffers()[1]
                packed = pa.Array.from_buffers(pa.binary(), len(per_doc), [None, offsets, pa.py_buffer(ids.astype("<u4").tobytes())])
                columns = [pa.array(per_doc.astype(np.int64)), packed]
                yield rows, columns + ([encoder.decode(ids, per_doc).cast(pa.string())] if decode else [])

        return compute

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())]
    return add_text_columns(docs, "text", make, fields + [T.StructField("decoded", T.StringType())] * decode, keep)


def encode_with_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """doc_id, n_tokens, token_ids and the SHA-256 of the packed ids and of the decoded text."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, path, keep=["doc_id"]).select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def run_bpe_round_trip(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    return encode_with_digests(read_corpus(spark, folder, "documents"), tokenizer_path).drop("token_ids")
