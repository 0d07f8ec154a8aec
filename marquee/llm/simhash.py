"""Near duplicates by SimHash, found through deletion variants of segments.

A document's fingerprint has one bit for the majority of each bit over its shingles'
hashes.  To find all fingerprints within ``distance`` bits, the 64 bits are cut into so few
segments that two such fingerprints differ by at most one bit in one of them.  Each segment
is indexed once per bit with that bit left out; two segments that differ by at most one bit
share such a variant.  Equal variants meet in one place, are compared on all 64 bits, and
leave as many links as join them up, not all pairs.  A variant that very many fingerprints
share is cut into parts, and every two parts meet in a place of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.blocks import add_text_columns
from marquee.llm.components import connected_components
from marquee.llm.tables import free_name, read_corpus
from marquee.session import ensure_checkpointing, scratch_path

SEED = 42
_SHINGLES_AT_ONCE = 250_000
_BLOCK_BYTES = 4 << 20  # several positions are kept for each word
_SPACE, _ENDS = r"[\t-\r ]+", "\t\n\v\f\r "


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """64-bit fingerprints of the texts, as unsigned integers.

    Letters A to Z are lowered and white space counts as one space.  A text of fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    clean = pc.replace_substring_regex(pc.utf8_trim(pc.ascii_lower(texts), _ENDS), _SPACE, " ")
    size = pc.binary_length(clean).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = "\n".join(clean.to_pylist()).encode()  # a text's words have no line break left
    data = np.frombuffer(joined, np.uint8)
    breaks = np.append(np.flatnonzero((data == 32) | (data == 10)), len(data))  # ends of all words
    text_ends = np.cumsum(size + 1) - 1
    last_word = np.searchsorted(breaks, text_ends)
    words = np.diff(last_word, prepend=-1)
    words[size == 0] = 0
    shingles = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
    first_word = last_word - np.maximum(words, 1) + 1
    owner = np.repeat(np.arange(len(size)), shingles)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first_word[owner]
    begin = np.where(at > 0, breaks[at - 1] + 1, 0)
    end = breaks[np.minimum(at + shingle_words - 1, last_word[owner])]

    ones = np.zeros((len(size), 64), dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(owner), _SHINGLES_AT_ONCE):
        some = slice(i, i + _SHINGLES_AT_ONCE)
        hashes = [digest(joined[a:b], SEED) for a, b in zip(begin[some].tolist(), end[some].tolist(), strict=True)]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        here = owner[some]
        starts = np.flatnonzero(np.concatenate([[True], here[1:] != here[:-1]]))
        ones[here[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > shingles[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def with_fingerprint(docs: DataFrame, shingle_words: int, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint as a signed 64-bit integer."""

    def make():
        return lambda texts: [fingerprint_texts(texts, shingle_words).view(np.int64)]

    return add_text_columns(docs, "text", make, [T.StructField("simhash", T.LongType())], keep, _BLOCK_BYTES)


def segment_masks(distance: int) -> list[int]:
    """Masks of the fewest segments of which one differs by at most one bit."""
    count = distance // 2 + 1
    cuts = [round(64 * i / count) for i in range(count + 1)]
    return [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:], strict=False)]


def join_up(values: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within ``distance`` bits of each other in each group.

    ``groups`` is sorted.  In a group, each value not reached yet starts a search: all
    unreached values near those just reached are linked to them, so a group leaves fewer
    links than it has values.
    """
    begins = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    sizes = np.diff(np.append(begins, len(groups)))
    left, right = [], []
    pairs = begins[sizes == 2]
    near = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance
    left.append(values[pairs][near])
    right.append(values[pairs + 1][near])
    for a, n in zip(begins[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        rest = values[a : a + n]
        while len(rest) > 1:
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                node = reached.pop()
                near = np.bitwise_count(rest ^ node) <= distance
                if near.any():
                    found = rest[near]
                    left.append(np.full(len(found), node, values.dtype))
                    right.append(found)
                    reached.extend(found)
                    rest = rest[~near]
    return np.concatenate(left), np.concatenate(right)


def near_links(fingerprints: DataFrame, distance: int, most_together: int = 50_000) -> DataFrame:
    """(a, b) links between distinct fingerprints (column ``simhash``) that join up all
    those within ``distance`` bits.

    About ``2 * most_together`` fingerprints meet in one place at most; this bounds memory
    and leaves the result as it is.
    """

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    variants = [
        F.struct(F.lit(64 * s + bit).alias("kind"), F.col("simhash").bitwiseAND(F.lit(signed(mask & ~(1 << bit)))).alias("rest"))
        for s, mask in enumerate(segment_masks(distance))
        for bit in range(64)
        if mask >> bit & 1
    ]
    indexed = fingerprints.select("simhash", F.explode(F.array(*variants)).alias("v")).select(
        "simhash", F.xxhash64("v.kind", "v.rest").alias("variant")
    )
    crowded = indexed.groupBy("variant").agg(F.ceil(F.count("*") / most_together).alias("parts")).where("parts > 1")
    path = scratch_path(fingerprints.sparkSession, "crowded_variants")
    crowded.write.parquet(path)  # Spark then knows its size, which is mostly nothing
    crowded = fingerprints.sparkSession.read.parquet(path)
    own = F.pmod(F.xxhash64("simhash"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda part: part != own)
    places = F.transform(others, lambda part: F.xxhash64("variant", F.least(part, own), F.greatest(part, own)))
    indexed = indexed.join(crowded, "variant", "left").select(
        "simhash", F.explode(F.when(F.col("parts").isNull(), F.array("variant")).otherwise(places)).alias("variant")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, variants = np.empty(0, np.uint64), np.empty(0, np.int64)

        def linked(values, variants):
            a, b = join_up(values, variants, distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            values = np.concatenate([values, batch.column("simhash").to_numpy().view(np.uint64)])
            variants = np.concatenate([variants, batch.column("variant").to_numpy()])
            whole = int(np.searchsorted(variants, variants[-1])) if len(variants) else 0  # the last group may go on
            if whole:
                yield linked(values[:whole], variants[:whole])
                values, variants = values[whole:], variants[whole:]
        if len(values):
            yield linked(values, variants)

    met = indexed.repartition("variant").sortWithinPartitions("variant")
    return met.mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, text_hash, simhash, component_id, stays) of every document.

    ``component_id`` is the least doc_id that can be reached through links of at most
    ``distance`` differing bits.  Documents without words share fingerprint 0 and are linked
    like any others.  A null doc_id never stands for a group that has another id.  ``stays``
    marks the group's document with the least doc_id and, among equal ids, the least hash.
    """
    ensure_checkpointing(docs.sparkSession)
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    marked = with_fingerprint(hashed, shingle_words, keep=["doc_id", "text_hash"]).checkpoint()
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = marked.groupBy("simhash").agg(F.min(rank).alias("first")).checkpoint()
    roots = connected_components(near_links(distinct.select("simhash"), distance))
    grouped = distinct.join(roots, distinct["simhash"] == roots["node"], "left").select(
        "simhash", "first", F.coalesce("root", "simhash").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("first").alias("least"))
    components = grouped.join(least, "root").select("simhash", "least")
    return marked.join(components, "simhash").select(
        "doc_id", "text_hash", "simhash", F.col("least.doc_id").alias("component_id"), (rank == F.col("least")).alias("stays")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group, the one with the least doc_id, with its own columns.

    Of rows that repeat both id and text one stays.  Texts without an id stay unless they
    are near another text.
    """

    number, digest = free_name(docs, "id_key"), free_name(docs, "text_key")

    def keys(text_hash: Column) -> list[Column]:
        return [F.coalesce("doc_id", F.lit(-(1 << 63))).alias(number), text_hash.alias(digest)]

    groups = near_duplicate_groups(docs, shingle_words, distance)
    kept = groups.where("stays").select(*keys(F.col("text_hash"))).distinct()
    found = docs.select("*", *keys(F.xxhash64("text"))).join(kept, [number, digest], "left_semi")
    return found.dropDuplicates([number, digest]).drop(number, digest)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
