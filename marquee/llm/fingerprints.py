"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last 16 bytes decides where a chunk ends, so an insertion or a
cut changes only the chunks around it.  Below the normal chunk length a boundary needs a
rarer hash than above it, which keeps lengths even.  A fingerprint is the set of chunk
digests with the chunks' lengths; what share of a text's chunk length lies in another's set
measures how far the one contains the other.  All steps run over many texts at once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.ordered import with_next_document
from marquee.llm.tables import read_corpus

SHORTEST, NORMAL, LONGEST = 16, 48, 192
RARE, COMMON = np.uint16(0xFE00), np.uint16(0xF000)  # 1 position in 128, 1 in 16
_BYTES_AT_ONCE = 4 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_GEAR = (_BYTE >> np.uint64(48)).astype(np.uint16)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _next_true(flags: np.ndarray) -> np.ndarray:
    """For each position, the first one from there on that is true (else the length)."""
    n = len(flags)
    places = np.where(flags, np.arange(n, dtype=np.int32), np.int32(n))
    return np.append(np.minimum.accumulate(places[::-1])[::-1], np.int32(n))


def chunk_ends(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of the chunks of all texts; ``data`` holds their bytes in a row."""
    gear = _GEAR[data]
    for shift in (1, 2, 4, 8):
        gear[shift:] += gear[:-shift] << np.uint16(shift)
    rare, common = _next_true((gear & RARE) == 0), _next_true((gear & COMMON) == 0)
    text = np.flatnonzero(ends > starts)
    at, last = starts[text], ends[text]
    found = []
    while len(text):  # one chunk of every unfinished text at a time
        normal = np.minimum(at + NORMAL, last)
        cut = rare[np.minimum(at + SHORTEST - 1, last)]
        cut = np.where(cut >= normal, np.minimum(common[normal], at + LONGEST - 1), cut) + 1
        cut = np.minimum(cut, last)
        found.append((text, at, cut))
        more = cut < last
        text, at, last = text[more], cut[more], last[more]
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def chunk_sets(texts: list[bytes]) -> np.ndarray:
    """Sorted distinct keys of all texts' chunks: text (24 bits), digest (32), length (8)."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    out, first = [], 0
    stops = np.cumsum(sizes)
    while first < len(texts):
        done = stops[first - 1] if first else 0
        until = max(first + 1, int(np.searchsorted(stops, done + _BYTES_AT_ONCE, side="right")))
        data = np.frombuffer(b"".join(texts[first:until]), np.uint8)
        ends = stops[first:until] - done
        text, a, b = chunk_ends(data, ends - sizes[first:until], ends)
        with np.errstate(over="ignore"):
            # Digests come from prefix sums of byte values times powers of an odd base,
            # moved back to power zero, so equal chunks agree wherever they stand.
            power = np.full(len(data) + 1, _BASE, np.uint64)
            power[0] = 1
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * np.multiply.accumulate(power)[:-1])])
            power[1:] = _BASE_INVERSE
            digest = _mix((sums[b] - sums[a]) * np.multiply.accumulate(power)[a]) >> np.uint64(32)
        keys = ((text + first).astype(np.uint64) << np.uint64(40)) | (digest << np.uint64(8)) | (b - a).astype(np.uint64)
        out.append(keys)
        first = until
    keys = np.sort(np.concatenate(out)) if out else np.empty(0, np.uint64)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def fingerprints(keys: np.ndarray, n: int) -> list[str]:
    """Hex text of each chunk set: ten digits for a chunk, eight of digest and two of length."""
    cuts = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(40))
    packed = keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()
    return [packed[5 * a : 5 * b].hex() for a, b in zip(cuts.tolist(), cuts.tolist()[1:], strict=False)]


def containment(keys: np.ndarray, other: np.ndarray, n: int) -> np.ndarray:
    """Share of each text's chunk length that the other text of the same number has too.

    Two texts without chunks (both empty) are alike; an empty one is unlike any other.
    """
    text, length = (keys >> np.uint64(40)).astype(np.int64), (keys & np.uint64(0xFF)).astype(float)
    at = np.minimum(np.searchsorted(other, keys), max(0, len(other) - 1))
    shared = other[at] == keys if len(other) else np.zeros(len(keys), bool)
    total = np.bincount(text, weights=length, minlength=n)
    common = np.bincount(text, weights=length * shared, minlength=n)
    both_empty = (total == 0) & (np.bincount((other >> np.uint64(40)).astype(np.int64), minlength=n) == 0)
    return np.where(both_empty, 1.0, common / np.maximum(total, 1))


def _compare(ids: list[int | None], texts: list[str], following: list[str]) -> pa.RecordBatch:
    n = len(texts)
    edited = [(t[: len(t) - len(t) // 2] + f[: len(t) // 2]).encode() for t, f in zip(texts, following, strict=True)]
    own, changed = chunk_sets([t.encode() for t in texts]), chunk_sets(edited)
    after = chunk_sets([f.encode() for f in following])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array(list(map(len, texts)), pa.int64()),
            pa.array([hashlib.sha256(e).hexdigest() for e in edited], pa.string()),
            pa.array(fingerprints(own, n), pa.string()),
            pa.array(fingerprints(changed, n), pa.string()),
            pa.array(containment(own, changed, n), pa.float64()),
            pa.array(containment(own, after, n), pa.float64()),
        ],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited form, whose second half is the next document's start."""
    return with_next_document(
        docs,
        _compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they are to an edit and to the next one."""
    return fingerprint_documents(read_corpus(spark, folder, "documents"))
