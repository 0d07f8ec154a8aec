"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Each vector is rotated at random and kept as the signs of its components, packed into
words, with two correction scalars: its length and how well the signs fit it.  Bit counts
against the bit planes of a rotated query estimate their inner product, with a bound on the
error that grows with the misfit.  For each query the most promising vectors are scored
exactly; then all those whose upper bound reaches the k-th of these scores.

Queries and candidates meet in blocks: one task compares one block of each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import read_corpus

_PLANES = 8
_QUERIES_AT_ONCE = 32
_ROWS_AT_ONCE = 512


def rotation(dimension: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def pack_signs(rotated: np.ndarray) -> np.ndarray:
    """Signs of each row as 64-bit words; padding bits are 0."""
    bits = np.packbits(rotated > 0, axis=1)
    padded = np.zeros((len(bits), math.ceil(bits.shape[1] / 8) * 8), np.uint8)
    padded[:, : bits.shape[1]] = bits
    return padded.view(np.uint64)


def estimate(codes: np.ndarray, fit: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Estimated inner products of unit vectors, given as codes, with rotated queries."""
    dimension = queries.shape[1]
    low = queries.min(axis=1, keepdims=True)
    step = np.maximum((queries.max(axis=1, keepdims=True) - low) / ((1 << _PLANES) - 1), 1e-300)
    levels = np.rint((queries - low) / step).astype(np.int64)
    counts = np.zeros((len(queries), len(codes)))
    for plane in range(_PLANES):
        words = pack_signs(levels >> plane & 1)
        for w in range(codes.shape[1]):
            counts += np.bitwise_count(codes[None, :, w] & words[:, None, w]).astype(np.float64) * (1 << plane)
    ones = np.bitwise_count(codes).sum(axis=1)
    on_signs = 2 * (low * ones + step * counts) - queries.sum(axis=1, keepdims=True)
    return on_signs / math.sqrt(dimension) / fit


def exact_scores(vectors: np.ndarray, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of the chosen rows with a query, copied in parts that fit a core's cache."""
    parts = [rows[i : i + _ROWS_AT_ONCE] for i in range(0, len(rows), _ROWS_AT_ONCE)]
    return np.concatenate([np.einsum("ij,j->i", vectors.take(part, axis=0), query) for part in parts] or [np.empty(0)])


def best_first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` highest scores in order; ties go to the smaller id."""
    lowest_first = -scores
    reach = np.arange(len(scores))
    if len(scores) > k > 0:
        # Everything tied with the k-th score stays, so that the ids decide; so does NaN, which sorts last.
        reach = np.flatnonzero(~(lowest_first > np.partition(lowest_first, k - 1)[k - 1]))
    return reach[np.lexsort((ids[reach], lowest_first[reach]))[:k]]


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, width: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of each query's best ``k`` in one block of candidates.

    ``width`` is the error bound in standard deviations of the estimate.
    """
    dimension = vectors.shape[1]
    turn = rotation(dimension)
    length = np.linalg.norm(vectors, axis=1)
    rotated = (vectors / length[:, None]) @ turn
    codes = pack_signs(rotated)
    fit = np.abs(rotated).sum(axis=1) / math.sqrt(dimension)
    doubt = width * length * np.sqrt(np.maximum(1 - fit**2, 0) / max(dimension - 1, 1)) / fit
    found = []
    for i in range(0, len(queries), _QUERIES_AT_ONCE):
        some, some_ids = queries[i : i + _QUERIES_AT_ONCE], query_ids[i : i + _QUERIES_AT_ONCE]
        near = estimate(codes, fit, some @ turn) * length
        margin = doubt * np.linalg.norm(some, axis=1)[:, None]
        for q, (guess, spare, query, own) in enumerate(zip(near, margin, some, some_ids.tolist(), strict=True)):
            guess[ids == own] = -np.inf
            chosen = np.flatnonzero(guess > -np.inf)
            if len(chosen) > 3 * k:
                first = np.argpartition(guess, -2 * k)[-2 * k :]
                exact = exact_scores(vectors, first, query)
                promising = guess + spare >= np.partition(exact, -k)[-k]
                promising[first] = True
                chosen = np.flatnonzero(promising)
            score = exact_scores(vectors, chosen, query)
            best = best_first(ids[chosen], score, k)
            found.append((np.full(len(best), some_ids[q]), ids[chosen[best]], score[best]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _usable(vector: Column, dimension: int) -> Column:
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == dimension) & sound & F.exists(vector, lambda x: x != 0)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, width: float = 3.0, block_rows: int = 8192, query_rows: int = 1024
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest other vectors of each query.

    ``vectors`` has vec_id and embedding.  Vectors that are null, zero, of another length
    than most, or hold null or non-finite components take no part, and neither do rows
    without an id.  Scores are inner products in double precision; ties go to the smaller id.
    """
    data = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("query"))
    usual = data.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    data = data.where(_usable(F.col("embedding"), usual["n"] if usual else 0) & F.col("vec_id").isNotNull())
    rows, asked = data.agg(F.count("*"), F.count_if("query")).first()
    n_blocks, n_query_blocks = math.ceil(rows / block_rows) or 1, math.ceil(asked / query_rows) or 1

    def blocks(df: DataFrame, n: int, name: str) -> DataFrame:
        """Pack rows into ``n`` blocks of ids and vectors."""

        def pack(table: pa.Table) -> pa.Table:
            ids = table["vec_id"].to_numpy()
            flat = table["embedding"].combine_chunks().flatten().to_numpy()
            return pa.table({name: [table[name][0].as_py()], f"{name}_ids": [ids.tobytes()], f"{name}_data": [flat.tobytes()]})

        numbered = df.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name))
        return numbered.groupBy(name).applyInArrow(pack, f"{name} long, {name}_ids binary, {name}_data binary")

    def everywhere(df: DataFrame, n: int, name: str) -> DataFrame:
        return df.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))

    candidates = everywhere(blocks(data, n_blocks, "c"), n_query_blocks, "q")
    queries = everywhere(blocks(data.where("query"), n_query_blocks, "q"), n_blocks, "c")

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["c_ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                found = search_block(
                    ids,
                    np.frombuffer(row["c_data"]).reshape(len(ids), -1),
                    query_ids,
                    np.frombuffer(row["q_data"]).reshape(len(query_ids), -1),
                    k,
                    width,
                )
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["query_id", "vec_id", "score"])

    met = candidates.join(queries, ["q", "c"]).select("c_ids", "c_data", "q_ids", "q_data")
    best = met.mapInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
