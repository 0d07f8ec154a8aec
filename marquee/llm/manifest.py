"""Merkle manifest of a data set: prove that documents are unchanged, many at a time.

Each document's digest is a leaf.  A source's leaves, in order of their ids, are hashed in
runs of 16 up to the source's root, and the sources' roots in the same way up to the root of
the data set.  Whoever trusts that one digest can check any documents against it.

Documents that lie together in the manifest are checked together (an octopus multiproof):
from their places alone follows the smallest set of nodes that can't be derived from them.
These are fetched once for the whole group, the inner nodes that its documents share are
derived once, and each document's own proof is then put together locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import with_position

ARITY = 16
GROUP_LEAVES = 4096
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = 0  # the tree above the sources; theirs are numbered from 1

VERIFIED_SCHEMA = (
    "doc_id long, source string, leaf string, subroot string, root string, proof_sha256 string, "
    "folded_root string, verified boolean"
)


def leaf_digest() -> Column:
    """SHA-256 of a document's fields, each as its length in bytes, a colon and its value.

    A null is written as ``-``, so it differs from an empty value.
    """
    parts = []
    for name in FIELDS:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _numbered(docs: DataFrame) -> DataFrame:
    """source, doc_id, leaf and ``copy``, which tells rows of equal source and id apart."""
    same = Window.partitionBy("source", "doc_id").orderBy("leaf")
    return docs.select("source", "doc_id", leaf_digest().alias("leaf")).withColumn("copy", F.row_number().over(same))


def _write_levels(spark: SparkSession, nodes: DataFrame, folder: str) -> DataFrame:
    """Hash runs of nodes level by level below ``folder`` until each tree has one; return those.

    ``nodes`` are (tree, place, size, digest), ``size`` being the tree's nodes on that level.
    """
    largest, level, roots = nodes.agg(F.max("size")).first()[0] or 0, 0, nodes.where("size = 1")
    while largest > 1:
        run = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
        nodes = (
            nodes.where("size > 1")
            .groupBy("tree", F.expr(f"place div {ARITY}").alias("place"), F.expr(f"(size + {ARITY - 1}) div {ARITY}").alias("size"))
            .agg(F.sha2(F.array_join(run, ""), 256).alias("digest"))
        )
        level, largest = level + 1, -(-largest // ARITY)
        nodes.write.parquet(f"{folder}/level={level}")
        nodes = spark.read.parquet(f"{folder}/level={level}")
        roots = roots.union(nodes.where("size = 1"))
    return roots


def write_manifest(docs: DataFrame, folder: str) -> None:
    """Write the manifest of ``docs`` to the new folder ``folder``.

    Documents need the columns of ``FIELDS``; others are not covered.  Sources come in the
    order of their bytes, a missing one first, and so do missing ids.  Rows that repeat
    source and id come in the order of their digests.
    """
    spark = docs.sparkSession
    placed = with_position(_numbered(docs), [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("copy")])
    placed = placed.withColumn("group", F.expr(f"(position - 1) div {GROUP_LEAVES}"))
    # One row per source and group tells every document where its source starts, so a
    # large source is never one join key.
    spans = placed.groupBy("source", "group").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("size"))
    sources = spans.groupBy("source").agg(F.min("start").alias("start"), F.sum("size").alias("size"))
    sources = with_position(sources, [F.col("source").asc_nulls_first()], "tree").withColumnRenamed("source", "of")
    spans = spans.select("source", F.col("group").alias("g")).join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("source")
    found = placed.join(spans, (F.col("group") == F.col("g")) & F.col("source").eqNullSafe(F.col("of")))
    leaves = found.select("source", "doc_id", "copy", "leaf", "group", "tree", (F.col("position") - F.col("start")).alias("place"), "size")
    leaves.write.parquet(f"{folder}/leaves")

    leaves = spark.read.parquet(f"{folder}/leaves").select("tree", "place", "size", F.col("leaf").alias("digest"))
    subroots = _write_levels(spark, leaves, f"{folder}/nodes")
    top = subroots.select(
        F.lit(TOP).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(subroots.count()).cast("long").alias("size"), "digest"
    )
    top.write.parquet(f"{folder}/top/level=0")
    _write_levels(spark, spark.read.parquet(f"{folder}/top/level=0"), f"{folder}/top")


def _climb(places: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each level below the root: its number, the runs that hold known nodes, and all nodes of these."""
    level = 0
    while size > 1:
        runs = np.unique(places // ARITY)
        inside = (runs[:, None] * ARITY + np.arange(ARITY)).ravel()
        yield level, runs, inside[inside < size]
        places, size, level = runs, -(-size // ARITY), level + 1


def missing_nodes(trees: np.ndarray, places: np.ndarray, sizes: np.ndarray, sources: int) -> list[tuple[int, int, int]]:
    """The fewest nodes (tree, level, place) that prove these leaves together with the leaves themselves."""
    wanted = []
    present, first = np.unique(trees, return_index=True)
    for tree, known, size in [
        *((int(t), np.unique(places[trees == t]), int(sizes[i])) for t, i in zip(present, first, strict=True)),
        (TOP, present - 1, sources),
    ]:
        for level, runs, inside in _climb(known, size):
            wanted += [(tree, level, p) for p in np.setdiff1d(inside, known, assume_unique=True).tolist()]
            known = runs
    return wanted


def _digest(texts: list[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


class GroupProof:
    """All nodes that a group of leaves needs: given ones, and shared inner ones derived from them."""

    def __init__(self, leaves: dict[tuple[int, int], str], sizes: dict[int, int], fetched: dict[tuple[int, int, int], str], sources: int):
        self.nodes = fetched | {(t, 0, p): d for (t, p), d in leaves.items()}
        self.sizes = sizes | {TOP: sources}
        for tree, size in sizes.items():
            self.nodes[TOP, 0, tree - 1] = self._derive(tree, [p for t, p in leaves if t == tree], size)
        self._derive(TOP, [t - 1 for t in sizes], sources)

    def _derive(self, tree: int, places: list[int], size: int) -> str:
        top = (tree, 0, 0)
        for level, runs, _ in _climb(np.array(places), size):
            for run in runs.tolist():
                top = (tree, level + 1, run)
                self.nodes[top] = _digest(self._run(tree, level, run))
        return self.nodes[top]

    def _run(self, tree: int, level: int, run: int) -> list[str]:
        size = -(-self.sizes[tree] // ARITY**level)
        return [self.nodes[tree, level, p] for p in range(run * ARITY, min(size, (run + 1) * ARITY))]

    def fold(self, tree: int, place: int, leaf: str) -> tuple[str, str]:
        """The digest of the leaf's proof, and the root that ``leaf`` gives with it."""
        proof: list[str] = []
        for t, at in ((tree, place), (TOP, tree - 1)):
            size, level = self.sizes[t], 0
            while size > 1:
                run = self._run(t, level, at // ARITY)
                own = at % ARITY
                proof += run[:own] + run[own + 1 :]
                leaf = _digest([*run[:own], leaf, *run[own + 1 :]])
                at, size, level = at // ARITY, -(-size // ARITY), level + 1
        return _digest(proof), leaf


def verify_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Check documents as they are now against the manifest in ``folder``.

    Returns one row per document with its recorded leaf, its source's root, the root of the
    data set, the digest of its proof, the root that today's document gives with that proof,
    and whether the two roots agree.  A document that the manifest doesn't list is not
    verified and has none of the digests but the root.
    """
    spark = docs.sparkSession
    known = spark.read.parquet(f"{folder}/leaves")
    top = spark.read.parquet(f"{folder}/top")
    head = top.where("size = 1").first()
    if head is None:  # an empty data set
        missing = [F.lit(None).cast("string").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
        return docs.select("doc_id", "source", *missing, F.lit(False).alias("verified"))
    root, sources = head["digest"], top.where("level = 0").count()
    levels = [known.select("tree", F.lit(0).alias("level"), "place", F.col("leaf").alias("digest"))]
    levels.append(top.select("tree", "level", "place", "digest"))
    if known.where("size > 1").limit(1).count():
        levels.append(spark.read.parquet(f"{folder}/nodes").select("tree", "level", "place", "digest"))
    nodes = levels[0]
    for more in levels[1:]:
        nodes = nodes.union(more)

    now = _numbered(docs).select(F.col("source").alias("s"), F.col("doc_id").alias("d"), F.col("copy").alias("c"), F.col("leaf").alias("seen"))
    same = F.col("s").eqNullSafe(F.col("source")) & F.col("d").eqNullSafe(F.col("doc_id")) & (F.col("c") == F.col("copy"))
    # Unlisted documents have no place; their hash spreads them over groups of their own.
    unlisted = -1 - F.pmod(F.xxhash64("seen"), F.lit(1 << 20))
    checked = now.join(known, same, "left").select(
        F.coalesce("group", unlisted).alias("group"), F.col("d").alias("doc_id"), F.col("s").alias("source"), "seen", "leaf", "tree", "place", "size"
    ).checkpoint()

    def plan(group: pa.Table) -> pa.Table:
        places = [group[c].to_numpy() for c in ("tree", "place", "size")]
        wanted = missing_nodes(*places, sources)
        tree, level, place = zip(*wanted, strict=True) if wanted else ((), (), ())
        return pa.table(
            [pa.array([group["group"][0].as_py()] * len(wanted), pa.int64()), pa.array(tree, pa.int64()), pa.array(level, pa.int32()), pa.array(place, pa.int64())],
            names=["group", "tree", "level", "place"],
        )

    wanted = checked.where("tree is not null").select("group", "tree", "place", "size").groupBy("group").applyInArrow(
        plan, "group long, tree long, level int, place long"
    )
    fetched = wanted.join(nodes, ["tree", "level", "place"])

    def expand(group: pa.Table, given: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        listed = [r for r in rows if r["tree"] is not None]
        if listed:
            extra = {(r["tree"], r["level"], r["place"]): r["digest"] for r in given.to_pylist()}
            leaves = {(r["tree"], r["place"]): r["leaf"] for r in listed}
            proof = GroupProof(leaves, {r["tree"]: r["size"] for r in listed}, extra, sources)
        for r in rows:
            r |= {"root": root, "subroot": None, "proof_sha256": None, "folded_root": None}
            if r["tree"] is not None:
                r["subroot"] = proof.nodes[TOP, 0, r["tree"] - 1]
                r["proof_sha256"], r["folded_root"] = proof.fold(r["tree"], r["place"], r["seen"])
            r["verified"] = r["folded_root"] == root
        kinds = {"doc_id": pa.int64(), "verified": pa.bool_()}
        names = VERIFIED_SCHEMA.replace(",", "").split()[::2]
        return pa.table({n: pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names})

    return checked.groupBy("group").cogroup(fetched.groupBy("group")).applyInArrow(expand, VERIFIED_SCHEMA)
