"""Filter audit, repeated passages and the Merkle manifest against plain versions, on small rows."""

import itertools
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import filter_audit, manifest, repeated_passages

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "part string, mask int, digest string, block long, kept string, position string, group long, tree int, leaf string"
)
EXTRA = ["old", 1, "old", 2, "old", "old", 3, 4, "old"]  # columns named like those the operators make
LABELS = "doc_id long, quality int, toxic int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows():
    """Made-up texts: null, empty, blank, copied, very long, repeated inside, with shared passages."""
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Straße", "ÉTÉ", "A$", "日本", "UPPER CASE"]
    passage = " ".join(rnd.choices(vocabulary, k=35))
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.choice([3, 19, 20, 21, 60, 150]))) for _ in range(40)]
    texts += [f"{texts[i]}  {passage}\t{texts[i + 1]}" for i in range(8)]
    texts += [None, "", " \n", "a " * 21, "a " * 20, "b a " * 400, " ".join(rnd.choices(vocabulary, k=30_000)), passage, "TALL", *texts[:6]]
    order = rnd.sample(range(len(texts)), len(texts))
    return [
        (1000 - 7 * i, texts[i], [None, "", "en", "de"][i % 4], None if i % 9 == 0 else f"s{i % 3 if i % 10 else 'once'}", i if i % 5 else None, *EXTRA)
        for i in order
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5).cache()


def slow_audit(documents, labels):
    """Apply the filters of every order one after the other, per part."""
    failures, seen = {}, set()
    for doc_id, text, lang, *_ in sorted(documents, key=lambda r: r[0]):
        text, found = text or "", words(text)
        checks = {
            "A": len(found) < 100,
            "B": 100 * len(set(found)) < 80 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": text in seen,
        }
        seen.add(text)
        failures.setdefault(lang or "", {})[doc_id] = {name for name, failed in checks.items() if failed}
    report = {}
    for part, failed in failures.items():
        for order in itertools.permutations("ABCDE"):
            left = set(failed)
            for step, name in enumerate(order, 1):
                gone = {d for d in left if name in failed[d]}
                left -= gone
                report[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for f in failed.values()) - len(gone), sum(f == {name} for f in failed.values()),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone),
                ]
    for (part, order, step), values in report.items():
        name = order[step - 1]
        values.append(sum(v[1] for (p, o, s), v in report.items() if p == part and o[s - 1] == name))
    return report


def test_filter_audit_equals_every_order(spark, docs):
    labels = {r[0]: (r[0] % 2, None if r[0] % 3 else 1) for r in rows() if r[0] % 5}
    table = spark.createDataFrame([(d, *v) for d, v in labels.items()] + [(None, 1, 1)], LABELS)
    got = filter_audit.audit_filters(filter_audit.count_failures(docs, table)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == slow_audit(rows(), labels)


def test_filter_audit_of_nothing_and_of_repeated_rows(spark, docs):
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit.audit_filters(filter_audit.count_failures(docs.limit(0), labels)).count() == 0
    counts = filter_audit.count_failures(docs.union(docs), labels)
    passing = counts.where(F.col("mask").bitwiseAND(filter_audit.COPY) == 0).agg(F.sum("documents")).first()[0]
    assert passing == len({r[1] or "" for r in rows()})
    assert counts.agg(F.sum("documents")).first()[0] == 2 * len(rows())


def slow_removal(texts, window):
    """Words left of each text, in the order given, with the number of words and of removed ones."""
    seen, result = set(), []
    for text in texts:
        found, gone = words(text), set()
        for start in range(len(found) - window + 1):
            key = tuple(found[start : start + window])
            if key in seen:
                gone.update(range(start, start + window))
            seen.add(key)
        result.append((len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)))
    return result


@pytest.mark.parametrize("window,first", [(20, 5), (12, 3), (4, 4), (2, 1)])
def test_repeated_passages_equal_a_plain_search(docs, window, first):
    ordered = sorted(rows(), key=lambda r: r[0])
    want = dict(zip((r[0] for r in ordered), slow_removal([r[1] for r in ordered], window), strict=True))
    got = repeated_passages.remove_repeated_passages(docs, window, first).collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == want


def test_repeated_passages_of_repeated_and_missing_ids(spark, docs):
    """Made-up rows: without ids or with equal ones, each text stays whole once."""
    text = " ".join(f"w{i}" for i in range(25))
    table = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (4, "short")], "doc_id long, text string").repartition(3)
    got = repeated_passages.remove_repeated_passages(table).collect()
    assert sorted(r.n_removed for r in got) == [0, 0, 25, 25, 25]
    assert {r.doc_id for r in got if r.kept == text} == {None}
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("passage_blocks")]


def plain_hash(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [plain_hash("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        levels.append(nodes)
    return levels


def plain_leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return plain_hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def test_manifest_proofs_equal_a_plain_tree(docs, scratch):
    folder = f"{scratch}/manifest"
    manifest.write_manifest(docs, folder)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    got = {r.doc_id: r for r in manifest.verify_documents(changed, folder).collect()}
    by_source = {}
    for row in sorted(rows(), key=lambda r: r[0]):
        by_source.setdefault(row[3], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([plain_leaf(r) for r in by_source[s]]) for s in names]
    top = plain_tree([t[-1][0] for t in trees])
    assert len(got) == len(rows())
    for number, name in enumerate(names):
        for place, row in enumerate(by_source[name]):
            text = row[1] + "!" if row[0] % 4 == 0 and row[1] is not None else row[1]
            digest, proof = plain_leaf((row[0], text, *row[2:])), ""
            for levels, at in ((trees[number], place), (top, number)):
                for level in levels[:-1]:
                    run, own = level[at // 16 * 16 :][:16], at % 16
                    proof += "".join(run[:own] + run[own + 1 :])
                    digest, at = plain_hash("".join([*run[:own], digest, *run[own + 1 :]])), at // 16
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root) == (trees[number][0][place], trees[number][-1][0], top[-1][0])
            assert (r.proof_sha256, r.folded_root, r.verified) == (plain_hash(proof), digest, text == row[1])


def test_manifest_of_repeated_unlisted_and_no_rows(docs, scratch):
    twice = docs.union(docs).union(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    manifest.write_manifest(twice, f"{scratch}/twice")
    assert {r.verified for r in manifest.verify_documents(twice, f"{scratch}/twice").collect()} == {True}
    new = docs.limit(2).withColumn("doc_id", F.col("doc_id") + 10_000)
    for r in manifest.verify_documents(new, f"{scratch}/twice").collect():
        assert r.root and not r.verified and r.leaf is None and r.folded_root is None
    manifest.write_manifest(docs.limit(0), f"{scratch}/none")
    assert {r.verified for r in manifest.verify_documents(new, f"{scratch}/none").collect()} == {False}


def test_missing_nodes_are_the_fewest():
    """A whole run needs nothing below its parent; a lone leaf needs every sibling on its way."""
    run = np.arange(16, 32)
    wanted = manifest.missing_nodes(np.ones(16, np.int64), run, np.full(16, 300), 1)
    assert wanted == [(1, 1, p) for p in range(16) if p != 1] + [(1, 2, 1)]
    alone = manifest.missing_nodes(np.array([1]), np.array([17]), np.array([300]), 3)
    assert len(alone) == 15 + 15 + 1 + 2
