"""Text operators against plain per-document versions, on small rows that hold odd cases."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from marquee.llm import bpe, fingerprints, language_model, mixing, ordered, quality, simhash, token_counts, token_files, toxicity

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_tokens string, simhash string, toxicity string"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())


def rows():
    """Made-up texts: null, empty, blank, repeated, very long, many scripts, special tokens."""
    rnd = random.Random(1)
    words = ["the", "of", "Straße", "café", "don't", "x1", "42", "!!", "日本", "σΣ", "é"]
    prose = [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(40)]
    odd = [None, "", " ", "\n", " a  b\n\n c ", "a<|endoftext|>b <|startoftext|>", "x y \x1c z", "tab\t tab", "İ K", "la " * 30_000]
    texts = prose + odd + prose[:5] + [prose[0] + " end"]
    return [(i * 3, t, "en", None if i % 11 == 0 else f"s{i % 4}", 0, "old", "old", "old") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in rows()}


@needs_tokenizers
def test_encoding_and_decoding_equal_the_library(docs, texts):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = bpe.encode_documents(docs, path).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


@needs_tokenizers
def test_token_counts_equal_the_library(docs, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(docs, path).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert r.n_bytes == len(texts[r.doc_id].encode())


def test_each_distinct_pre_token_is_counted_once():
    class Counter:
        asked = []

        def count(self, words):
            self.asked += words
            return np.array([len(w) for w in words])

    words = sorted(["a", " the", "bcd", " x"] * 3 + [" the"] * 9)
    batches = [
        pa.RecordBatch.from_pydict({"word": words[i : i + 4], "block": list(range(i, i + len(words[i : i + 4]))), "place": [0] * len(words[i : i + 4])})
        for i in range(0, len(words), 4)
    ]
    got = pa.Table.from_batches(token_counts.count_distinct(batches, Counter()))
    assert got["pieces"].to_pylist() == list(map(len, words)) and got["block"].to_pylist() == list(range(len(words)))
    assert sorted(Counter.asked) == sorted(set(words))


def test_counts_go_back_to_their_blocks_packed():
    rnd = np.random.default_rng(1)
    blocks = {2: rnd.integers(0, 9, 40_000), 5 << 32: rnd.integers(0, 300, 20_000), 7: np.array([4])}
    rows = [(b, i, n) for b, pieces in blocks.items() for i, n in enumerate(pieces.tolist())]
    rnd.shuffle(rows)
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64()))]
    counted = pa.Table.from_arrays(columns, names=["block", "place", "pieces"])
    got = pa.Table.from_batches(token_counts.pack_answers(iter(counted.to_batches(max_chunksize=1_000)), max_rows=25_000))
    assert len(got) <= 3 * 3 and got.nbytes < 3 * len(rows)
    for block, pieces in blocks.items():
        own = got.filter(pa.array([b == block for b in got["block"].to_pylist()]))
        assert token_counts.unpack_answers(own, len(pieces)).tolist() == pieces.tolist()


@needs_tokenizers
def test_closing_signs_are_counted_apart(spark):
    texts = ["end. end.. end?! (end). 3.14, it's; x<|endoftext|>. ... .a! é: ²! a.\u0301 'll, end.\nend;\n\n", "!", "end.", " ."]
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = token_counts.count_tokens(docs, os.path.join(FOLDER, "byte_bpe_50k.json"), keep=["doc_id"]).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


@needs_tokenizers
def test_only_byte_level_files_are_counted_by_pre_token(docs):
    with pytest.raises(ValueError):
        token_counts.count_tokens(docs, os.path.join(FOLDER, "word_bpe_49k.json"))


@needs_tokenizers
def test_token_files_round_trip(docs, texts, scratch):
    path, folder = os.path.join(FOLDER, "word_bpe_49k.json"), os.path.join(scratch, "tokens")
    library = Tokenizer.from_file(path)
    manifest = token_files.write_token_files(docs, path, folder, end_id=2)
    got = {r.doc_id: r for r in token_files.read_documents(manifest, folder).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id], add_special_tokens=False).ids + [2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids_crc32) == (start, len(ids), crc)
        start += len(ids)


def slow_simhash(text):
    words = WORD.findall(lowered(text))
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, texts):
    marks = {i: slow_simhash(t) for i, t in texts.items()}
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    got = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.simhash % 2**64 for r in got} == marks
    assert {r.doc_id: r.component_id for r in got} == group
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_links_survive_large_groups():
    """Made-up fingerprints: chains of small steps inside one group."""
    rnd = random.Random(2)
    values = [rnd.getrandbits(64)]
    for _ in range(300):
        values.append(rnd.choice(values) ^ 1 << rnd.randrange(64) ^ 1 << rnd.randrange(64))
    values = np.unique(np.array(values, np.uint64))
    a, b = simhash.join_up(values, np.zeros(len(values), np.int64), 4)
    assert len(a) == len(values) - 1 and (np.bitwise_count(a ^ b) <= 4).all()


def test_crowded_variants_lose_no_link(spark):
    """Made-up fingerprints that share most bits, cut into parts of a few."""
    rnd = random.Random(5)
    base = rnd.getrandbits(62)
    values = sorted({base ^ rnd.getrandbits(9) << rnd.choice([0, 20, 50]) for _ in range(400)})
    prints = spark.createDataFrame([(v,) for v in values], "simhash long")

    def groups(links):
        group = {v: v for v in values}
        changed = True
        while changed:
            changed = False
            for a, b in links:
                least = min(group[a], group[b])
                changed |= group[a] != group[b]
                group[a] = group[b] = least
        return group

    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2]
    for most_together in (7, 50_000):
        links = [tuple(r) for r in simhash.near_links(prints, 2, most_together).collect()]
        assert all((a ^ b).bit_count() <= 2 for a, b in links)
        assert groups(links) == groups(near)


def test_near_duplicates_without_ids(spark):
    """Made-up rows: different texts without an id all stay, repeated ones once."""
    texts = ["one two three four five", "six seven eight nine ten", None, "", "one two three four five"]
    rows = [(None, t, 1) for t in texts] + [(7, texts[0], 2), (7, "eleven twelve thirteen fourteen", 3), (7, texts[0], 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, stays int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert found == sorted([(0, ""), (0, texts[1]), (7, texts[0]), (7, rows[-2][1])])


def test_fingerprints_follow_edits(docs, texts):
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    order, same = sorted(texts), {}
    for here, after in zip(order, order[1:] + order[:1]):
        text, half = texts[here], len(texts[here]) // 2
        edited = text[: len(text) - half] + texts[after][:half]
        assert got[here].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[here].n_chars == len(text) and 0 <= got[here].near_next <= 1
        assert same.setdefault(text, got[here].fingerprint) == got[here].fingerprint


def test_every_document_meets_the_next_one(spark):
    """Made-up ids in many groups, with gaps, repeats and a missing id."""
    ids = [None, *range(5, 400, 3), 8, 8, 10**12]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(4)

    def compute(ids, texts, following):
        return pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "after": pa.array(following, pa.string())})

    got = ordered.with_next_document(docs, compute, "id long, after string", group_bytes=50).collect()
    order = sorted(ids, key=lambda i: -1 if i is None else i)
    expected = [(i, f"text {j}") for i, j in zip(order, order[1:] + order[:1])]
    assert collections.Counter(map(tuple, got)) == collections.Counter(expected)


def test_chunks_resist_shifts():
    text = " ".join(str(random.Random(i).random()) for i in range(400)).encode()
    keys = fingerprints.chunk_sets([text])
    moved = fingerprints.chunk_sets([b"A few new words. " + text])
    assert fingerprints.containment(keys, moved, 1)[0] > 0.95


def test_language_model_counts_and_gain(docs, texts):
    tokens = {i: WORD.findall(lowered(t)) + [b"\n"] for i, t in texts.items()}
    counts = collections.Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    total = sum(counts.values())
    got = language_model.score_documents(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        known = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in known)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(known), sum(counts[w] > 0 for w in known), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_mix_meets_targets(docs, texts):
    got = mixing.mix_sources(docs).collect()
    words = {i: len(WORD.findall(t.encode())) for i, t in texts.items()}
    assert {r.doc_id: r.size for r in got} == words
    source = {r[0]: r[3] for r in rows()}
    taken, target, largest = collections.Counter(), {}, collections.Counter()
    for r in got:
        s = source[r.doc_id]
        taken[s] += r.taken
        target[s] = r.target
        largest[s] = max(largest[s], r.size)
        assert r.taken <= 2 * r.size and r.target <= 2 * r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(words.values()))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))


def test_mixed_rows_with_equal_or_no_ids(spark):
    rows = [(1, "a b c", "s", "x"), (1, "a b c", "s", "x"), (None, "d e", "s", "y"), (2, None, None, "z"), (3, "f", None, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    mixed = mixing.mixed_documents(docs)
    count = collections.Counter(map(tuple, mixed.collect()))
    assert mixed.columns == docs.columns and set(count) <= set(rows)
    assert count[rows[0]] % 2 == 0 and all(n <= 2 * rows.count(r) for r, n in count.items())


def labelled(spark):
    """Made-up documents; every fifth is rude, every seventh is shouted spam."""
    rnd = random.Random(3)
    syllables = ["ta", "ri", "mo", "ken", "su", "la", "por", "en"]
    made, labels = [], []
    for i in range(1500):
        words = ["".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(rnd.randint(5, 80))]
        toxic, good = int(i % 5 == 0), int(i % 7 != 0)
        if toxic:
            words[rnd.randrange(len(words))] = rnd.choice(["grobnik", "grobbler", "vilestench"])
        text = " ".join(words) if good else "!! ".join(w.upper() for w in words) + "!!"
        made.append((i, text))
        labels.append((i, good, toxic))
    made += [(5000, None), (5001, "")]
    return spark.createDataFrame(made, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_on_the_held_out_fold(spark):
    docs, labels = labelled(spark)
    for score, name, label in (
        (toxicity.score_columns(docs, toxicity.fit_toxicity(docs, labels)), "toxicity", "toxic"),
        (quality.score_columns(docs, quality.fit_quality(docs, labels)), "quality_score", "quality"),
    ):
        found = score.join(labels, "doc_id").collect()
        held_out = [r for r in found if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
        right = sum((r[name] >= 0.5) == r[label] for r in held_out)
        assert right / len(held_out) > 0.95
        assert all(0 <= r[name] <= 1 for r in score.collect()) and score.count() == docs.count()
    kept = quality.keep_good(toxicity.drop_toxic(docs, labels), labels)
    assert kept.columns == docs.columns and 800 < kept.count() < 1100


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == 0
    assert quality.keep_good(docs, labels).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
    assert mixing.mixed_documents(docs).count() == 0
    assert fingerprints.fingerprint_documents(docs).count() == 0
    assert language_model.score_documents(docs).count() == 0
    if FOLDER:
        path = os.path.join(FOLDER, "word_bpe_49k.json")
        assert bpe.encode_documents(docs, path).count() == 0
        manifest = token_files.write_token_files(docs, path, os.path.join(scratch, "none"), 2)
        assert token_files.read_documents(manifest, os.path.join(scratch, "none")).count() == 0


def test_smoothed_classes_are_distributions():
    """Made-up counts: every class's word and opening probabilities sum to 1 and equal a plain version."""
    words = ["stupid", "stupor", "stone", "a", "abcd", "abcde", "zoo"]
    counts = np.array([[1, 9], [4, 0], [30, 2], [12, 3], [0, 1], [1, 0], [0, 2]])
    openings = sorted({w[:4] for w in words})
    by_word, by_opening = toxicity.class_probabilities(counts, np.array([openings.index(w[:4]) for w in words]))
    assert np.allclose(by_word.sum(axis=0), 1) and np.allclose(by_opening.sum(axis=0), 1) and (by_word > 0).all()

    def plain(table, shared):
        weight = max(0.75 * sum(c[k] > 0 for c in table.values()) / sum(c[k] for c in table.values()) for k in (0, 1))
        left = [sum(max(c[k] - 0.75, 0) for c in table.values()) for k in (0, 1)]
        return {key: [(1 - weight) * max(c[k] - 0.75, 0) / left[k] + weight * shared[key][k] for k in (0, 1)] for key, c in table.items()}

    table = dict(zip(words, counts.tolist(), strict=True))
    kinds = {o: [sum(c[k] > 0 for w, c in table.items() if w[:4] == o) for k in (0, 1)] for o in openings}
    everything = sum(map(sum, kinds.values()))
    opened = plain(kinds, {o: [sum(c) / everything] * 2 for o, c in kinds.items()})
    share = {w: sum(c) / sum(sum(d) for v, d in table.items() if v[:4] == w[:4]) for w, c in table.items()}
    want = plain(table, {w: [p * share[w] for p in opened[w[:4]]] for w in words})
    assert np.allclose(by_word, [want[w] for w in words])


def test_toxicity_with_one_class(spark):
    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(20)] + [(99, None)], "doc_id long, text string")
    for label in (0, 1):
        labels = spark.createDataFrame([(i, 1, label) for i in range(20)], "doc_id long, quality int, toxic int")
        scored = toxicity.score_columns(docs, toxicity.fit_toxicity(docs, labels))
        assert all(abs(r.toxicity - label) < 1e-12 for r in scored.collect())


def test_stages_keep_columns_with_any_name(spark):
    """Columns named like those that the stages make, or with a dot, come through unchanged."""
    docs, labels = labelled(spark)
    for name in ("_id", "_text", "_key", "_toxicity", "toxicity", "Quality_Score", "id_key", "text_key", "own_key", "mix_key", "a.b"):
        docs = docs.withColumn(name, docs["doc_id"] * 2)
    docs = docs.withColumn("source", docs["text"].substr(1, 1))
    stages = [
        lambda d: toxicity.drop_toxic(d, labels), lambda d: quality.keep_good(d, labels), simhash.drop_near_duplicates, mixing.mixed_documents
    ]
    for stage in stages:
        kept = stage(docs)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[i] == r["doc_id"] * 2 for r in rows for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source"))
