import itertools
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marquee.functions.numeric import round_ratio_half_up
from marquee.operators.pairs import anchor_pair_sums, pair_sums
from marquee.operators.ranking import top_k_per_group, with_position
from marquee.operators.sketches import heavy_hitters


def _skewed_ratings(seed=7):
    """Made-up ratings: user 1 holds a third of the rows, with repeated and NULL ratings."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(600):
        rows.append((1, rnd.randint(1, 40), rnd.choice([1, 2, 3, 4, 5, 5, None])))
    for _ in range(1200):
        rows.append((rnd.randint(2, 60), rnd.randint(1, 40), rnd.choice([1, 3, 4, 4, 5, None])))
    rows += rows[:50]  # exact repeats
    return rows


def _brute_force(rows, above=3):
    by_user = defaultdict(list)
    for u, m, r in rows:
        if r is not None and r > above:
            by_user[u].append((m, r))
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for liked in by_user.values():
        for (ma, ra), (mb, rb) in itertools.permutations(liked, 2):
            if ma < mb:
                s = sums[(ma, mb)]
                s[0] += 1
                s[1] += ra * rb
                s[2] += ra * ra
                s[3] += rb * rb
    return {k: tuple(v) for k, v in sums.items()}


def test_pair_sums_match_brute_force_under_skew(spark):
    rows = _skewed_ratings()
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int")
    expected = _brute_force(rows)
    for items_per_part in (10_000, 3):
        got = {(r.item_a, r.item_b): (r.support, r.sum_xy, r.sum_xx, r.sum_yy)
               for r in pair_sums(df, items_per_part=items_per_part).collect()}
        assert got == expected


def test_anchor_pair_sums_equal_pair_rows(spark):
    rows = _skewed_ratings(11)
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int")
    expected = _brute_force(rows)
    anchor = 20
    got = {r.item: (r.support, r.sum_xy, r.sum_xx, r.sum_yy) for r in anchor_pair_sums(df, anchor).collect()}
    want = {(b if a == anchor else a): v for (a, b), v in expected.items() if anchor in (a, b)}
    assert got == want


def test_positions_across_partitions(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 1, 2, 3, 3, 3])) for i in range(5000)]
    df = spark.createDataFrame(rows, "k bigint, v int").repartition(13)
    out = with_position(df, [F.col("v").asc_nulls_first(), F.col("k").asc()]).collect()
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    assert sorted((r.position, r.k) for r in out) == [(i + 1, r[0]) for i, r in enumerate(ordered)]


def test_top_k_per_group_ties(spark):
    rows = [("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", 1)]
    df = spark.createDataFrame(rows, "g string, e string, n int")
    out = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("e").asc()], 2).collect()
    assert sorted((r.g, r.rank, r.e) for r in out) == [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")]


def test_heavy_hitters_with_a_dominant_item(spark):
    rnd = random.Random(5)
    items = ["/"] * 3000 + [f"/p{rnd.randint(0, 40)}" for _ in range(5000)] + [f"/q{i}" for i in range(4000)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "endpoint string").repartition(6)
    got = {r.endpoint: r.hits_estimate for r in heavy_hitters(df, "endpoint", share=0.01, error=0.001).collect()}
    exact = Counter(items)
    n = len(items)
    for item, hits in exact.items():
        if hits >= 0.01 * n:
            assert item in got
        if hits < 0.009 * n:
            assert item not in got
    assert all(abs(est - exact[i]) <= 0.001 * n for i, est in got.items())


def test_exact_half_up_rounding(spark):
    cases = [(9, 8, 1.13), (1, 3, 0.33), (2, 3, 0.67), (-9, 8, -1.13), (5, 1000, 0.01), (0, 4, 0.0)]
    df = spark.createDataFrame([(s, n) for s, n, _ in cases], "s bigint, n bigint")
    got = [r.v for r in df.select(round_ratio_half_up(F.col("s"), F.col("n")).alias("v")).collect()]
    assert got == [c[2] for c in cases]
    assert all(math.isfinite(v) for v in got)
