import pytest
from pyspark.sql import functions as F

from marquee.operators.history import known_before
from marquee.operators.pairs import pair_cosine, pair_sums
from marquee.plans import movies
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (movies.run_movie_genre_signature, movies.MOVIE_GENRE_SIGNATURE_SQL),
    (movies.run_movie_title_for_id, movies.MOVIE_TITLE_FOR_ID_SQL),
    (movies.run_movie_rating_stats, movies.MOVIE_RATING_STATS_SQL),
    (movies.run_top_rated_movies, movies.TOP_RATED_MOVIES_SQL),
    (movies.run_genre_rating_stats, movies.GENRE_RATING_STATS_SQL),
    (movies.run_current_ratings, movies.CURRENT_RATINGS_SQL),
    (movies.run_rating_history_features, movies.RATING_HISTORY_FEATURES_SQL),
    (movies.run_member_rating_activity, movies.MEMBER_RATING_ACTIVITY_SQL),
    (movies.run_ratings_by_age, movies.RATINGS_BY_AGE_SQL),
    (movies.run_ratings_monthly_volume, movies.RATINGS_MONTHLY_VOLUME_SQL),
    (movies.run_ratings_quality_report, movies.RATINGS_QUALITY_REPORT_SQL),
    (movies.run_movie_views_and_raters, movies.MOVIE_VIEWS_AND_RATERS_SQL),
    (movies.run_co_liked_pair_support, movies.CO_LIKED_PAIR_SUPPORT_SQL),
    (movies.run_movie_pair_cosine, movies.MOVIE_PAIR_COSINE_SQL),
    (movies.run_movie_pair_genre_overlap, movies.MOVIE_PAIR_GENRE_OVERLAP_SQL),
    (movies.run_anchor_pair_scores, movies.ANCHOR_PAIR_SCORES_SQL),
    (movies.run_similar_movies, movies.SIMILAR_MOVIES_SQL),
    (movies.run_similar_movies_all_anchors, movies.SIMILAR_MOVIES_ALL_ANCHORS_SQL),
]

# Queries whose result may be empty at these scales with the default thresholds.
MAY_BE_EMPTY = {"run_top_rated_movies", "run_similar_movies", "run_similar_movies_all_anchors"}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    n = assert_same_rows(job(spark, folder), folder, sql)
    assert n > 0 or job.__name__ in MAY_BE_EMPTY


def test_similar_movies_non_empty_at_larger_scale(spark, data_root):
    folder = f"{data_root}/sf0.1"
    assert assert_same_rows(movies.run_similar_movies(spark, folder), folder, movies.SIMILAR_MOVIES_SQL) > 0


@pytest.mark.parametrize("support_above", [5, 20])
def test_similar_movies_lower_support(spark, data_root, support_above):
    folder = f"{data_root}/sf0.01"
    sql = movies.SIMILAR_MOVIES_SQL.replace("support > 100", f"support > {support_above}")
    got = movies.run_similar_movies(spark, folder, support_above=support_above)
    assert assert_same_rows(got, folder, sql) > 0


def test_all_anchors_agree_with_single_anchor(spark, data_root):
    folder = f"{data_root}/sf0.1"
    table = movies.run_similar_movies_all_anchors(spark, folder)
    anchors = [r.anchor_id for r in table.select("anchor_id").distinct().limit(3).collect()]
    assert anchors
    for a in anchors:
        single = [(r.movie_id, r.score) for r in movies.run_similar_movies(spark, folder, anchor=a).collect()]
        multi = [(r.movie_id, r.score) for r in table.where(F.col("anchor_id") == a).orderBy("rank").collect()]
        assert sorted(single, key=lambda t: (-t[1], t[0])) == multi


def test_cosine_hand_worked(spark):
    # (user, item, rating); user 3 rated item 1 but not item 2, so it stays out of item 1's norm.
    rows = [(1, 1, 5), (1, 2, 4), (1, 3, 2), (2, 1, 4), (2, 2, 5), (2, 3, 5), (3, 1, 5), (3, 3, 3)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int")
    got = {(r.item_a, r.item_b): (r.support, r.score) for r in pair_cosine(pair_sums(df)).collect()}
    assert set(got) == {(1, 2), (1, 3), (2, 3)}
    assert got[(1, 2)][0] == 2 and abs(got[(1, 2)][1] - 40 / 41) < 1e-12
    assert got[(1, 3)] == (1, 1.0) and got[(2, 3)] == (1, 1.0)


def test_pair_sums_do_not_depend_on_parts(spark, data_root):
    folder = f"{data_root}/odd"
    ratings = spark.read.parquet(f"{folder}/ratings.parquet")
    one = {tuple(r) for r in pair_sums(ratings).collect()}
    many = {tuple(r) for r in pair_sums(ratings, items_per_part=3).collect()}
    assert one == many and one


def test_distinct_raters_estimate(spark, data_root):
    folder = f"{data_root}/sf0.1"
    _, rows = duckdb_rows(
        folder, "SELECT movie_id, COUNT(DISTINCT user_id), COUNT(*) FROM ratings GROUP BY movie_id"
    )
    exact = {r[0]: r[1:] for r in rows}
    got = movies.run_distinct_raters_per_movie_approx(spark, folder).collect()
    assert {r.movie_id for r in got} == set(exact)
    close = 0
    for r in got:
        raters, n = exact[r.movie_id]
        assert r.rating_rows == n
        if raters < 100:
            assert r.raters_estimate == raters
        close += abs(r.raters_estimate - raters) <= 0.05 * raters
    assert close >= 0.95 * len(got)


def test_unknown_anchor_gives_no_rows(spark, medium_folder):
    assert movies.run_similar_movies(spark, medium_folder, anchor=987654321, support_above=0).count() == 0
    assert movies.run_anchor_pair_scores(spark, medium_folder, anchor=987654321).count() == 0
    assert movies.run_movie_title_for_id(spark, medium_folder, movie_id=987654321).count() == 0


def test_history_holds_nothing_from_the_same_second(spark):
    day = 86_400
    rows = [(1, 7, 5, day), (1, 7, 5, day), (1, 8, 1, day + 1), (2, 7, 2, 3 * day), (None, 7, 4, 3 * day + 5), (None, 9, 3, 9 * day)]
    rows += [(3, 7, None, day), (3, 7, 4, None)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    got = sorted(tuple(r)[2:] for r in movies.rating_history_features(ratings).collect())
    assert got == [
        (day, 5, 0, None, 0, None, None),
        (day, 5, 0, None, 0, None, None),
        (day + 1, 1, 2, 5.0, 0, None, 5.0),
        (3 * day, 2, 0, None, 2, 5.0, 11 / 3),
        (3 * day + 5, 4, 0, None, 3, 4.0, 13 / 4),
        (9 * day, 3, 1, 4.0, 0, None, 17 / 5),
    ]


def test_history_moves_ratings_once_per_group_and_never_joins(spark, medium_folder):
    plan = movies.run_rating_history_features(spark, medium_folder)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    # Three each for member and movie: totals per day, their order, the ratings.  For everybody there
    # are hours within days, whose totals are few.
    assert plan.count("Exchange") == 12


def test_known_before_at_span_borders_with_null_keys_and_any_whole_time(spark):
    times = [-86_401, -86_400, -1, 0, 3_599, 3_600, 86_399, 86_400, 86_400, 10 * 86_400]
    rows = [(key, t, i) for key in (None, 1) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "key int, time int, value int")
    for keys in (["key"], []):
        got = known_before(df, keys, "time", "value", "n", "mean")
        assert got.schema["time"].dataType == df.schema["time"].dataType
        assert got.columns == ["key", "time", "value", "n", "mean"]
        expected = []
        for key, t, value in rows:
            earlier = [v for k, at, v in rows if at < t and (k == key or not keys)]
            expected.append((key, t, value, len(earlier), sum(earlier) / len(earlier) if earlier else None))
        assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert known_before(df.limit(0), ["key"], "time", "value", "n", "mean").count() == 0
