import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F
from pyspark.sql import Window

from marquee.plans import movies, recommend
from tests.oracle import assert_same_rows


def test_recommendation_invariants(spark, medium_folder):
    all_recs = recommend.run_recommend_all_raters(spark, medium_folder)
    raters = spark.read.parquet(f"{medium_folder}/ratings.parquet").where("rating IS NOT NULL")
    n_raters = raters.select("user_id").distinct().count()
    per_user = all_recs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("movie_id").alias("d"), F.max("rank").alias("top")
    )
    assert per_user.count() == n_raters
    assert per_user.where("n != 10 OR d != 10 OR top != 10").count() == 0
    w = Window.partitionBy("user_id").orderBy("rank")
    rising = all_recs.withColumn("prev", F.lag("score").over(w)).where("score > prev")
    assert rising.count() == 0


def test_factor_table(spark, medium_folder):
    factors = recommend.run_als_factor_training(spark, medium_folder)
    sizes = factors.select(F.size("factors").alias("n")).distinct().collect()
    assert [r.n for r in sizes] == [10]
    assert {r.side for r in factors.select("side").distinct().collect()} == {"member", "movie"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_from_similar_movies(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    sql = movies.RECOMMEND_FROM_SIMILAR_MOVIES_SQL.replace("support > 100", "support > 3")
    assert assert_same_rows(movies.run_recommend_from_similar_movies(spark, folder, support_above=3), folder, sql) > 0


def test_tuning_saves_the_best_model(spark, medium_folder, scratch):
    found = recommend.run_tune_recommender(spark, medium_folder, f"{scratch}/model").collect()
    timed = spark.read.parquet(f"{medium_folder}/ratings.parquet").dropna(subset=["rating", "rated_at"]).toPandas()
    cutoff = np.sort(timed["rated_at"])[int(np.ceil(0.8 * len(timed))) - 1]
    train, later = timed[timed["rated_at"] <= cutoff], timed[timed["rated_at"] > cutoff]
    later = later[later["user_id"].isin(train["user_id"]) & later["movie_id"].isin(train["movie_id"])]
    assert len(found) == 6 and {(r.train_rows, r.test_rows) for r in found} == {(len(train), len(later))}
    assert found[0].baseline_rmse == pytest.approx(float(np.sqrt(((later["rating"] - train["rating"].mean()) ** 2).mean())))
    (best,) = [r for r in found if r.chosen]
    assert best.rmse == min(r.rmse for r in found)
    assert ALSModel.load(f"{scratch}/model").rank == best.factors


def test_tuning_without_ratings(spark, scratch):
    none = spark.createDataFrame([], "user_id long, movie_id long, rating int, rated_at long")
    found = recommend.tune_recommender(none, f"{scratch}/model").collect()
    assert [(r.factors, r.regularisation) for r in found if r.chosen] == [(5, 0.1)] and found[0].rmse is None


def most_common(votes, known, k=10):
    return [m for m in votes if m not in known][:k]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_comparison_of_recommenders(spark, data_root, scale):
    """Popular and similar offers are built member by member; the factor model's only keep the laws."""
    folder = f"{data_root}/{scale}"
    got = {r.method: tuple(r)[1:] for r in recommend.run_compare_recommenders(spark, folder, support_above=3).collect()}
    timed = spark.read.parquet(f"{folder}/ratings.parquet").dropna(subset=["rating", "rated_at"])
    rows = timed.toPandas()
    cutoff = int(np.sort(rows["rated_at"])[int(np.ceil(0.8 * len(rows))) - 1])
    train, later = rows[rows["rated_at"] <= cutoff], rows[(rows["rated_at"] > cutoff) & (rows["rating"] > 3)]
    seen = train.groupby("user_id")["movie_id"].agg(set).to_dict()
    goals = {u: set(g) - seen[u] for u, g in later.groupby("user_id")["movie_id"] if u in seen and set(g) - seen[u]}
    fans = train[train["rating"] > 3].groupby("movie_id")["user_id"].nunique()
    ranking = sorted(fans.index, key=lambda m: (-fans[m], m))
    catalogue, earlier = spark.read.parquet(f"{folder}/movies.parquet"), timed.where(F.col("rated_at") <= cutoff)
    neighbours = movies.similar_movies_all_anchors(earlier, catalogue, support_above=3)
    similar = {}
    for r in movies.recommend_from_similar_movies(earlier, catalogue, neighbours).collect():
        similar.setdefault(r.user_id, set()).add(r.movie_id)
    offers = {"popular": {u: set(most_common(ranking, seen[u])) for u in goals}, "similar": similar}
    for method, offered in offers.items():
        served = [u for u in goals if offered.get(u)]
        hits = sum(bool(offered[u] & goals[u]) for u in served)
        assert got[method] == (len(goals), len(served), hits, hits / len(goals))
    tested, served, hits, rate = got["factors"]
    assert tested == len(goals) and 0 < hits <= served <= tested and rate == hits / tested


def test_comparison_without_ratings(spark, medium_folder):
    none = spark.createDataFrame([], "user_id long, movie_id long, rating int, rated_at long")
    got = recommend.compare_recommenders(none, spark.read.parquet(f"{medium_folder}/movies.parquet")).collect()
    assert {tuple(r) for r in got} == {(m, 0, 0, 0, None) for m in ("popular", "similar", "factors")}
