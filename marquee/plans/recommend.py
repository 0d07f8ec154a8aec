"""Movie recommendations from an ALS factorisation of all explicit ratings.

MLlib's ALS solves the factor blocks in parallel (users and movies are hashed
into blocks; each iteration exchanges factor blocks, never the whole matrix) and
checkpoints its lineage to the session's checkpoint folder.  Ids are cast to
32-bit integers, which ALS requires; a value that does not fit fails the cast
instead of being silently wrapped.

The seed is fixed, so reports that fit their own model on the same ratings agree.
``tune_recommender`` chooses the number of factors and the regularisation by the error on
later ratings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_per_group, with_position
from marquee.plans.movies import RATING_ABOVE, SUPPORT_ABOVE, recommend_from_similar_movies, similar_movies_all_anchors
from marquee.session import ensure_checkpointing, scratch_path
from marquee.sources.tables import read_table

RANK = 10
MAX_ITER = 5
REG_PARAM = 0.01
SEED = 42
TOP_K = 10
TUNED_RANKS = (5, 10, 20)
TUNED_REG_PARAMS = (0.01, 0.1)


def training_ratings(ratings: DataFrame) -> DataFrame:
    """All rows with a rating (repeats and re-ratings kept), ids as 32-bit ints."""
    return ratings.where(F.col("rating").isNotNull()).select(
        F.col("user_id").cast("int").alias("user"),
        F.col("movie_id").cast("int").alias("item"),
        F.col("rating").cast("float").alias("rating"),
    )


def fit_als(
    ratings: DataFrame,
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    seed: int = SEED,
    blocks: int = 10,
) -> ALSModel:
    """Fit explicit-feedback ALS on every rated row.

    Users and movies are split into ``blocks`` factor blocks each.  Tasks hold an
    entry per pair of blocks, so raise it with the data, not with the cores.
    """
    ensure_checkpointing(ratings.sparkSession)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=False,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
    )
    als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return als.fit(training_ratings(ratings))


def trained_model(spark: SparkSession, folder: str) -> ALSModel:
    return fit_als(read_table(spark, folder, "ratings"))


def flatten_recommendations(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per (user, rank) from MLlib's per-user arrays, with titles."""
    flat = recs.select(
        F.col("user").cast("bigint").alias("user_id"),
        F.posexplode("recommendations").alias("pos", "rec"),
    ).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.item").cast("bigint").alias("movie_id"),
        F.col("rec.rating").cast("float").alias("score"),
    )
    titles = movies.select("movie_id", "title")
    return flat.join(titles, "movie_id", "left").select("user_id", "rank", "movie_id", "title", "score")


def recommend_movies(model: ALSModel, requested: DataFrame, movies: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` movies for each requested member id that was seen in training."""
    users = requested.select(F.col("user_id").cast("int").alias("user")).where(F.col("user").isNotNull())
    return flatten_recommendations(model.recommendForUserSubset(users, k), movies)


def recommend_all_raters(model: ALSModel, movies: DataFrame, k: int = TOP_K) -> DataFrame:
    return flatten_recommendations(model.recommendForAllUsers(k), movies)


def factor_table(model: ALSModel) -> DataFrame:
    """Member and movie factors as one table: ``side, id, factors``."""
    users = model.userFactors.select(F.lit("member").alias("side"), F.col("id").cast("bigint"), "features")
    items = model.itemFactors.select(F.lit("movie").alias("side"), F.col("id").cast("bigint"), "features")
    return users.unionByName(items).withColumnRenamed("features", "factors")


def _time_at_place(rated: DataFrame, place: int) -> int | None:
    """``rated_at`` of the row at ``place`` in ascending order, from counts per day and then per second."""

    def first_reaching(rows: DataFrame, key: Column, place: int) -> tuple[int, int] | None:
        # At most one row per day, or per second of one day.
        counts = rows.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
        reached = F.sum("n").over(Window.orderBy("key"))
        found = counts.withColumn("reached", reached).where(F.col("reached") >= place).orderBy("key").first()
        return found and (found["key"], place - (found["reached"] - found["n"]))

    day = F.floor(F.col("rated_at") / 86400)
    found = first_reaching(rated, day, place)
    return found and first_reaching(rated.where(day == found[0]), F.col("rated_at"), found[1])[0]


def split_by_time(ratings: DataFrame, train_percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Earlier and later ratings.

    The cut is the time of the row at ``train_percent`` of all timed ratings; rows of that
    very time are earlier ones.
    """
    rated = ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    cutoff = F.lit(_time_at_place(rated, -(-rated.count() * train_percent // 100))).cast("bigint")
    return rated.where(F.col("rated_at") <= cutoff), rated.where(F.col("rated_at") > cutoff)


def tune_recommender(
    ratings: DataFrame,
    output: str,
    ranks: tuple[int, ...] = TUNED_RANKS,
    reg_params: tuple[float, ...] = TUNED_REG_PARAMS,
) -> DataFrame:
    """Compare settings by their error on later ratings; save the best, fitted to all ratings.

    Returns a row per setting.  Ties go to fewer factors, then to the stronger
    regularisation.  Without later ratings the errors are NULL and all settings tie.
    """
    spark = ratings.sparkSession
    ensure_checkpointing(spark)
    train, later = split_by_time(ratings)
    train = train.select("user_id", "movie_id", "rating").checkpoint()  # read by every fit
    for key in ("user_id", "movie_id"):  # only members and movies known by then can be predicted
        later = later.join(train.select(key).distinct(), key, "left_semi")
    later = later.select(F.col("user_id").cast("int").alias("user"), F.col("movie_id").cast("int").alias("item"), "rating").checkpoint()
    train_rows, train_mean = train.agg(F.count(F.lit(1)), F.avg("rating")).first()

    def error(predicted: DataFrame, prediction) -> float | None:
        return predicted.agg(F.sqrt(F.avg(F.pow(prediction - F.col("rating"), 2)))).first()[0]

    test_rows, baseline = later.count(), error(later, F.lit(train_mean))
    settings = [(rank, reg) for rank in ranks for reg in reg_params]
    errors = {
        s: error(fit_als(train, rank=s[0], reg_param=s[1]).transform(later), F.col("prediction")) if test_rows else None
        for s in settings
    }
    best = min(settings, key=lambda s: (float("inf") if errors[s] is None else errors[s], s[0], -s[1]))
    if not training_ratings(ratings).isEmpty():
        fit_als(ratings, rank=best[0], reg_param=best[1]).write().save(output)
    return spark.createDataFrame(
        [(*s, train_rows, test_rows, errors[s], baseline, s == best) for s in settings],
        "factors int, regularisation double, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double, chosen boolean",
    )


def _unseen_by_factors(train: DataFrame, members: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """(user_id, movie_id): the ``k`` best predicted movies that a member has no training row for.

    The model's best movies include those seen, so a member's list must be longer by their
    number.  Members are asked for in classes of list length, each twice as long as the last.
    """
    asked = members.join(seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), "user_id")
    asked = asked.withColumn("length", F.pow(F.lit(2), F.ceil(F.log2(F.col("n") + k))).cast("int")).checkpoint()
    lengths = [r["length"] for r in asked.select("length").distinct().collect()]  # powers of two, so few
    if not lengths:
        return seen.limit(0)
    model, lists = fit_als(train), []
    for length in lengths:
        users = asked.where(F.col("length") == length).select(F.col("user_id").cast("int").alias("user"))
        best = model.recommendForUserSubset(users, length).select("user", F.explode("recommendations").alias("r"))
        lists.append(best.select(F.col("user").cast("bigint").alias("user_id"), F.col("r.item").cast("bigint").alias("movie_id"), "r.rating"))
    unseen = reduce(DataFrame.union, lists).join(seen, ["user_id", "movie_id"], "left_anti")
    return top_k_per_group(unseen, ["user_id"], [F.col("rating").desc(), F.col("movie_id")], k).select("user_id", "movie_id")


def _popular_outcome(train: DataFrame, seen: DataFrame, goals: DataFrame, k: int) -> DataFrame:
    """(user_id, served, hit) if all are offered the most liked movies that they haven't seen.

    A goal is offered if fewer than ``k`` unseen movies are more popular.  That follows from
    its place and the number of seen movies before it, so no member meets the whole list.
    """
    fans = train.where(F.col("rating") > RATING_ABOVE).groupBy("movie_id").agg(F.countDistinct("user_id").alias("fans"))
    places = with_position(fans, [F.col("fans").desc(), F.col("movie_id")]).select("movie_id", "position").checkpoint()
    listed = places.count()
    both = goals.withColumn("goal", F.lit(1)).union(seen.withColumn("goal", F.lit(0))).join(places, "movie_id")
    seen_before = F.sum(1 - F.col("goal")).over(Window.partitionBy("user_id").orderBy("position"))
    placed = both.withColumn("better", F.col("position") - 1 - seen_before)
    found = placed.groupBy("user_id").agg(
        F.sum(1 - F.col("goal")).alias("seen"), F.max((F.col("goal") == 1) & (F.col("better") < k)).alias("hit")
    )
    members = goals.select("user_id").distinct().join(found, "user_id", "left")
    return members.select("user_id", (F.coalesce("seen", F.lit(0)) < listed).alias("served"), F.coalesce("hit", F.lit(False)).alias("hit"))


def compare_recommenders(ratings: DataFrame, movies: DataFrame, support_above: int = SUPPORT_ABOVE, k: int = TOP_K) -> DataFrame:
    """How often each way of recommending offers a movie that the member later likes.

    All ways learn from the earlier ratings and offer up to ``k`` movies that a member hasn't
    rated by then: the most liked ones, those similar to the ones they liked, or those that
    the factor model predicts best.  Tested are members who later like a movie new to them.
    """
    ensure_checkpointing(ratings.sparkSession)
    train, later = split_by_time(ratings)
    train = train.checkpoint()
    seen = train.select("user_id", "movie_id").distinct().checkpoint()
    goals = later.where(F.col("rating") > RATING_ABOVE).select("user_id", "movie_id").distinct()
    goals = goals.join(seen.select("user_id").distinct(), "user_id", "left_semi").join(seen, ["user_id", "movie_id"], "left_anti").checkpoint()
    members = goals.select("user_id").distinct()

    def outcome(offers: DataFrame) -> DataFrame:
        wanted = goals.withColumn("hit", F.lit(True))
        met = offers.select("user_id", "movie_id").join(wanted, ["user_id", "movie_id"], "left")
        found = met.groupBy("user_id").agg(F.lit(True).alias("served"), F.coalesce(F.max("hit"), F.lit(False)).alias("hit"))
        return members.join(found, "user_id", "left").na.fill(False, ["served", "hit"])

    neighbours = similar_movies_all_anchors(train, movies, support_above=support_above)
    similar = recommend_from_similar_movies(train.join(members, "user_id", "left_semi"), movies, neighbours, k=k)
    outcomes = {
        "popular": _popular_outcome(train, seen, goals, k),
        "similar": outcome(similar),
        "factors": outcome(_unseen_by_factors(train, members, seen, k)),
    }
    rows = [
        found.agg(
            F.lit(method).alias("method"), F.count(F.lit(1)).alias("tested"), F.count_if("served").alias("served"), F.count_if("hit").alias("hits")
        )
        for method, found in outcomes.items()
    ]
    return reduce(DataFrame.union, rows).withColumn("hit_rate", F.try_divide(F.col("hits").cast("double"), F.col("tested")))


# ---- jobs ----------------------------------------------------------------------------


def run_als_factor_training(spark: SparkSession, folder: str) -> DataFrame:
    return factor_table(trained_model(spark, folder))


def run_recommend_movies(spark: SparkSession, folder: str, requested: DataFrame | None = None) -> DataFrame:
    """Recommendations for the requested ids; by default every site member.

    Members who never rated get no rows, and a member listed twice gets one set.
    """
    if requested is None:
        requested = read_table(spark, folder, "members").select("user_id")
    return recommend_movies(trained_model(spark, folder), requested, read_table(spark, folder, "movies"))


def run_recommend_all_raters(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the recommendation table for every member who rated and return it."""
    output = output or scratch_path(spark, "recommendations")
    recs = recommend_all_raters(trained_model(spark, folder), read_table(spark, folder, "movies"))
    recs.write.mode("error").parquet(output)
    return spark.read.parquet(output)


def run_tune_recommender(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Tune on the site's ratings and save the chosen model to ``output``."""
    return tune_recommender(read_table(spark, folder, "ratings"), output or scratch_path(spark, "models", "recommender"))


def run_compare_recommenders(spark: SparkSession, folder: str, support_above: int = SUPPORT_ABOVE) -> DataFrame:
    """Compare on the site's ratings; small sites need a lower ``support_above``."""
    return compare_recommenders(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"), support_above)
