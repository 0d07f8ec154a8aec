"""Movie catalogue, rating statistics and item-to-item similarity.

Spark chooses how to join the catalogue from its size in bytes.  Rating
aggregates are computed before any join, so a popular movie or a very active
member is combined map-side and the joins move one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.access_log import parse_access_log, utc_day
from marquee.functions.genres import genre_count, genre_mask, shared_genres
from marquee.operators.history import known_before
from marquee.operators.pairs import anchor_pair_sums, pair_cosine, pair_sums
from marquee.operators.quality import anti_join_count, count_checks, unpivot_counts
from marquee.operators.ranking import top_k, top_k_per_group
from marquee.operators.sketches import approx_distinct
from marquee.functions.numeric import cosine
from marquee.session import scratch_path
from marquee.sources.tables import GENRE_COLUMNS, read_table

# Default thresholds of the similar-movies report.
ANCHOR = 17
RATING_ABOVE = 3
SCORE_ABOVE = 0.97
SUPPORT_ABOVE = 100
OVERLAP_ABOVE = 2
TOP_K = 10


# ---- catalogue ---------------------------------------------------------------------


def movie_genre_signature(movies: DataFrame) -> DataFrame:
    """One row per catalogue row: the genre bit mask and the number of set genres."""
    return movies.select("movie_id", "title", genre_mask().alias("genre_mask"), genre_count().alias("genre_count"))


def catalogue(movies: DataFrame) -> DataFrame:
    """``movie_id, title, genre_mask``."""
    return movies.select("movie_id", "title", genre_mask().alias("genre_mask"))


def movie_title_for_id(movies: DataFrame, movie_id: int = ANCHOR) -> DataFrame:
    return movies.where(F.col("movie_id") == movie_id).select("movie_id", "title")


# ---- rating statistics -------------------------------------------------------------


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.count("rating").alias("rated"),
        F.avg("rating").cast("double").alias("mean_rating"),
    )
    titles = movies.select("movie_id", "title")
    return per_movie.join(titles, "movie_id", "left").select(
        "movie_id", "title", "rating_rows", "rated", "mean_rating"
    )


def top_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = TOP_K, min_rated: int = 100) -> DataFrame:
    per_movie = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rated"), F.avg("rating").cast("double").alias("mean_rating")
    )
    titles = movies.select("movie_id", "title")
    ranked = per_movie.where(F.col("rated") >= min_rated).join(titles, "movie_id")
    order = [F.col("mean_rating").desc(), F.col("movie_id").asc()]
    return top_k(ranked, order, k).select("rank", "movie_id", "title", "mean_rating", "rated")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each member's latest rating of each movie; of equal times the highest one.

    A missing time counts as earliest, and rows without a rating replace nothing.
    """
    latest = F.max(F.struct(F.col("rated_at").isNotNull(), "rated_at", "rating")).alias("latest")
    current = ratings.where(F.col("rating").isNotNull()).groupBy("user_id", "movie_id").agg(latest)
    return current.select("user_id", "movie_id", "latest.rating", "latest.rated_at")


def rating_history_features(ratings: DataFrame) -> DataFrame:
    """Each rating with what was known before it about its member and its movie.

    These are inputs for models that predict ratings: they hold nothing from the rating's own
    second or later.  Rows without a rating or time are left out.
    """
    timed = ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    rows = timed.select("user_id", "movie_id", "rated_at", "rating")
    rows = known_before(rows, ["user_id"], "rated_at", "rating", "member_ratings", "member_mean")
    rows = known_before(rows, ["movie_id"], "rated_at", "rating", "movie_ratings", "movie_mean")
    return known_before(rows, [], "rated_at", "rating", None, "overall_mean")


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and mean rating for each of the 19 genres (every genre listed)."""
    per_movie = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rated"), F.sum(F.col("rating").cast("bigint")).alias("rating_sum")
    )
    genres = movies.select("movie_id", genre_mask().alias("genre_mask"))
    joined = per_movie.join(genres, "movie_id")
    set_genres = F.expr(f"filter(sequence(1, {len(GENRE_COLUMNS)}), k -> ((genre_mask >> (k - 1)) & 1) = 1)")
    per_genre = joined.select(F.explode(set_genres).alias("genre"), "rated", "rating_sum").groupBy("genre").agg(
        F.sum("rated").alias("rated"), F.sum("rating_sum").alias("rating_sum")
    )
    all_genres = ratings.sparkSession.range(1, len(GENRE_COLUMNS) + 1).select(F.col("id").cast("int").alias("genre"))
    return all_genres.join(per_genre, "genre", "left").select(
        "genre",
        F.coalesce(F.col("rated"), F.lit(0)).cast("bigint").alias("rated"),
        (F.col("rating_sum") / F.col("rated")).cast("double").alias("mean_rating"),
    )


def member_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per rating member, via a (member, movie) pre-aggregate that splits hot members."""
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("rating").alias("_rated"),
        F.sum(F.col("rating").cast("bigint")).alias("_sum"),
        F.min("rated_at").alias("_first"),
        F.max("rated_at").alias("_last"),
    )
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("_rows").alias("rating_rows"),
        F.count("movie_id").alias("movies"),
        F.sum("_rated").alias("_rated"),
        F.sum("_sum").alias("_sum"),
        F.min("_first").alias("first_rated_at"),
        F.max("_last").alias("last_rated_at"),
    )
    return per_user.select(
        "user_id",
        "rating_rows",
        "movies",
        (F.col("_sum") / F.col("_rated")).cast("double").alias("mean_rating"),
        "first_rated_at",
        "last_rated_at",
    )


def ratings_by_age(ratings: DataFrame, members: DataFrame) -> DataFrame:
    per_user = ratings.where(F.col("rating").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rated"), F.sum(F.col("rating").cast("bigint")).alias("rating_sum")
    )
    # Rows with equal user_id are copies, so one row per member is exact.
    ages = members.select("user_id", "age").dropDuplicates(["user_id"])
    joined = per_user.join(ages, "user_id")
    return joined.groupBy("age").agg(
        F.sum("rated").alias("rated"),
        F.count(F.lit(1)).alias("raters"),
        (F.sum("rating_sum") / F.sum("rated")).cast("double").alias("mean_rating"),
    )


def ratings_monthly_volume(ratings: DataFrame) -> DataFrame:
    month = F.trunc(utc_day(F.col("rated_at")), "month")
    per_user = ratings.groupBy(month.alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("rating").alias("_rated"),
        F.sum(F.col("rating").cast("bigint")).alias("_sum"),
    )
    per_month = per_user.groupBy("month").agg(
        F.sum("_rows").alias("rating_rows"),
        F.count("user_id").alias("members"),
        F.sum("_rated").alias("_rated"),
        F.sum("_sum").alias("_sum"),
    )
    return per_month.select(
        "month", "rating_rows", "members", (F.col("_sum") / F.col("_rated")).cast("double").alias("mean_rating")
    )


def ratings_quality_report(ratings: DataFrame, movies: DataFrame, members: DataFrame) -> DataFrame:
    counts = count_checks(
        ratings,
        {
            "rows": F.lit(True),
            "null_rating": F.col("rating").isNull(),
            "null_rated_at": F.col("rated_at").isNull(),
            "rating_out_of_range": F.col("rating").isNotNull() & ~F.col("rating").between(1, 5),
        },
    )
    # Grouping whole rows and then their pairs counts both kinds of repeats in one pass.
    rows = ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("_n"))
    pairs = rows.groupBy("user_id", "movie_id").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    repeats = pairs.agg(
        F.sum(F.col("_n") - F.col("_rows")).alias("repeated_row"), F.sum(F.col("_n") - 1).alias("repeated_pair")
    ).na.fill(0)
    return (
        counts.unionByName(anti_join_count(ratings, "movie_id", movies, "unknown_movie"))
        .unionByName(anti_join_count(ratings, "user_id", members, "unknown_member"))
        .unionByName(unpivot_counts(repeats))
    )


def distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    return approx_distinct(
        ratings, "movie_id", "user_id", estimate_name="raters_estimate", rows_name="rating_rows"
    )


def movie_views_and_raters(log: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Views and visitors of each catalogued movie's page beside its raters.

    A view is a line whose path, without its query string, is ``/movies/<movie_id>``.
    Views are counted per visitor first, which spreads a popular page.
    """
    prefix = "/movies/"
    path = F.substring_index("endpoint", "?", 1)
    pages = parse_access_log(log).where(path.startswith(prefix))
    per_visitor = pages.groupBy(F.substring(path, len(prefix) + 1, 1 << 30).alias("page"), "host").agg(
        F.count(F.lit(1)).alias("_n")
    )
    views = per_visitor.groupBy("page").agg(F.sum("_n").alias("views"), F.count(F.lit(1)).alias("visitors"))
    raters = ratings.select("movie_id", "user_id").distinct().groupBy("movie_id").agg(F.count("user_id").alias("raters"))
    found = (
        movies.select("movie_id", "title", F.col("movie_id").cast("string").alias("page"))
        .join(views, "page", "left")
        .join(raters, "movie_id", "left")
    )
    return found.select("movie_id", "title", "views", "visitors", "raters").na.fill(0, ["views", "visitors", "raters"])


# ---- similarity --------------------------------------------------------------------


def co_liked_pair_support(ratings: DataFrame, rating_above: int = RATING_ABOVE) -> DataFrame:
    sums = pair_sums(ratings, rating_above=rating_above)
    return sums.select(F.col("item_a").alias("movie_a"), F.col("item_b").alias("movie_b"), "support")


def movie_pair_cosine(ratings: DataFrame, rating_above: int = RATING_ABOVE) -> DataFrame:
    scored = pair_cosine(pair_sums(ratings, rating_above=rating_above))
    return scored.select(F.col("item_a").alias("movie_a"), F.col("item_b").alias("movie_b"), "score", "support")


def movie_pair_genre_overlap(ratings: DataFrame, movies: DataFrame, rating_above: int = RATING_ABOVE) -> DataFrame:
    """Scored pairs whose two movies are catalogued, with their shared genres."""
    pairs = movie_pair_cosine(ratings, rating_above)
    cat = catalogue(movies)
    a = cat.select(F.col("movie_id").alias("movie_a"), F.col("genre_mask").alias("mask_a"))
    b = cat.select(F.col("movie_id").alias("movie_b"), F.col("genre_mask").alias("mask_b"))
    joined = pairs.join(a, "movie_a").join(b, "movie_b")
    return joined.select(
        "movie_a", "movie_b", "score", "support", shared_genres(F.col("mask_a"), F.col("mask_b")).alias("overlap")
    )


def anchor_pair_scores(
    ratings: DataFrame, movies: DataFrame, anchor: int = ANCHOR, rating_above: int = RATING_ABOVE
) -> DataFrame:
    """Every scored, catalogued neighbour of ``anchor`` with title and overlap."""
    sums = anchor_pair_sums(ratings, anchor, rating_above=rating_above)
    # The anchor's genre mask is one value (movie_id is unique in the catalogue).
    found = movies.where(F.col("movie_id") == anchor).select(genre_mask()).first()
    anchor_mask = F.lit(found[0] if found else None).cast("bigint")
    cat = catalogue(movies)
    # An uncatalogued anchor gives no rows; neighbours must be catalogued too.
    neighbours = sums.where(F.lit(found is not None)).join(cat, sums["item"] == cat["movie_id"])
    neighbours = neighbours.withColumn("anchor_mask", anchor_mask)
    return neighbours.select(
        F.col("item").alias("movie_id"),
        "title",
        cosine(F.col("sum_xy"), F.col("sum_xx"), F.col("sum_yy")).alias("score"),
        "support",
        shared_genres(F.col("genre_mask"), F.col("anchor_mask")).alias("overlap"),
    )


def _passes(score_above: float, support_above: int, overlap_above: int):
    return (
        (F.col("score") > score_above) & (F.col("support") > support_above) & (F.col("overlap") > overlap_above)
    )


def similar_movies(
    ratings: DataFrame,
    movies: DataFrame,
    anchor: int = ANCHOR,
    rating_above: int = RATING_ABOVE,
    score_above: float = SCORE_ABOVE,
    support_above: int = SUPPORT_ABOVE,
    overlap_above: int = OVERLAP_ABOVE,
    k: int = TOP_K,
) -> DataFrame:
    """The ``k`` movies most similar to ``anchor`` that pass all three thresholds."""
    scored = anchor_pair_scores(ratings, movies, anchor, rating_above)
    kept = scored.where(_passes(score_above, support_above, overlap_above))
    order = [F.col("score").desc(), F.col("movie_id").asc()]
    return top_k(kept, order, k).select("movie_id", "title", "score", "support", "overlap")


def similar_movies_all_anchors(
    ratings: DataFrame,
    movies: DataFrame,
    rating_above: int = RATING_ABOVE,
    score_above: float = SCORE_ABOVE,
    support_above: int = SUPPORT_ABOVE,
    overlap_above: int = OVERLAP_ABOVE,
    k: int = TOP_K,
) -> DataFrame:
    """The top ``k`` neighbours of every catalogued movie, one row per (anchor, rank)."""
    masks = catalogue(movies).select(F.col("movie_id").alias("item"), F.col("genre_mask").alias("tags"))
    sums = pair_sums(ratings, rating_above=rating_above, tags=masks, shared_above=overlap_above)
    pairs = pair_cosine(sums).withColumnsRenamed({"item_a": "movie_a", "item_b": "movie_b", "shared": "overlap"})
    kept = pairs.where(_passes(score_above, support_above, overlap_above))
    cols = ["score", "support", "overlap"]
    both = kept.select(F.col("movie_a").alias("anchor_id"), F.col("movie_b").alias("movie_id"), *cols).unionByName(
        kept.select(F.col("movie_b").alias("anchor_id"), F.col("movie_a").alias("movie_id"), *cols)
    )
    ranked = top_k_per_group(both, ["anchor_id"], [F.col("score").desc(), F.col("movie_id").asc()], k)
    return ranked.select("anchor_id", "rank", "movie_id", "score", "support", "overlap")


def recommend_from_similar_movies(
    ratings: DataFrame, movies: DataFrame, neighbours: DataFrame, rating_above: int = RATING_ABOVE, k: int = TOP_K
) -> DataFrame:
    """Up to ``k`` unrated movies per member, by how many liked movies they are similar to.

    ``neighbours`` is the table of ``similar_movies_all_anchors``.  Equal numbers are ordered
    by the best similarity.  A movie with any rating row of a member is never offered to them.
    """
    rated = ratings.groupBy("user_id", "movie_id").agg(F.max("rating").alias("best_rating"))
    liked = rated.where(F.col("best_rating") > rating_above).select("user_id", F.col("movie_id").alias("anchor_id"))
    offers = (
        liked.join(neighbours.select("anchor_id", "movie_id", "score"), "anchor_id")
        .groupBy("user_id", "movie_id")
        .agg(F.count(F.lit(1)).cast("int").alias("liked_neighbours"), F.max("score").alias("best_score"))
        .join(rated, ["user_id", "movie_id"], "left_anti")
    )
    order = [F.col("liked_neighbours").desc(), F.round("best_score", 9).desc(), F.col("movie_id").asc()]
    ranked = top_k_per_group(offers, ["user_id"], order, k)
    return ranked.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "user_id", "rank", "movie_id", "title", "liked_neighbours", "best_score"
    )


# ---- jobs ----------------------------------------------------------------------------


def _ratings(spark, folder):
    return read_table(spark, folder, "ratings")


def _movies(spark, folder):
    return read_table(spark, folder, "movies")


def run_movie_genre_signature(spark: SparkSession, folder: str) -> DataFrame:
    return movie_genre_signature(_movies(spark, folder))


def run_movie_title_for_id(spark: SparkSession, folder: str, movie_id: int = ANCHOR) -> DataFrame:
    return movie_title_for_id(_movies(spark, folder), movie_id)


def run_movie_rating_stats(spark, folder):
    return movie_rating_stats(_ratings(spark, folder), _movies(spark, folder))


def run_top_rated_movies(spark, folder):
    return top_rated_movies(_ratings(spark, folder), _movies(spark, folder))


def run_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return current_ratings(_ratings(spark, folder))


def run_rating_history_features(spark: SparkSession, folder: str) -> DataFrame:
    return rating_history_features(_ratings(spark, folder))


def run_genre_rating_stats(spark, folder):
    return genre_rating_stats(_ratings(spark, folder), _movies(spark, folder))


def run_member_rating_activity(spark, folder):
    return member_rating_activity(_ratings(spark, folder))


def run_ratings_by_age(spark, folder):
    return ratings_by_age(_ratings(spark, folder), read_table(spark, folder, "members"))


def run_ratings_monthly_volume(spark, folder):
    return ratings_monthly_volume(_ratings(spark, folder))


def run_ratings_quality_report(spark, folder):
    return ratings_quality_report(_ratings(spark, folder), _movies(spark, folder), read_table(spark, folder, "members"))


def run_distinct_raters_per_movie_approx(spark, folder):
    return distinct_raters_per_movie(_ratings(spark, folder))


def run_co_liked_pair_support(spark, folder):
    return co_liked_pair_support(_ratings(spark, folder))


def run_movie_pair_cosine(spark, folder):
    return movie_pair_cosine(_ratings(spark, folder))


def run_movie_pair_genre_overlap(spark, folder):
    return movie_pair_genre_overlap(_ratings(spark, folder), _movies(spark, folder))


def run_anchor_pair_scores(spark: SparkSession, folder: str, anchor: int = ANCHOR) -> DataFrame:
    return anchor_pair_scores(_ratings(spark, folder), _movies(spark, folder), anchor)


def run_similar_movies(spark: SparkSession, folder: str, anchor: int = ANCHOR, support_above: int = SUPPORT_ABOVE) -> DataFrame:
    return similar_movies(_ratings(spark, folder), _movies(spark, folder), anchor, support_above=support_above)


def run_similar_movies_all_anchors(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the neighbour table for all anchors and return it."""
    output = output or scratch_path(spark, "similar_movies")
    similar_movies_all_anchors(_ratings(spark, folder), _movies(spark, folder)).write.mode("error").parquet(output)
    return spark.read.parquet(output)


def run_movie_views_and_raters(spark: SparkSession, folder: str) -> DataFrame:
    return movie_views_and_raters(read_table(spark, folder, "access_log"), _movies(spark, folder), _ratings(spark, folder))


def run_recommend_from_similar_movies(
    spark: SparkSession, folder: str, support_above: int = SUPPORT_ABOVE
) -> DataFrame:
    """Suggestions for every member who rated; small sites need a lower ``support_above``."""
    ratings, movies = _ratings(spark, folder), _movies(spark, folder)
    neighbours = similar_movies_all_anchors(ratings, movies, support_above=support_above)
    return recommend_from_similar_movies(ratings, movies, neighbours)


# ---- reference SQL (DuckDB) ---------------------------------------------------------

_MASK_SQL = " | ".join(
    f"(CASE WHEN genre{k} = 1 THEN {1 << (k - 1)} ELSE 0 END)" for k in range(1, 20)
)

MOVIE_GENRE_SIGNATURE_SQL = f"""
SELECT movie_id, title, CAST({_MASK_SQL} AS BIGINT) AS genre_mask,
       CAST({" + ".join(f"(CASE WHEN genre{k} = 1 THEN 1 ELSE 0 END)" for k in range(1, 20))} AS INTEGER) AS genre_count
FROM movies
"""

MOVIE_TITLE_FOR_ID_SQL = "SELECT movie_id, title FROM movies WHERE movie_id = 17"

MOVIE_RATING_STATS_SQL = """
SELECT r.movie_id, m.title, r.rating_rows, r.rated, r.mean_rating FROM (
  SELECT movie_id, CAST(COUNT(*) AS BIGINT) AS rating_rows, CAST(COUNT(rating) AS BIGINT) AS rated,
         AVG(rating) AS mean_rating
  FROM ratings GROUP BY movie_id) r LEFT JOIN movies m USING (movie_id)
"""

TOP_RATED_MOVIES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, movie_id ASC) AS INTEGER) AS rank,
         movie_id, title, mean_rating, rated
  FROM (SELECT r.movie_id, m.title, AVG(r.rating) AS mean_rating, CAST(COUNT(*) AS BIGINT) AS rated
        FROM ratings r JOIN movies m USING (movie_id) WHERE r.rating IS NOT NULL
        GROUP BY r.movie_id, m.title HAVING COUNT(*) >= 100) q) t
WHERE rank <= 10
"""

GENRE_RATING_STATS_SQL = f"""
WITH g AS (SELECT CAST(range AS INTEGER) AS genre FROM range(1, 20)),
rm AS (SELECT r.rating, CAST({_MASK_SQL} AS BIGINT) AS mask
       FROM ratings r JOIN movies m USING (movie_id) WHERE r.rating IS NOT NULL)
SELECT g.genre, CAST(COUNT(rm.rating) AS BIGINT) AS rated, AVG(rm.rating) AS mean_rating
FROM g LEFT JOIN rm ON ((rm.mask >> (g.genre - 1)) & 1) = 1
GROUP BY g.genre
"""

MEMBER_RATING_ACTIVITY_SQL = """
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS rating_rows, CAST(COUNT(DISTINCT movie_id) AS BIGINT) AS movies,
       AVG(rating) AS mean_rating, MIN(rated_at) AS first_rated_at, MAX(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
"""

RATINGS_BY_AGE_SQL = """
SELECT m.age, CAST(COUNT(*) AS BIGINT) AS rated, CAST(COUNT(DISTINCT r.user_id) AS BIGINT) AS raters,
       AVG(r.rating) AS mean_rating
FROM ratings r JOIN (SELECT DISTINCT user_id, age FROM members) m USING (user_id)
WHERE r.rating IS NOT NULL GROUP BY m.age
"""

RATINGS_MONTHLY_VOLUME_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(rated_at * 1000000)) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS rating_rows, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS members,
       AVG(rating) AS mean_rating
FROM ratings GROUP BY 1
"""

RATINGS_QUALITY_REPORT_SQL = """
SELECT 'rows' AS check_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ratings
UNION ALL SELECT 'null_rating', COUNT(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 'null_rated_at', COUNT(*) FILTER (WHERE rated_at IS NULL) FROM ratings
UNION ALL SELECT 'rating_out_of_range', COUNT(*) FILTER (WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)) FROM ratings
UNION ALL SELECT 'unknown_movie', COUNT(*) FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL SELECT 'unknown_member', COUNT(*) FROM ratings WHERE user_id NOT IN (SELECT user_id FROM members)
UNION ALL SELECT 'repeated_row', (SELECT COUNT(*) FROM ratings) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ratings) d)
UNION ALL SELECT 'repeated_pair', (SELECT COUNT(*) FROM ratings)
                                - (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings) d)
"""

# Brute-force pair rows: a self-join of liked rows per member (the reference form).
_PAIR_ROWS_SQL = """
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
       CAST(a.rating AS BIGINT) AS x, CAST(b.rating AS BIGINT) AS y
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
WHERE a.rating > 3 AND b.rating > 3
"""

CO_LIKED_PAIR_SUPPORT_SQL = f"""
SELECT movie_a, movie_b, CAST(COUNT(*) AS BIGINT) AS support FROM ({_PAIR_ROWS_SQL}) p GROUP BY 1, 2
"""

MOVIE_PAIR_COSINE_SQL = f"""
SELECT movie_a, movie_b,
       CASE WHEN sqrt(CAST(SUM(x * x) AS DOUBLE)) * sqrt(CAST(SUM(y * y) AS DOUBLE)) <> 0
            THEN CAST(SUM(x * y) AS DOUBLE) / (sqrt(CAST(SUM(x * x) AS DOUBLE)) * sqrt(CAST(SUM(y * y) AS DOUBLE)))
            ELSE 0 END AS score,
       CAST(COUNT(*) AS BIGINT) AS support
FROM ({_PAIR_ROWS_SQL}) p GROUP BY 1, 2
"""

MOVIE_PAIR_GENRE_OVERLAP_SQL = f"""
WITH c AS ({MOVIE_PAIR_COSINE_SQL}),
g AS (SELECT movie_id, CAST({_MASK_SQL} AS BIGINT) AS mask FROM movies)
SELECT c.movie_a, c.movie_b, c.score, c.support, CAST(bit_count(ga.mask & gb.mask) AS INTEGER) AS overlap
FROM c JOIN g ga ON ga.movie_id = c.movie_a JOIN g gb ON gb.movie_id = c.movie_b
"""

ANCHOR_PAIR_SCORES_SQL = f"""
SELECT CASE WHEN o.movie_a = 17 THEN o.movie_b ELSE o.movie_a END AS movie_id, m.title,
       o.score, o.support, o.overlap
FROM ({MOVIE_PAIR_GENRE_OVERLAP_SQL}) o
JOIN movies m ON m.movie_id = CASE WHEN o.movie_a = 17 THEN o.movie_b ELSE o.movie_a END
WHERE o.movie_a = 17 OR o.movie_b = 17
"""

SIMILAR_MOVIES_SQL = f"""
SELECT movie_id, title, score, support, overlap FROM ({ANCHOR_PAIR_SCORES_SQL}) a
WHERE score > 0.97 AND support > 100 AND overlap > 2
ORDER BY score DESC, movie_id ASC LIMIT 10
"""

SIMILAR_MOVIES_ALL_ANCHORS_SQL = f"""
WITH kept AS (SELECT * FROM ({MOVIE_PAIR_GENRE_OVERLAP_SQL}) o WHERE score > 0.97 AND support > 100 AND overlap > 2),
both_ends AS (
  SELECT movie_a AS anchor_id, movie_b AS movie_id, score, support, overlap FROM kept
  UNION ALL SELECT movie_b, movie_a, score, support, overlap FROM kept)
SELECT * FROM (
  SELECT anchor_id,
         CAST(row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, movie_id ASC) AS INTEGER) AS rank,
         movie_id, score, support, overlap
  FROM both_ends) r
WHERE rank <= 10
"""

CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""

RATING_HISTORY_FEATURES_SQL = """
SELECT user_id, movie_id, rated_at, rating,
  COUNT(*) OVER member AS member_ratings, AVG(rating) OVER member AS member_mean,
  COUNT(*) OVER movie AS movie_ratings, AVG(rating) OVER movie AS movie_mean,
  AVG(rating) OVER (ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overall_mean
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL
WINDOW
  member AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  movie AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

MOVIE_VIEWS_AND_RATERS_SQL = r"""
WITH pages AS (
  SELECT split_part(regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 2), '?', 1) AS path,
         regexp_extract(value, '^(\S+)\s', 1) AS host
  FROM access_log),
views AS (SELECT path, COUNT(*) AS views, COUNT(DISTINCT host) AS visitors FROM pages GROUP BY path),
raters AS (SELECT movie_id, COUNT(DISTINCT user_id) AS raters FROM ratings GROUP BY movie_id)
SELECT m.movie_id, m.title, COALESCE(v.views, 0) AS views, COALESCE(v.visitors, 0) AS visitors,
       COALESCE(r.raters, 0) AS raters
FROM movies m LEFT JOIN views v ON v.path = '/movies/' || m.movie_id LEFT JOIN raters r ON r.movie_id = m.movie_id
"""

RECOMMEND_FROM_SIMILAR_MOVIES_SQL = f"""
WITH near AS ({SIMILAR_MOVIES_ALL_ANCHORS_SQL}),
liked AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating > 3),
offers AS (
  SELECT l.user_id, n.movie_id, CAST(COUNT(*) AS INTEGER) AS liked_neighbours, MAX(n.score) AS best_score
  FROM liked l JOIN near n ON n.anchor_id = l.movie_id
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = l.user_id AND r.movie_id = n.movie_id)
  GROUP BY 1, 2)
SELECT o.user_id, o.rank, o.movie_id, m.title, o.liked_neighbours, o.best_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id
    ORDER BY liked_neighbours DESC, ROUND(best_score, 9) DESC, movie_id) AS INTEGER) AS rank
  FROM offers) o JOIN movies m USING (movie_id)
WHERE o.rank <= 10
"""
