"""Co-rating statistics of item pairs.

For every user, every two liked rows with ``item_a < item_b`` form a pair row ``(x, y)``;
per pair we need ``support = #rows``, ``sum(x*y)``, ``sum(x*x)`` and ``sum(y*y)``.  Liked
rows are first summed per (user, item) -- ``c`` rows, ``s`` their rating sum and ``q`` their
sum of squares -- so repeated rows never multiply.  The summaries of a user are then joined
with each other and their products added up per pair.  A user with many items is cut into
parts by item, and the other side is repeated for each part, so no task gets all its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import cosine

# Items of one user that meet all the user's items in one group.
ITEMS_PER_PART = 200


def liked_summary(
    ratings: DataFrame, user: str, item: str, rating: str, rating_above: int
) -> DataFrame:
    """Per (user, item): liked rows ``c``, their rating sum ``s`` and sum of squares ``q``."""
    r = F.col(rating).cast("bigint")
    liked = ratings.where((F.col(rating) > rating_above) & F.col(user).isNotNull() & F.col(item).isNotNull())
    return liked.groupBy(F.col(user).alias("user"), F.col(item).alias("item")).agg(
        F.count(F.lit(1)).alias("c"), F.sum(r).alias("s"), F.sum(r * r).alias("q")
    )


def pair_sums(
    ratings: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
    rating_above: int = 3,
    tags: DataFrame | None = None,
    shared_above: int = 0,
    items_per_part: int = ITEMS_PER_PART,
) -> DataFrame:
    """``item_a < item_b, support, sum_xy, sum_xx, sum_yy`` over liked pair rows.

    With ``tags`` (item and a bit mask ``tags``) only pairs of listed items that share more
    than ``shared_above`` bits are formed, and their number is returned as ``shared``.
    """
    summary = liked_summary(ratings, user, item, rating, rating_above)
    if tags is not None:
        summary = summary.join(tags, "item")
    held = F.count(F.lit(1)).over(Window.partitionBy("user"))
    summary = summary.withColumn("parts", F.ceil(held / items_per_part))
    left = summary.withColumn("part", F.pmod(F.xxhash64("item"), "parts")).alias("a")
    right = summary.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).alias("b")
    meet = (F.col("a.user") == F.col("b.user")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.item") < F.col("b.item"))
    more = []
    if tags is not None:
        shared = F.bit_count(F.col("a.tags").bitwiseAND(F.col("b.tags")))
        meet &= shared > shared_above
        more = [F.first(shared).alias("shared")]
    return left.join(right, meet).groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b")).agg(
        F.sum(F.col("a.c") * F.col("b.c")).alias("support"),
        F.sum(F.col("a.s") * F.col("b.s")).alias("sum_xy"),
        F.sum(F.col("a.q") * F.col("b.c")).alias("sum_xx"),
        F.sum(F.col("a.c") * F.col("b.q")).alias("sum_yy"),
        *more,
    )


def pair_cosine(sums: DataFrame) -> DataFrame:
    """Add the uncentred cosine of each pair; 0 when a norm is 0."""
    return sums.withColumn("score", cosine(F.col("sum_xy"), F.col("sum_xx"), F.col("sum_yy")))


def anchor_pair_sums(
    ratings: DataFrame,
    anchor: int,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
    rating_above: int = 3,
) -> DataFrame:
    """Pair sums of every item paired with ``anchor`` (the other item as ``item``).

    Sums are oriented as for the pair ``(min, max)``, so they equal the rows of
    ``pair_sums`` that contain the anchor.
    """
    liked = ratings.where((F.col(rating) > rating_above) & F.col(user).isNotNull() & F.col(item).isNotNull())
    anchor_side = liked_summary(liked.where(F.col(item) == anchor), user, item, rating, rating_above).select(
        "user", F.col("c").alias("ca"), F.col("s").alias("sa"), F.col("q").alias("qa")
    )
    r = F.col(rating).cast("bigint")
    others = liked.where(F.col(item) != anchor).select(F.col(user).alias("user"), F.col(item).alias("item"), r.alias("r"))
    # Single liked rows meet the one anchor row of their user, so they need no grouping before.
    joined = others.join(anchor_side, "user")
    anchor_first = F.lit(anchor) < F.col("item")
    square = F.col("r") * F.col("r")
    return joined.groupBy("item").agg(
        F.sum("ca").alias("support"),
        F.sum(F.col("r") * F.col("sa")).alias("sum_xy"),
        F.sum(F.when(anchor_first, F.col("qa")).otherwise(square * F.col("ca"))).alias("sum_xx"),
        F.sum(F.when(anchor_first, F.col("ca") * square).otherwise(F.col("qa"))).alias("sum_yy"),
    )
