"""Member statistics: friend counts by age and the members quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numeric import round_ratio_half_up
from marquee.operators.quality import conflicting_keys, count_checks, repeated_rows
from marquee.operators.ranking import with_position
from marquee.sources.tables import read_table


def friends_by_age_unrounded(members: DataFrame) -> DataFrame:
    """Mean friends per age as a double; NULL age is one group, no order."""
    return members.groupBy("age").agg(F.avg("friends").cast("double").alias("friends_avg"))


def friends_by_age(members: DataFrame, places: int = 2) -> DataFrame:
    """Mean friends per age rounded half-up to ``places``, with age order positions.

    The mean is rounded from the exact integer sum and count, so the result does
    not depend on floating-point summation order.
    """
    sums = members.groupBy("age").agg(
        F.sum("friends").alias("_sum"), F.count("friends").alias("_n")
    )
    means = sums.select("age", round_ratio_half_up(F.col("_sum"), F.col("_n"), places).alias("friends_avg"))
    ranked = with_position(means, [F.col("age").asc_nulls_first()])
    return ranked.withColumn("position", F.col("position").cast("int"))



def members_quality_report(members: DataFrame) -> DataFrame:
    """Rows failing each basic check before members feed age statistics."""
    counts = count_checks(
        members,
        {
            "rows": F.lit(True),
            "null_name": F.col("name").isNull(),
            "null_age": F.col("age").isNull(),
            "null_friends": F.col("friends").isNull(),
        },
    )
    return counts.unionByName(repeated_rows(members)).unionByName(
        conflicting_keys(members, "user_id", "conflicting_user")
    )


def run_friends_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return friends_by_age(read_table(spark, folder, "members"))


def run_friends_by_age_unrounded(spark: SparkSession, folder: str) -> DataFrame:
    return friends_by_age_unrounded(read_table(spark, folder, "members"))


def run_members_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return members_quality_report(read_table(spark, folder, "members"))


# ---- reference SQL (DuckDB) ---------------------------------------------------------

FRIENDS_BY_AGE_SQL = """
SELECT age,
       CAST(ROUND(CAST(SUM(friends) AS DECIMAL(38,6)) / COUNT(friends), 2) AS DOUBLE) AS friends_avg,
       CAST(row_number() OVER (ORDER BY age ASC NULLS FIRST) AS INTEGER) AS position
FROM members GROUP BY age
"""

FRIENDS_BY_AGE_UNROUNDED_SQL = """
SELECT age, CAST(AVG(friends) AS DOUBLE) AS friends_avg FROM members GROUP BY age
"""

MEMBERS_QUALITY_REPORT_SQL = """
SELECT 'rows' AS check_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM members
UNION ALL SELECT 'null_name', COUNT(*) FILTER (WHERE name IS NULL) FROM members
UNION ALL SELECT 'null_age', COUNT(*) FILTER (WHERE age IS NULL) FROM members
UNION ALL SELECT 'null_friends', COUNT(*) FILTER (WHERE friends IS NULL) FROM members
UNION ALL SELECT 'repeated_row', (SELECT COUNT(*) FROM members) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM members) d)
UNION ALL SELECT 'conflicting_user', (SELECT COUNT(*) FROM (
    SELECT user_id FROM (SELECT DISTINCT * FROM members) d GROUP BY user_id HAVING COUNT(*) > 1) c)
"""
