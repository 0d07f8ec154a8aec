"""How many intervals are open at once, found by a sweep over their start and end marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.access_log import utc_day


def daily_peaks(spans: DataFrame, start: str, end: str, count_name: str = "spans") -> DataFrame:
    """Per UTC day: intervals open at some time, the most open at one instant, and when first.

    Both ends belong to an interval.  Returns day, ``count_name``, peak and peak_at, also for
    days that intervals merely run through.  Intervals are never compared with each other:
    marks are added up per instant, days are swept on their own, and the number open at each
    midnight comes from the days before.
    """
    marks = spans.select(
        F.explode(
            F.array(
                F.struct(F.col(start).alias("at"), F.lit(1).alias("step"), F.lit(1).alias("begun")),
                F.struct((F.col(end) + F.expr("interval 1 microsecond")).alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("begun")),
            )
        ).alias("m")
    ).select("m.*")
    instants = marks.groupBy("at").agg(F.sum("step").alias("step"), F.sum("begun").alias("begun"))
    instants = instants.withColumn("day", utc_day(F.unix_seconds("at")))

    # One row per day from here on, so a window over all of them stays small.
    in_order = Window.orderBy("day")
    days = instants.groupBy("day").agg(F.sum("step").alias("net"), F.sum("begun").alias("begun"))
    days = days.withColumn("after", F.sum("net").over(in_order)).withColumn("next", F.lead("day").over(in_order))
    quiet = F.when((F.col("after") > 0) & F.col("next").isNotNull(), F.date_sub("next", 1)).otherwise(F.col("day"))
    days = days.withColumn("each", F.explode(F.sequence("day", quiet)))
    first = F.col("each") == F.col("day")
    days = days.select(
        "each",
        F.when(first, F.col("after") - F.col("net")).otherwise(F.col("after")).alias("at_midnight"),
        F.when(first, F.col("begun")).otherwise(0).alias("begun"),
    )
    midnight = F.timestamp_seconds(F.unix_date("each").cast("long") * 86400)
    swept = (
        instants.select("day", "at", "step")
        .union(days.select("each", midnight, F.lit(0)))
        .withColumn("open", F.sum("step").over(Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)))
    )
    most = swept.groupBy("day").agg(F.max(F.struct("open", (-F.unix_micros("at")).alias("early"))).alias("most"))
    return days.join(most, F.col("each") == F.col("day")).select(
        "day",
        (F.col("at_midnight") + F.col("begun")).alias(count_name),
        (F.col("at_midnight") + F.col("most.open")).alias("peak"),
        F.timestamp_micros(-F.col("most.early")).alias("peak_at"),
    )
