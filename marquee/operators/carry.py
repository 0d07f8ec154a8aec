"""Carry the last known value forward along a global order.

This is the merge step of an as-of join: both sides go into one order, and every row takes
the last value before it.  A range-partitioned sort splits the order anywhere, so also
inside a busy key; the last value of every partition is then handed on to the ones after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpointing

# monotonically_increasing_id puts the partition index above this bit.
_ROW_BITS = 33


def carry_forward(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the last ``value`` that isn't NULL in an earlier row of ``order``.

    The sorted rows are checkpointed, which pins the partitions that the result depends on.
    """
    ensure_checkpointing(df.sparkSession)
    rows = df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    last_known = F.when(F.col(value).isNotNull(), F.col("_row"))
    ends = rows.groupBy("_part").agg(F.max_by(value, last_known).alias("_end"))
    handed = F.last("_end", ignorenulls=True).over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition of the sorted data: its size is bounded by the partition count.
    handed_on = ends.select(F.col("_part").alias("_q"), handed.alias("_handed"))
    before = F.last(value, ignorenulls=True).over(
        Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = rows.withColumn("_before", before).join(F.broadcast(handed_on), F.col("_part") == F.col("_q"))
    return carried.select(*df.columns, F.coalesce("_before", "_handed").alias(name))
