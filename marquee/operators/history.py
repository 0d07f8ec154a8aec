"""What was known before each row: counts and means over all earlier rows of its group.

Time is cut into spans.  The totals of each group and span are added up over the spans first, and
what they come to enters every span as one more row before its own.  A running sum within the span
does the rest, so rows move once, and those of a popular group go to as many tasks as it has spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600
_DAY = 24 * _HOUR


def _with_sums_before(rows: DataFrame, keys: list[str], time: str, spans: list[int]) -> DataFrame:
    """Add ``_n_before`` and ``_sum_before``: ``_n`` and ``_sum`` added up over the group's earlier rows.

    ``spans`` are the seconds of a span, of a span of spans, and so on.
    """
    sums = [F.sum(c).alias(c) for c in ("_n", "_sum")]
    columns, group = rows.columns, keys
    if spans:
        start = f"_{time}"
        rows = rows.withColumn(start, F.floor(F.col(time) / spans[0]) * spans[0])
        totals = _with_sums_before(rows.groupBy(*keys, start).agg(*sums), keys, start, spans[1:])
        brought = totals.select(
            *keys,
            start,
            (F.col(start) - 1).cast(rows.schema[time].dataType).alias(time),
            F.col("_n_before").alias("_n"),
            F.col("_sum_before").alias("_sum"),
            F.lit(True).alias("_brought"),
        )
        rows = rows.withColumn("_brought", F.lit(False)).unionByName(brought, allowMissingColumns=True)
        group = [*keys, start]
    before = Window.partitionBy(*group).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("_n", "_sum")})
    return (rows.where(~F.col("_brought")) if spans else rows).select(*columns, "_n_before", "_sum_before")


def known_before(df: DataFrame, keys: list[str], time: str, value: str, count: str | None, mean: str) -> DataFrame:
    """Add the number (``count``, if named) and the ``mean`` of ``value`` over earlier rows.

    Earlier rows have the same ``keys`` (all rows for no keys) and a smaller ``time``, in whole
    seconds; those of the same second are not among them.  ``time`` and the whole numbers in
    ``value`` must not be NULL.  Without earlier rows the number is 0 and the mean NULL.
    """
    rows = df.select("*", F.lit(1).alias("_n"), F.col(value).alias("_sum"))
    # Without keys all rows are one group, which needs shorter spans to spread.
    known = _with_sums_before(rows, keys, time, [_DAY] if keys else [_HOUR, _DAY])
    new = [F.col("_n_before").alias(count)] if count else []
    return known.select(*df.columns, *new, F.try_divide("_sum_before", "_n_before").alias(mean))
