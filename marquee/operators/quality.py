"""Data-quality reports: one row per named check with the number of failing rows.

Every report is a union of global aggregates, so each check is a partial count in
every map task plus a one-row final merge; no data reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """``check_name, row_count`` for boolean ``checks`` over the rows of ``df``.

    Use ``F.lit(True)`` as a check to count all rows.
    """
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    return unpivot_counts(agg)


def unpivot_counts(one_row: DataFrame) -> DataFrame:
    """Turn a one-row frame of counts into ``check_name, row_count`` rows."""
    return one_row.unpivot([], one_row.columns, "check_name", "row_count").select(
        "check_name", F.col("row_count").cast("bigint")
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows (NULLs equal), as the check ``repeated_row``."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return unpivot_counts(groups.agg((F.sum("_copies") - F.count(F.lit(1))).alias("repeated_row")).na.fill(0))


def conflicting_keys(df: DataFrame, key: str, name: str) -> DataFrame:
    """Number of ``key`` values that occur in rows differing in any other column."""
    variants = df.groupBy(*df.columns).agg(F.lit(1).alias("_v")).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return unpivot_counts(variants.agg(F.count_if(F.col("_n") > 1).alias(name)))


def anti_join_count(df: DataFrame, key: str, reference: DataFrame, name: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is absent from ``reference``.

    ``df`` is first reduced to one row per key with its row count, so a hot key
    is combined before the join shuffle and the join moves one row per key.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    known = reference.select(key).where(F.col(key).isNotNull()).distinct()
    missing = per_key.join(known, key, "left_anti")
    return unpivot_counts(missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias(name)))

