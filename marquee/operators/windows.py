"""Time-window counts that serve both batch tables and streams.

Windows are half-open ``[start, start + size)`` with starts at whole multiples of
``slide`` since the epoch, so a row at ``t`` falls into ``size / slide`` windows.
Counting is a partial-then-final aggregate keyed by (window, keys): a key that is
hot in every window (such as the site root) is combined in each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def windowed_counts(
    df: DataFrame,
    time_col: str,
    keys: list[str],
    size: str,
    slide: str | None = None,
    count_name: str = "hits",
) -> DataFrame:
    """``window_start, window_end, *keys, <count_name>`` over rows with a time."""
    win = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    counted = df.where(F.col(time_col).isNotNull()).groupBy(win.alias("w"), *keys).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    return counted.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *keys,
        count_name,
    )
