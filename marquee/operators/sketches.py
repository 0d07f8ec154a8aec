"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

* ``approx_distinct`` keeps a HyperLogLog++ sketch per group and recounts exactly
  only the groups whose estimate is small, so small groups are exact and large
  ones cost a fixed-size sketch.
* ``approx_quantiles`` uses Spark's Greenwald-Khanna summaries; the returned
  values are members of the data.
* ``sketch_distinct`` keeps one sketch per group that stays small for few values, in
  a single pass.
* ``heavy_hitters`` keeps Spark's frequent-items sketch over all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import ensure_checkpointing


def approx_distinct(
    df: DataFrame,
    group: str,
    value: str,
    rsd: float = 0.02,
    exact_below: int = 100,
    estimate_name: str = "estimate",
    rows_name: str = "rows",
) -> DataFrame:
    """Estimated distinct ``value`` per ``group``, exact where the count is small.

    Groups whose sketch estimate is under ``2 * exact_below`` are recounted
    exactly; sketch errors at that size are far below a factor of two, so every
    group with fewer than ``exact_below`` distinct values is exact.  ``rsd=0.02``
    keeps about 95% of large groups within 4% while holding each partial sketch to
    4096 registers (about 3 KB), which matters when there are many groups.
    """
    est = df.groupBy(group).agg(
        F.approx_count_distinct(value, rsd).alias("_estimate"),
        F.count(F.lit(1)).alias(rows_name),
    )
    # One row per group: pin the estimates so choosing the small groups and the
    # output share one pass over the data.
    ensure_checkpointing(df.sparkSession)
    est = est.checkpoint(eager=True)
    small = est.where(F.col("_estimate") < 2 * exact_below).select(group)
    exact = (
        df.join(small, group, "left_semi")
        .groupBy(group, value)
        .agg(F.lit(1).alias("_one"))
        .groupBy(group)
        .agg(F.count(F.col(value)).alias("_exact"))
    )
    out = est.join(exact, group, "left")
    estimate = F.greatest(F.coalesce(F.col("_exact"), F.col("_estimate")), F.lit(1))
    return out.select(group, estimate.cast("bigint").alias(estimate_name), rows_name)


def sketch_distinct(
    df: DataFrame,
    group: str,
    value: str,
    estimate_name: str = "estimate",
    rows_name: str = "rows",
    log_size: int = 12,
) -> DataFrame:
    """Estimated distinct ``value`` per ``group``, in one pass over the data.

    A sketch lists its values while they are few and then keeps ``2**log_size`` registers,
    for a standard error of 1.6% by default.
    """
    # Sketches skip empty strings; hashing first makes them count.
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(value), log_size))
    return df.groupBy(group).agg(F.greatest(distinct, F.lit(1)).alias(estimate_name), F.count(F.lit(1)).alias(rows_name))


def approx_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: dict[str, float],
    accuracy: int = 1_000,
    rows_name: str = "rows",
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``group`` over non-NULL values.

    The rank of each returned value is within ``rows / accuracy`` of the exact
    rank; the summary per group grows with ``accuracy``, so it is kept at the
    smallest value that meets the needed precision (0.1% of rows by default).
    """
    probs = list(quantiles.values())
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias(rows_name),
            F.percentile_approx(value, probs, accuracy).alias("_q"),
        )
    )
    return agg.select(
        group,
        rows_name,
        *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)],
    )


def heavy_hitters(
    df: DataFrame,
    item: str,
    share: float = 0.01,
    error: float = 0.001,
    estimate_name: str = "hits_estimate",
) -> DataFrame:
    """Items with at least ``share`` of all rows, with counts within ``error`` of rows.

    Every item with true count >= ``share * N`` is reported and none below
    ``(share - error) * N``.  One pass keeps a frequent-items sketch, whose error is below
    four rows in its number of tracked items.
    """
    tracked = math.ceil(4 / error)
    most = math.ceil(1 / (share - error))  # no more items can hold that share
    found = df.agg(
        F.call_function("approx_top_k", F.col(item), F.lit(most), F.lit(tracked)).alias("_top"),
        F.count(F.lit(1)).alias("_rows"),
    ).select("_rows", F.explode("_top").alias("_hit"))
    return found.where(F.col("_hit.count") >= share * F.col("_rows")).select(
        F.col("_hit.item").alias(item), F.col("_hit.count").alias(estimate_name)
    )
