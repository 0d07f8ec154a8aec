"""Ordering operators that stay distributed.

* ``with_position`` numbers every row of a total order 1..n without moving all
  rows into one partition: a range-partitioned sort, per-partition row indexes,
  and per-partition offsets (one row per partition, so a bounded broadcast).
* ``top_k`` keeps the k first rows of an order (a per-partition top-k, then a
  merge of k rows per partition).
* ``top_k_per_group`` keeps the k first rows of each group; Spark limits each
  group inside every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpointing

# monotonically_increasing_id puts the partition index above bit 33 and the row's
# index within its partition below.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def with_position(
    df: DataFrame, order: list[Column], name: str = "position", pin: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Add ``name`` = 1-based place of each row in ``order``.

    ``order`` must be a total order (break ties with the key) so positions are
    reproducible.  The sorted rows are checkpointed to the shared checkpoint
    folder: that pins the partition layout the row ids depend on and cuts the
    lineage, so a lost executor never renumbers rows.  Spark removes the checkpoint with
    the result if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.  ``pin`` can
    store the rows in another way, for callers that tidy up themselves.
    """
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    if pin is None:
        ensure_checkpointing(df.sparkSession)
    tagged = pin(tagged) if pin else tagged.checkpoint()
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted data: its size is bounded by the partition count.
    joined = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    position = (F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("bigint")
    return joined.select(*[F.col(c) for c in df.columns], position.alias(name))


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based rank."""
    head = df.orderBy(*order).limit(k)
    # At most k rows remain, so a window over all of them is a small local sort.
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of ``order`` within each group, with their rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.where(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int"))
