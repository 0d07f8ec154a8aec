"""Mix sources to target weights, in whole documents and whole epochs.

Everything is DataFrame work.  Documents get hash-random keys.  The key range of every
source is cut into as many slots as the root of the number of documents, so that neither
a slot nor the list of slots grows large: word counts are summed per slot, prefix sums
over the slots give each slot its start, and a running sum inside the slot gives each
document its place.  A source is cut where its places reach its budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import free_name, read_corpus
from marquee.operators.ranking import with_position
from marquee.session import ensure_checkpointing

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SEED = 17


def source_targets(totals: DataFrame, budget_share: float, most_epochs: float, weights: tuple[int, ...]) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code point order (null last) take the weights in turn and share
    ``budget_share`` times all words.  No source gives more than ``most_epochs`` times
    its own words; what it can't give is shared among the others by weight.
    """
    ranked = with_position(totals, [F.col("source").asc_nulls_last()])
    in_turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", in_turn.cast("double")).drop("position").checkpoint()
    limit = most_epochs * F.col("source_size")
    level, full_before = 0.0, -1
    budget = budget_share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    while True:  # the number of full sources only rises, so this ends
        full = F.col("weight") * level >= limit
        n_full, given, open_weight = ranked.agg(
            F.count_if(full), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if n_full == full_before or not open_weight:
            break
        level, full_before = (budget - given) / open_weight, n_full
    return ranked.select("source", "source_size", F.least(F.col("weight") * level, limit).alias("target"))


def random_key(seed: int) -> Column:
    """A number from 0 to 2^63 from a document's id and text, so rows without an id differ too."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def mix_sources(
    docs: DataFrame,
    budget_share: float = 1.5,
    most_epochs: float = 2.0,
    weights: tuple[int, ...] = WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, key, size (words), source_size, target, copies and taken (size times
    copies), one row per input row.  A null text has size 0.  Each source gives its whole
    epochs and then the documents with the smallest keys up to its target, to within half
    a document.  Reruns agree.  An empty table gives an empty result.
    """
    ensure_checkpointing(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select("doc_id", "source", size.alias("size"), random_key(seed).alias("key")).checkpoint()
    slots = math.ceil(math.sqrt(sizes.count())) or 1
    sizes = sizes.withColumn("slot", F.floor(F.col("key") / F.lit(2.0**63) * slots))

    per_slot = sizes.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")).checkpoint()
    totals = per_slot.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    targets = source_targets(totals, budget_share, most_epochs, weights)
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        per_slot.withColumn("start", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
        .withColumnsRenamed({"source": "s", "slot": "t"})
        .join(targets, F.col("s").eqNullSafe(F.col("source")))
        .drop("source", "slot_size")
    )
    placed = sizes.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("slot") == F.col("t")))
    inside = Window.partitionBy("source", "slot").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    place = F.col("start") + F.sum("size").over(inside) - F.col("size") / 2
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.col("target") - epochs * F.col("source_size")
    return placed.withColumn("copies", (epochs + F.when(place <= rest, 1).otherwise(0)).cast("int")).select(
        "doc_id", "key", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns.

    Rows that repeat both id and text are all taken as often as the most taken of them.
    """
    own, key, copies, epoch = (free_name(docs, name) for name in ("own_key", "mix_key", "mix_copies", "mix_epoch"))
    taken = mix_sources(docs).where("taken > 0").groupBy(F.col("key").alias(key)).agg(F.max("copies").alias(copies))
    repeated = docs.withColumn(own, random_key(SEED)).join(taken, F.col(own) == F.col(key))
    return repeated.withColumn(epoch, F.explode(F.sequence(F.lit(1), copies))).drop(own, key, copies, epoch)


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: 150 % of all words, no source more than twice."""
    mixed = mix_sources(read_corpus(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
