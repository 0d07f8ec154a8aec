"""Read the corpus tables and split labelled rows into training and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 5


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``embeddings`` ...) as stored."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(doc_id: str | Column = "doc_id") -> Column:
    """Fold 0 to 4 of a document, from the CRC-32 of its id written as text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % FOLDS


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows_per_class: int
) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows_per_class`` training rows per class.

    Fold 0 is held out.  Within a class the rows with the smallest hash of their id are
    taken, so the sample is random and the same on every run.  Its size is bounded, so
    its ids are broadcast and the texts are filtered where they are read.
    """
    from functools import reduce

    usable = labels.where(F.col(label_col).isin(0, 1) & (fold() != 0)).select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    chosen = [
        usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows_per_class)
        for k in (0, 1)
    ]
    ids = reduce(DataFrame.union, chosen).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
