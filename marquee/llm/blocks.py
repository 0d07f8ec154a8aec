"""Run a text function over blocks of documents, and split texts into words.

Every text operator works on *blocks*: slices of the Arrow batches Spark hands to a
Python worker, cut so that one block holds a bounded number of text bytes.  Inside a
block each distinct word is handled once, and numpy spreads the result to the
documents, so the cost follows the number of distinct words more than the text size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# A worker holds one block at a time: its text, its words and the derived arrays.
BLOCK_BYTES = 16 << 20


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``max_bytes`` of text (one text at least)."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size, dtype=np.int64)
    start, done = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


def add_text_columns(
    docs: DataFrame,
    text_col: str,
    make: Callable[[], Callable[[pa.Array], list]],
    fields: list[T.StructField],
    keep: list[str] | None = None,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with columns computed from its texts, without a shuffle.

    ``make()`` runs once per task and returns the function from a block's texts (nulls
    replaced by empty texts) to one array per new field, or yields (slice of rows, arrays)
    where the results are large.  ``keep`` names the input
    columns to carry along (default: all); one that has the name of a new field is
    replaced by it.
    """
    new = {f.name for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    source = docs.select(*[f"`{c}`" for c in dict.fromkeys([*kept, text_col])])
    # Spark hands over columns by name, which fails for names with a dot: number them instead.
    column = {c: f"c{i}" for i, c in enumerate(source.columns)}
    source = source.toDF(*column.values())
    made_fields = [T.StructField(f"new{i}", f.dataType) for i, f in enumerate(fields)]
    schema = T.StructType([source.schema[column[c]] for c in kept] + made_fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        compute = make()
        for batch in batches:
            for part in text_slices(batch, column[text_col], max_bytes):
                made = compute(pc.fill_null(part.column(column[text_col]), ""))
                for rows, columns in [(slice(0, part.num_rows), made)] if isinstance(made, list) else made:
                    old = part.slice(rows.start, rows.stop - rows.start)
                    yield pa.RecordBatch.from_arrays(
                        [old.column(column[c]) for c in kept] + [a if isinstance(a, pa.Array) else pa.array(a) for a in columns],
                        names=schema.names,
                    )

    return source.mapInArrow(run, schema).toDF(*kept, *(f.name for f in fields))


class Words:
    """The words of a block of texts: runs of anything but ASCII white space.

    ``vocabulary`` holds each distinct word once, ``codes`` one vocabulary index per
    word in text order, and ``starts`` the first word of each document (with the
    total at the end).  An empty text has no words.
    """

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        if lower_ascii:
            texts = pc.ascii_lower(texts)
        parts = pc.ascii_split_whitespace(texts)
        flat = parts.flatten()
        lengths = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        # The splitter leaves an empty string where a text begins or ends with white space.
        real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
        if not real.all():
            owner = np.repeat(np.arange(len(lengths)), lengths)
            lengths = np.bincount(owner[real], minlength=len(lengths)).astype(np.int64)
            flat = flat.filter(pa.array(real))
        coded = flat.dictionary_encode()
        self.vocabulary: pa.Array = coded.dictionary
        self.codes: np.ndarray = coded.indices.to_numpy(zero_copy_only=False)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self.lengths = lengths

    def per_document(self, values: np.ndarray, how: np.ufunc = np.add, empty: float = 0) -> np.ndarray:
        """Reduce one value per word (in text order) to one value per document."""
        out = np.full(len(self.lengths), empty, dtype=values.dtype)
        filled = self.lengths > 0
        if filled.any():
            out[filled] = how.reduceat(values, self.starts[:-1][filled])
        return out
