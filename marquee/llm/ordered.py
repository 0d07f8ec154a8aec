"""Group documents by ranges of their ids, each with the document that follows it.

The texts cross the network once, packed per block and range and compressed.  Range
bounds are ids of the table, so the first document of every range is known when texts are
packed, and it is sent to the range before as well.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import text_slices

GROUP_BYTES = 16 << 20


def _pack(table: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(table)
    return sink.getvalue().to_pybytes()


def with_next_document(
    docs: DataFrame, compute: Callable[[list[int | None], list[str], list[str]], pa.RecordBatch], schema: str,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Apply ``compute(ids, texts, next texts)`` to ranges of documents in ascending id order.

    After the last document comes the first.  Null ids come first and null texts count as
    empty; among equal ids the order is that of the texts.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = docs.agg(F.min("doc_id")).first()[0]
    # Bounds come from quantiles inside ranges of ids, so no single sketch has to hold them all.
    steps = math.ceil(math.sqrt(size / group_bytes)) or 1
    ranges = docs.select("doc_id").repartitionByRange(steps, "doc_id").withColumn("range", F.spark_partition_id())
    inside = F.percentile_approx("doc_id", [i / steps for i in range(steps)], 100 * steps)
    found = ranges.groupBy("range").agg(inside.alias("ids")).select(F.explode("ids").alias("id")).toArrow()["id"]
    bounds = np.array(sorted({b for b in found.to_pylist() if b != least}), dtype=np.int64)  # one per group
    has_null = docs.where("doc_id is null").limit(1).count() > 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = part.column("doc_id")
                known = pc.is_valid(ids).to_numpy(zero_copy_only=False)
                values = pc.fill_null(ids, np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
                home = np.searchsorted(bounds, values, side="right")
                # The first document of a range also follows the last one of the range before.
                opens = np.isin(values, bounds) & known
                first = ~known if has_null else values == least
                for group, rows, guest in [
                    *((g, np.flatnonzero(home == g), False) for g in np.unique(home).tolist()),
                    *((int(home[r]) - 1, np.array([r]), True) for r in np.flatnonzero(opens).tolist()),
                    *((len(bounds), np.array([r]), True) for r in np.flatnonzero(first).tolist()),
                ]:
                    yield pa.RecordBatch.from_pydict(
                        {"part": [group], "guest": [guest], "docs": [_pack(part.take(pa.array(rows)))]},
                        schema=pa.schema([("part", pa.int64()), ("guest", pa.bool_()), ("docs", pa.binary())]),
                    )

    def unpack(blobs: pa.ChunkedArray) -> list[tuple]:
        rows: list[tuple] = []
        for blob in blobs:
            table = pa.ipc.open_stream(blob.as_buffer()).read_all()
            rows += zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
        return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))

    def run(group: pa.Table) -> pa.Table:
        guest = group["guest"]
        own, after = unpack(group["docs"].filter(pc.invert(guest))), unpack(group["docs"].filter(guest))
        if not own:
            return pa.Table.from_batches([compute([], [], [])])
        # Of the guests, the one that follows: in the last range, the first document of all.
        texts = [t for _, t in own]
        return pa.Table.from_batches([compute([i for i, _ in own], texts, [*texts[1:], after[0][1]])])

    return docs.mapInArrow(pack, "part long, guest boolean, docs binary").groupBy("part").applyInArrow(run, schema)
