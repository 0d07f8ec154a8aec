"""Flat token files for training, and their reader.

A data set is a folder of shards in ascending document order.  A shard has the ids of its
documents one after another as unsigned integers (16 bits where the vocabulary allows, else
32), a file of unsigned 64-bit offsets (one per document and the total at the end), and one
of the documents' ids.  The manifest, a Parquet table, has one row per shard with the number
of ids before it, from prefix sums over the shards.  Readers map the files into memory.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.blocks import text_slices
from marquee.llm.bpe import read_tokenizer, word_encoder
from marquee.llm.tables import read_corpus
from marquee.session import scratch_path

_SHARDS = "shard int, documents long, tokens long, width int"


def _open_folder(folder: str):
    """File system and path of a shared folder, given as a path or a URI."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _names(shard: int) -> dict[str, str]:
    return {kind: f"shard-{shard:06d}.{kind}" for kind in ("ids", "offsets", "documents")}


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> DataFrame:
    """Encode all documents into ``folder`` and return its manifest.

    Each document's ids are followed by ``end_id``; null texts count as empty.  Documents
    are range-partitioned by id, and each partition writes one shard.  A task writes under
    a name of its own and then renames, so a retried or doubled task leaves the same files.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        context = TaskContext.get()
        encoder, (files, root) = word_encoder(tokenizer.value), _open_folder(folder)
        width = 2 if max(len(encoder.tokens), end_id + 1) <= 1 << 16 else 4
        names, own = _names(context.partitionId()), f".{context.taskAttemptId()}"
        files.create_dir(root, recursive=True)
        out = {kind: files.open_output_stream(f"{root}/{name}{own}") for kind, name in names.items()}
        total = count = 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                for rows, ids, per_doc in encoder.encode(part.column("text").fill_null("")):
                    ends = np.cumsum(per_doc + 1)
                    marked = np.full(ends[-1], end_id, dtype=f"<u{width}")
                    is_id = np.ones(len(marked), dtype=bool)
                    is_id[ends - 1] = False
                    marked[is_id] = ids
                    out["ids"].write(marked.tobytes())
                    out["offsets"].write((total + ends - per_doc - 1).astype("<u8").tobytes())
                    keys = part.column("doc_id").slice(rows.start, rows.stop - rows.start).fill_null(-1)
                    out["documents"].write(keys.to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                    total, count = total + int(ends[-1]), count + len(per_doc)
        out["offsets"].write(np.array([total], dtype="<u8").tobytes())
        for kind, name in names.items():
            out[kind].close()
            files.move(f"{root}/{name}{own}", f"{root}/{name}")
        yield pa.RecordBatch.from_pydict(
            {"shard": [context.partitionId()], "documents": [count], "tokens": [total], "width": [width]},
            schema=pa.schema([("shard", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32())]),
        )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    spark = docs.sparkSession
    ordered.mapInArrow(write, _SHARDS).write.parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = spark.read.parquet(f"{folder}/shards")
    shards.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_shard(folder: str, shard: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, offsets, document ids) of one shard, mapped into memory where the disk allows."""
    files, root = _open_folder(folder)
    arrays = []
    for kind, dtype in (("ids", f"<u{width}"), ("offsets", "<u8"), ("documents", "<i8")):
        path = f"{root}/{_names(shard)[kind]}"
        if files.get_file_info(path).size == 0:
            arrays.append(np.empty(0, dtype))
        elif files.type_name == "local":
            arrays.append(np.memmap(path, dtype=dtype, mode="r"))
        else:
            with files.open_input_file(path) as file:
                arrays.append(np.frombuffer(file.read(), dtype))
    return tuple(arrays)


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids (as 32-bit integers) per document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, documents = read_shard(folder, row["shard"], row["width"])
                limits = offsets.tolist()
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(limits, limits[1:], strict=False)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": np.array(documents),
                        "start": offsets[:-1].astype(np.int64) + row["base"],
                        "n_tokens": np.diff(offsets.astype(np.int64)),
                        "ids_crc32": np.array(sums, dtype=np.int64),
                    }
                )

    shards = manifest.repartitionByRange(max(1, manifest.count()), "shard")
    return shards.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None, output: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and describe each document."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    output = output or scratch_path(spark, "token_files")
    manifest = write_token_files(read_corpus(spark, folder, "documents"), path, output, end_id=2)
    return read_documents(manifest, output)
