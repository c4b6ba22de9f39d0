"""Token-id files: tokenized texts in a compact binary form, in id order.

A folder holds Parquet files whose rows are packs of consecutive documents:

* ``part``, ``first``: the writing partition, and the ids it wrote before
* ``doc_ids``, ``lengths``: the pack's documents, and the ids of each
* ``words``: all ids of the pack, Simple-8b coded 64-bit little-endian words
* ``blocks``: the word offset of every :data:`simple8b.BLOCK` ids

Spark commits the files, so a lost executor leaves no partial pack, and any
store that Spark reads will do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .bpe import encoded_batches, read_tokenizer
from .simple8b import pack, unpack
from .text_arrays import text_chunks

PACKS = "part long, first long, doc_ids array<long>, lengths array<int>, blocks array<int>, words binary"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts, end each with ``end_id`` and write them by ascending id.

    Every row is kept: a NULL text counts as empty, a NULL id comes first,
    and rows of one id follow each other in the order of their texts. Rows
    are dealt out by ranges of id and text hash, so a repeated id can span
    partitions. Other columns are not read.
    """
    source = read_tokenizer(tokenizer)

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for low, high in text_chunks(batch.column(1)):
                texts = batch.slice(low, high - low)
                (ids, at), = encoded_batches(source, iter([texts.column(1)]))
                values = np.insert(ids, at[1:], end_id)
                words, blocks = pack(values)
                lists = [texts.column(0).cast(pa.int64()), pa.array(np.diff(at) + 1, pa.int32()), pa.array(blocks, pa.int32())]
                row = [pa.array([part]), pa.array([first])]
                row += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
                row.append(pa.array([words.astype("<u8").tobytes()], pa.binary()))
                yield pa.RecordBatch.from_arrays(row, ["part", "first", "doc_ids", "lengths", "blocks", "words"])
                first += len(values)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spread = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")
    spread.mapInArrow(packs, PACKS).write.parquet(folder, mode="append")


def read_token_files(spark: SparkSession, folder: str, per_document: Callable[[np.ndarray], dict],
                     fields: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, and what ``per_document`` makes of its ids
    (unsigned 32-bit), as ``fields`` declares it."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, first, doc_ids, lengths, blocks, words = (batch.column(i)[row] for i in range(6))
                lengths = lengths.values.to_numpy()
                ids = unpack(np.frombuffer(words.as_buffer(), "<u8"), blocks.values.to_numpy(), int(lengths.sum())).astype("<u4")
                ends = np.cumsum(lengths, dtype=np.int64)
                made = [per_document(ids[b - n:b]) for b, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part.as_py()] * len(made), pa.int64()), "doc_id": doc_ids.values,
                    "start": ends - lengths + first.as_py(), "n_tokens": lengths.astype(np.int64),
                    **{k: [m[k] for m in made] for k in (made[0] if made else ())}})

    packs = spark.read.schema(PACKS).parquet(folder)
    names = [f.split()[0] for f in fields.split(",")]
    sizes = packs.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # One row per partition of the writing job, so a single ordered pass is cheap.
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    found = packs.mapInArrow(documents, f"part long, doc_id long, start long, n_tokens long, {fields}")
    return found.join(before, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", *names)
