"""Long byte strings that occur more than once in a corpus, and their removal.

Every string of :data:`LENGTH` bytes has one anchor, the place of its
smallest 16-byte hash, so equal strings have equal anchors. Strings that
start next to each other mostly share theirs: they form a run, and runs are
compared instead of single strings. Only runs that repeat in part are looked
at string by string.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_scratch_dir
from .bit_sets import collect_bits, in_bits, in_bits_column
from .ngram_join import _whole_tasks
from .text_arrays import mixed, powers, prefix_sums, span_hash, text_bytes, text_chunks

#: Bytes of a string that may occur once only, and of an anchor.
LENGTH, ANCHOR = 400, 16
#: Strings of a run are compared by how far before the anchor they start, in
#: classes of so many bytes; strings of one class share LENGTH - CLASS bytes.
CLASS = 100
#: Bytes of text that a task looks at together; it holds some hundred bytes for each.
CHUNK = 1 << 19
#: Texts that are cut together, so that a task holds few of them twice.
CUT_ROWS = 500
#: Classes of more runs are counted string by string, so that no task holds one whole.
LARGE_CLASS = 5000


class Runs(NamedTuple):
    """Strings that start at ``low`` to ``high`` and share an anchor."""

    text: np.ndarray
    low: np.ndarray
    high: np.ndarray
    anchor: np.ndarray
    key: np.ndarray  # hash of all bytes of the run


def find_runs(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray) -> Runs:
    n = len(data) - LENGTH + 1
    if n <= 0:
        return Runs(*(np.zeros(0, np.int64),) * 4, np.zeros(0, np.uint64))
    grams = len(data) - ANCHOR + 1
    h = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(_size(sums) + 1, True)[:grams])
    least = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams, dtype=np.uint64)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while width < wanted:  # the least of the next ``width`` anchors
        more = min(width, wanted - width)
        least = np.minimum(least[:-more], least[more:])
        width += more
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.arange(n)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:n] == text[LENGTH - 1:]
    start, anchor, text = start[whole], anchor[whole], text[:n][whole]
    if not len(start):
        return find_runs(data[:0], offsets, sums)
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    low, high = start[first], start[np.append(first[1:], len(start)) - 1]
    return Runs(text[first], low, high, anchor[first], span_hash(sums, low, high + LENGTH))


def _size(sums: np.ndarray) -> int:
    return max(1 << 20, 1 << int(len(sums) - 1).bit_length())


def run_classes(runs: Runs, sums: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Per class: the runs with strings in it, their first and last such
    string, and a hash of the bytes that all strings of the class share."""
    for before in range(0, LENGTH - ANCHOR + 1, CLASS):
        low, high = np.maximum(runs.low, runs.anchor - before - CLASS + 1), np.minimum(runs.high, runs.anchor - before)
        own = np.flatnonzero(low <= high)
        core = runs.anchor[own] - before
        # Every string of the class covers these bytes, so they lie within the text.
        shared = span_hash(sums, core, core + LENGTH - CLASS + 1)
        yield own, low[own], high[own], mixed(shared + np.uint64(before + 1))


def repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``row``, ``start``, ``end``): byte ranges that strings of
    LENGTH bytes cover which start at two places or more.

    ``row`` is a hash of the text, which tells rows of one id apart.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("row"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def chunks(column: pa.Array) -> Iterator[tuple]:
        for first, last in text_chunks(column, CHUNK):
            data, offsets = text_bytes(column.slice(first, last - first))
            sums = prefix_sums(data)
            yield first, data, offsets, sums, find_runs(data, offsets, sums)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each run under its own key with its place, and under its classes' keys with its own."""
        seen = TaskContext.get().partitionId() << 40
        for batch in batches:
            for _, _, _, sums, runs in chunks(batch.column(0)):
                found = [(runs.key, mixed(np.arange(seen, seen + len(runs.key)).astype(np.uint64)))]
                seen += len(runs.key)
                found += [(key, runs.key[own]) for own, _, _, key in run_classes(runs, sums)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], ["key", "value"])

    repeated = rows.select("text").mapInArrow(keys, "key long, value long").repartition("key").groupBy("key").agg(
        F.min("value").alias("a"), F.max("value").alias("b"), F.count("*").alias("n")).where("a < b").select("key", (F.col("n") > LARGE_CLASS).alias("large"))
    folder = new_scratch_dir(spark, "repeated-keys")
    repeated.write.parquet(folder, mode="append")
    repeated = spark.read.schema("key long, large boolean").parquet(folder)
    bits, large = collect_bits(repeated.select("key")), collect_bits(repeated.where("large").select("key"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of runs that may repeat in part, by class."""
        for batch in batches:
            for _, data, _, sums, runs in chunks(batch.column(0)):
                for own, low, high, key in run_classes(runs, sums):
                    hit = in_bits(bits, key)
                    own, low, high, key = own[hit], low[hit], high[hit], key[hit]
                    once = np.unique(runs.key[own], return_index=True)[1]
                    own, low, high, key = own[once], low[once], high[once], key[once]
                    blob = [data[a:b + LENGTH].tobytes() for a, b in zip(low.tolist(), high.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(runs.key[own].view(np.int64)), pa.array(low - runs.low[own]), pa.array(blob, pa.binary())],
                        ["task", "run", "at", "bytes"])

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Strings that two different runs of a class share, as ranges in the run."""
        for table in _whole_tasks(batches):
            for low, high in _task_chunks(table["task"].to_numpy()):
                part = table.slice(low, high - low)
                data, offsets = text_bytes(part["bytes"].combine_chunks() if part["bytes"].num_chunks != 1 else part["bytes"].chunk(0))
                count = np.diff(offsets) - LENGTH + 1
                row = np.repeat(np.arange(len(count)), count)
                start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + offsets[row]
                h = span_hash(prefix_sums(data), start, start + LENGTH) ^ mixed(part["task"].to_numpy().view(np.uint64))[row]
                _, at, times = np.unique(h, return_inverse=True, return_counts=True)
                hit = np.flatnonzero(times[at] > 1)
                if len(hit):
                    new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0))
                    first, last = hit[new], hit[np.append(new[1:], len(hit)) - 1]
                    base = part["at"].to_numpy()[row[first]] - offsets[row[first]]
                    yield pa.RecordBatch.from_arrays(
                        [part["run"].combine_chunks().take(pa.array(row[first])) if part["run"].num_chunks != 1 else part["run"].chunk(0).take(pa.array(row[first])),
                         pa.array(base + start[first]), pa.array(base + start[last])], ["run", "low", "high"])

    def of_size(batches: Iterator[pa.RecordBatch], wanted: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_bits(large, batch.column(0).to_numpy()) == wanted))

    schema = "task long, run long, at long, bytes binary"
    split = rows.select("text").mapInArrow(parts, schema).dropDuplicates(["task", "run"])
    if large.any():
        folder = new_scratch_dir(spark, "repeated-parts")
        split.write.parquet(folder, mode="append")
        split = spark.read.schema(schema).parquet(folder)
        more = _common_in_large(split.mapInArrow(lambda b: of_size(b, True), schema))
        split = split.mapInArrow(lambda b: of_size(b, False), schema)
    split = split.join(repeated, F.col("task") == F.col("key"), "left_semi")
    ranges = split.repartition("task").sortWithinPartitions("task").mapInArrow(common, "run long, low long, high long")
    if large.any():
        ranges = ranges.unionByName(more)
    whole = repeated.select(F.col("key").alias("run"), F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, offsets, sums, runs in chunks(batch.column(1)):
                hit = in_bits(bits, runs.key)
                for own, _, _, key in run_classes(runs, sums):
                    hit[own] |= in_bits(bits, key)
                own = np.flatnonzero(hit)
                row, base = pa.array(first + runs.text[own]), offsets[runs.text[own]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(2).take(row), pa.array(runs.key[own].view(np.int64)), pa.array(runs.low[own] - base), pa.array(runs.high[own] - base)],
                    ["doc_id", "row", "run", "first", "last"])

    placed = rows.mapInArrow(places, f"doc_id {kind}, row long, run long, first long, last long")
    # A run that repeats as a whole has no range of its own and counts in full.
    return placed.join(whole.unionByName(ranges), "run").select(
        "doc_id", "row", F.coalesce(F.col("first") + F.col("low"), "first").alias("start"),
        (F.coalesce(F.col("first") + F.col("high"), "last") + LENGTH).alias("end"))


def _common_in_large(parts: DataFrame) -> DataFrame:
    """(``run``, ``low``, ``high``): strings that occur twice or more in the
    runs of a class, counted by Spark, one row per string."""
    spark = parts.sparkSession

    def strings(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                data, offsets = text_bytes(part.column(3))
                count = np.diff(offsets) - LENGTH + 1
                row = np.repeat(np.arange(len(count)), count)
                at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = at + offsets[row]
                task, run, base = (part.column(i).to_numpy() for i in range(3))
                h = span_hash(prefix_sums(data), start, start + LENGTH) ^ mixed(task.view(np.uint64))[row]
                if wanted is None:
                    yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64))], ["string"])
                else:
                    own = np.flatnonzero(in_bits(wanted, h))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (h[own].view(np.int64), task[row[own]], run[row[own]], (base[row] + at)[own])], ["string", "task", "run", "at"])

    folder = new_scratch_dir(spark, "repeated-in-large")
    counts = parts.mapInArrow(strings, "string long").groupBy("string").count()
    counts.where("count > 1").select("string").write.parquet(folder, mode="append")
    twice = spark.read.schema("string long").parquet(folder)
    bits = collect_bits(twice)
    found = parts.mapInArrow(lambda b: strings(b, bits), "string long, task long, run long, at long").join(twice, "string", "left_semi")
    # Neighbouring strings of a run, at most CLASS of them, become one range.
    runs = found.groupBy("task", "run").agg(F.array_sort(F.collect_set("at")).alias("all"))
    edges = lambda step: F.filter("all", lambda x: ~F.array_contains("all", x + step))
    return runs.select("run", F.explode(F.arrays_zip(edges(-1).alias("low"), edges(1).alias("high"))).alias("r")).select("run", "r.low", "r.high")


def _task_chunks(task: np.ndarray, rows: int = 4000) -> Iterator[tuple[int, int]]:
    """Row ranges of whole tasks with about so many rows."""
    low = 0
    while low < len(task):
        high = int(np.searchsorted(task, task[min(low + rows, len(task)) - 1], "right"))
        yield low, high
        low = high


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that a repeated string of LENGTH bytes covers.

    Returns one row per document row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed ranges) and ``kept`` (the other bytes, which
    may begin or end within a character). Strings are judged on the input,
    and all places of a repeated string go. NULL counts as empty. Other
    columns are neither read nor returned.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("row"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    folder = new_scratch_dir(docs.sparkSession, "repeated-strings")
    covered = repeated_strings(docs, id_col, text_col).groupBy("doc_id", "row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    covered.write.parquet(folder, mode="append")
    covered = docs.sparkSession.read.schema(covered.schema).parquet(folder).withColumnsRenamed({"doc_id": "id", "row": "r"})
    bits = collect_bits(covered.select(F.xxhash64("id", "r")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), CUT_ROWS):
                part = batch.slice(low, CUT_ROWS)
                out = [_cut((text or "").encode(), spans or []) for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    touched = in_bits_column(docs.sparkSession, bits, F.xxhash64("doc_id", "row"))
    clean = rows.where(~touched).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.coalesce("text", F.lit("")).cast("binary").alias("kept"))
    joined = rows.where(touched).join(covered, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("row").eqNullSafe(F.col("r")), "left")
    made = joined.select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return clean.unionByName(made).withColumnRenamed("doc_id", id_col)


def _cut(text: bytes, spans: list[dict]) -> tuple[int, int, int, bytes]:
    kept, upto, runs = [], 0, 0
    for s in spans:
        if s["start"] > upto or not runs:
            kept.append(text[upto:s["start"]])
            runs += 1
        upto = max(upto, s["end"])
    kept.append(text[upto:])
    rest = b"".join(kept)
    return len(text), len(text) - len(rest), runs, rest
