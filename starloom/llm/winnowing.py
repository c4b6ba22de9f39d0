"""Benchmark passages inside training texts, found by winnowing.

Both sides keep, of every few consecutive word k-grams, the one with the
smallest hash. Any shared span of :data:`SPAN` words then has a fingerprint
in common; the words around a common fingerprint decide whether the whole
span is shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bit_sets import collect_bits, in_bits
from .text_arrays import ALNUM, LOWER, find_words, hash_runs, hash_words, text_bytes, text_chunks

#: Words of a span that counts as copied, and words of a fingerprint.
SPAN, GRAM = 10, 5
#: k-grams of which one fingerprint is kept.
WINDOW = SPAN - GRAM + 1


def fingerprints(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions of the fingerprints in the words of several texts.

    ``h`` are word hashes and ``first`` each text's first word. Of every
    :data:`WINDOW` k-grams of one text the smallest is kept, the last of
    equal ones.
    """
    grams = hash_runs(h, GRAM)
    starts = len(grams) - WINDOW + 1
    if starts <= 0:
        return np.zeros(0, np.int64)
    best, place = grams[:starts].copy(), np.zeros(starts, np.int64)
    for j in range(1, WINDOW):
        here = grams[j:j + starts]
        lower = here <= best
        best = np.where(lower, here, best)
        place[lower] = j
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = text[:starts] == text[SPAN - 1:SPAN - 1 + starts]
    return np.unique((place + np.arange(starts))[whole])


def word_rows(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, word hashes and first words of chunks of texts."""
    for low, high in text_chunks(texts):
        data, offsets = text_bytes(texts.slice(low, high - low))
        data = LOWER[data]
        words = find_words(data, offsets, ALNUM)
        yield low, hash_words(data, words), words.first


def around(h: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The words from SPAN - GRAM before to SPAN after the start of each
    fingerprint; places beyond the batch hold zero."""
    padded = np.concatenate([np.zeros(SPAN, np.uint64), h, np.zeros(SPAN, np.uint64)])
    return padded[(at + SPAN)[:, None] + np.arange(GRAM - SPAN, SPAN)]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Which words of each document stand in a passage of the benchmark.

    A window is :data:`SPAN` consecutive words of an item; a shorter item is
    one window as a whole. Words are runs of letters and digits, A-Z lower-
    cased. Returns one row per document row: the id, ``n_words``, ``n_hit``
    (words inside any occurrence of a window), ``item_ids`` (sorted items
    with occurring windows) and ``spans`` (hit word ranges as start, end).
    NULL texts and texts without words have no hits, items without words
    never occur, and an item on several rows is found by any of them. Other
    columns are neither read nor returned.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    item, doc = (t.schema[0].dataType.simpleString() for t in (items, rows))
    words = "print long, at long, words array<long>"

    def item_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, h, first in word_rows(batch.column(1)):
                at = fingerprints(h, first)
                short = np.flatnonzero((np.diff(first) < SPAN) & (np.diff(first) > 0))
                text = np.searchsorted(first, at, "right") - 1
                near = _within(around(h, at), at, first[text], first[text + 1])
                yield _prints(batch.column(0), low + text, hash_runs(h, GRAM)[at] if len(at) else at.view(np.uint64), at - first[text], near, "item_id")
                for t in short:  # its words are its fingerprint
                    own = h[first[t]:first[t + 1]]
                    yield _prints(batch.column(0), np.array([low + t]), hash_runs(own, len(own)), np.array([-len(own)]), own[None, :], "item_id")

    prints = items.mapInArrow(item_prints, f"item_id {item}, {words}")
    # Items with the same words around a fingerprint are looked up once.
    prints = prints.groupBy("print", "words", F.least("at", F.lit(0)).alias("short")).agg(F.collect_set("item_id").alias("items"))
    prints = prints.withColumnRenamed("words", "item_words")
    known = collect_bits(prints.select("print"))
    lengths = [-r[0] for r in prints.where("short < 0").select("short").distinct().collect()]  # nine at most

    def doc_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, h, first in word_rows(batch.column(1)):
                at = fingerprints(h, first)
                grams = hash_runs(h, GRAM)
                at = at[in_bits(known, grams[at])] if len(at) else at
                text = np.searchsorted(first, at, "right") - 1
                near = _within(around(h, at), at, first[text], first[text + 1])
                yield _prints(batch.column(0), low + text, grams[at] if len(at) else at.view(np.uint64), at - first[text], near, "doc_id", batch.column(2))
                for n in lengths:
                    runs = hash_runs(h, n)
                    at = np.flatnonzero(in_bits(known, runs))
                    text = np.searchsorted(first, at, "right") - 1
                    at, text = at[at + n <= first[text + 1]], text[at + n <= first[text + 1]]
                    yield _prints(batch.column(0), low + text, runs[at], at - first[text], h[at[:, None] + np.arange(n)], "doc_id", batch.column(2))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [np.diff(first) for _, _, first in word_rows(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(n) if n else []).cast(pa.int64()), batch.column(2)], ["doc_id", "n_words", "row"])

    # The row's own hash tells rows of one id apart.
    rows = rows.withColumn("row", F.xxhash64("text"))
    found = rows.mapInArrow(doc_prints, f"doc_id {doc}, {words}, row long")
    met = found.join(prints, (found["print"] == prints["print"]) & (F.size("words") == F.size("item_words"))).select(
        "doc_id", "row", "items", F.explode(_shared_spans()).alias("span"))
    per = met.groupBy("doc_id", "row").agg(
        F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    all_rows = rows.mapInArrow(counts, f"doc_id {doc}, n_words long, row long")
    joined = all_rows.join(per.withColumnsRenamed({"doc_id": "id", "row": "r"}), F.col("doc_id").eqNullSafe(F.col("id")) & F.col("row").eqNullSafe(F.col("r")), "left")
    spans = F.coalesce("spans", F.expr("cast(array() as array<struct<start:long,end:long>>)"))
    # Spans come by start; each adds what lies beyond the ones before.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(s["start"], a["upto"]))).alias("n"), F.greatest(a["upto"], s["end"]).alias("upto")),
        lambda a: a["n"])
    return joined.withColumn("spans", spans).select(
        F.col("doc_id").alias(id_col), "n_words", covered.alias("n_hit"),
        F.coalesce("item_ids", F.expr(f"cast(array() as array<{item}>)")).alias("item_ids"), "spans")


def _within(near: np.ndarray, at: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Blank out what belongs to the texts before and after."""
    place = at[:, None] + np.arange(GRAM - SPAN, SPAN)
    return np.where((place >= start[:, None]) & (place < end[:, None]), near, np.uint64(0))


def _prints(ids: pa.Array, row: np.ndarray, prints: np.ndarray, at: np.ndarray, near: np.ndarray, name: str, rows: pa.Array | None = None) -> pa.RecordBatch:
    ends = np.arange(len(near) + 1, dtype=np.int32) * near.shape[1]
    columns = [ids.take(pa.array(row)), pa.array(prints.view(np.int64)), pa.array(at.astype(np.int64)),
               pa.ListArray.from_arrays(pa.array(ends), pa.array(near.ravel().view(np.int64)))]
    names = [name, "print", "at", "words"]
    if rows is not None:
        columns, names = [*columns, rows.take(pa.array(row))], [*names, "row"]
    return pa.RecordBatch.from_arrays(columns, names)


def _shared_spans():
    """Ranges of document words that a fingerprint and its surroundings share.

    Extends a common fingerprint in both directions; a run of SPAN words or
    more counts, and so does a short item as a whole.
    """
    before = SPAN - GRAM
    size = F.size("words")
    same = lambda i: (F.get("words", i) == F.get("item_words", i)) & (F.get("words", i) != 0)
    left = F.aggregate(F.sequence(F.lit(1), F.lit(before)), F.lit(0), lambda n, j: F.when((n == j - 1) & same(F.lit(before) - j), j).otherwise(n))
    right = F.aggregate(F.sequence(F.lit(0), F.lit(SPAN - 1)), F.lit(0), lambda n, j: F.when((n == j) & same(F.lit(before) + j), j + 1).otherwise(n))
    span = F.struct((F.col("at") - left).cast("long").alias("start"), (F.col("at") + right).cast("long").alias("end"))
    long_run = F.filter(F.array(span), lambda s: s["end"] - s["start"] >= SPAN)
    whole = F.filter(F.array(F.struct(F.col("at").alias("start"), (F.col("at") + size).cast("long").alias("end"))), lambda s: F.col("words") == F.col("item_words"))
    return F.when(size < SPAN, whole).otherwise(long_run)
