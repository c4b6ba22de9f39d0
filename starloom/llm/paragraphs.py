"""Paragraphs and passages that repeat across documents.

Whole lines are paragraphs. MinHash bands bring those together that may be
alike, and their shingles decide. Passages pasted into running text have no
line of their own, so stretches of text that begin at places chosen by
content are compared as well: all copies of a passage choose the same ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import new_scratch_dir
from .bit_sets import collect_bits, in_bits
from .ngram_join import BLOCK_DOCS, BLOCK_GRAMS, _in_blocks, _whole_tasks, similar_pairs
from .text_arrays import LOWER, NOT_BLANK, Words, find_words, hash_runs, hash_words, mixed, text_bytes, text_chunks

#: Words of a shingle, and the fewest words of a line that is compared.
SHINGLE, LINE_WORDS = 5, 10
#: Words of a stretch, and of how many shingles one begins a stretch. A common
#: passage of 50 words holds one with a probability of 1 - (7 / 8) ** 36, or 99.2 %.
STRETCH, EVERY = 15, 8
#: Bands of two minima each. Lines that share 80 % of their shingles meet in
#: one of them with a probability of 1 - (1 - 0.8 ** 2) ** 6, or 99.8 %.
BANDS = 6
#: A passage with more than one in so many of all places is joined apart.
HOT_SHARE = 1000


class Pieces(NamedTuple):
    """Lines, then stretches, of some texts: text row, bytes in the text, key and range of shingles.

    ``line`` is the key of the line that a stretch lies in, or 0.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    low: np.ndarray
    high: np.ndarray
    line: np.ndarray
    lines: int


def line_words(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each line of LINE_WORDS words or more."""
    new = np.zeros(len(words.start), bool)
    new[words.first[:-1][np.diff(words.first) > 0]] = True
    new[1:] |= np.diff(np.cumsum(data == 0x0A)[words.start]) > 0
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(new))[:len(first)]
    long = end - first >= LINE_WORDS
    return first[long], end[long]


def stretch_starts(grams: np.ndarray, words: Words) -> np.ndarray:
    """Words with STRETCH words from there on whose shingle is one in EVERY."""
    left = np.repeat(words.first[1:], np.diff(words.first))[:len(grams)] - np.arange(len(grams))
    return np.flatnonzero((left >= STRETCH) & (grams % np.uint64(EVERY) == 0))


def text_pieces(texts: pa.Array) -> Iterator[tuple[Pieces, np.ndarray]]:
    """The pieces of all texts, some texts at a time, and the shingles they refer to."""
    for low, high in text_chunks(texts):
        data, offsets = text_bytes(texts.slice(low, high - low))
        words = find_words(data, offsets, NOT_BLANK)
        if len(words.start) < SHINGLE:
            continue
        grams = hash_runs(hash_words(LOWER[data], words), SHINGLE)
        first, end = line_words(data, words)
        start = stretch_starts(grams, words)
        first, end, lines = np.append(first, start), np.append(end, start + STRETCH), len(first)
        text = np.searchsorted(words.first, first, "right") - 1
        last = end - SHINGLE + 1
        sums = np.zeros(len(grams) + 1, np.uint64)
        np.cumsum(mixed(grams), out=sums[1:])
        key = mixed(sums[last] - sums[first])
        key[lines:] = mixed(key[lines:])  # a line is never taken for a stretch
        around = np.searchsorted(first[:lines], start, "right")
        inside = end[lines:] <= np.append(0, end[:lines])[around]
        line = np.where(inside, np.append(np.uint64(0), key[:lines])[around], np.uint64(0))
        yield Pieces(low + text, words.start[first] - offsets[text], words.end[end - 1] - offsets[text], key, first, last, line, lines), grams


def band_hashes(grams: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    """Each band's hash of two minima over the shingles of every line."""
    steps = mixed(np.arange(1, 2 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)
    if not len(low):
        return [np.zeros(0, np.int64)] * BANDS
    ranges, padded = np.stack([low, high], 1).ravel(), np.append(grams, ~np.uint64(0))
    least = [np.minimum.reduceat(padded * step, ranges)[::2] for step in steps]
    return [mixed(mixed(a + step) + b).view(np.int64) for a, b, step in zip(least[::2], least[1::2], steps)]


def repeated_paragraphs(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of lines and passages that occur in two documents or more.

    Lines of ten words or more whose shingles (five lower-cased words) have a
    Jaccard similarity of ``percent`` / 100 are linked, and each component of
    links is one passage. Elsewhere, stretches of 15 words that repeat are
    passages. They begin at one shingle in eight, the same ones in all copies,
    so a few words at the ends of a common passage may lie outside them.
    Stretches that only occur in lines of one passage are not listed apart.

    Returns one row per place: the id, ``start`` and ``end`` (bytes in the
    text), ``passage`` (its key) and ``kept`` (true where the id is the
    passage's smallest). Places may overlap. NULL, empty and short texts have
    none; rows without an id and repeats within one document alone are left
    out. An id on several rows is one document. Other columns are neither
    read nor returned.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = [f"band{i}" for i in range(BANDS)]

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, grams in text_pieces(batch.column(1)):
                n = found.lines
                none, line = pa.nulls(len(found.key) - n, pa.int64()), pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(found.line.view(np.int64))])
                bands = [pa.concat_arrays([pa.array(b), none]) for b in band_hashes(grams, found.low[:n], found.high[:n])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(found.text)), pa.array(found.key.view(np.int64)), pa.array(found.high - found.low), line, *bands],
                    ["doc_id", "key", "n_shingles", "line", *names])

    pieces = rows.mapInArrow(signed, f"doc_id {kind}, key long, n_shingles long, line long, " + ", ".join(f"{b} long" for b in names))
    # Copies are counted before they are dealt out, so a common passage is one row per task.
    known = pieces.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("places"),
        F.max("n_shingles").alias("n_shingles"), F.min("line").alias("line"), F.max("line").alias("other_line"), *(F.min(b).alias(b) for b in names))
    known = known.where("band0 is not null or first < last and (line = 0 or other_line = 0 or line < other_line)")
    known = _written(known.drop("line", "other_line"), "paragraphs")

    passages = _passages(known, connected_components(_links(rows, known.where("band0 is not null"), names, percent)))
    passages = _written(passages, "passages")
    repeated = collect_bits(passages.select("key"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, _ in text_pieces(batch.column(1)):
                own = np.flatnonzero(in_bits(repeated, found.key))
                line = np.append(np.zeros(found.lines, np.uint64), found.line)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(found.text[own])), *(pa.array(x[own]) for x in (found.start, found.end, found.key.view(np.int64), line.view(np.int64)))],
                    ["doc_id", "start", "end", "key", "line"])

    places = _written(rows.mapInArrow(placed, f"doc_id {kind}, start long, end long, key long, line long"), "places")
    passages = _written(_not_in_one(passages, places), "listed-passages")
    places = places.drop("line")
    # At most HOT_SHARE passages can have so many places; the others are dealt out by key.
    limit = (passages.agg(F.sum("places")).first()[0] or 0) / HOT_SHARE
    hot, others = passages.where(F.col("places") > limit), passages.where(F.col("places") <= limit)
    apart = places.join(F.broadcast(hot.select("key")), "key", "left_anti").join(others, "key")
    return places.join(F.broadcast(hot), "key").unionByName(apart).select(
        F.col("doc_id").alias(id_col), "start", "end", "passage", (F.col("doc_id") == F.col("first")).alias("kept"))


def _written(table: DataFrame, label: str) -> DataFrame:
    folder = new_scratch_dir(table.sparkSession, label)
    table.write.parquet(folder, mode="append")
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _links(rows: DataFrame, lines: DataFrame, bands: list[str], percent: int) -> DataFrame:
    """Pairs of keys that connect all similar lines."""
    met = lines.select("key", F.explode(F.array(*bands)).alias("band")).repartition("band")
    shared = met.groupBy("band").agg(F.min("key").alias("task"), F.max("key").alias("last")).where("task < last")
    # Lines that meet in several bands mostly have the same smallest key there.
    groups = met.join(shared.drop("last"), "band").select("task", "key").distinct()
    about = lines.select("key", "n_shingles", F.xxhash64("first").alias("doc"))
    candidates = _written(groups.join(about, "key"), "paragraph-candidates")
    wanted = collect_bits(candidates.select(F.col("key").bitwiseXOR(F.col("doc"))))

    # Of all copies of a line, the first document's gives the shingles.
    full = rows.select("text", F.xxhash64("doc_id").alias("doc")).mapInArrow(_shingles(wanted), "key long, grams array<long>").dropDuplicates(["key"])
    tasks = _in_blocks(candidates.select("task", "key", "n_shingles"), F.greatest(F.col("docs") / BLOCK_DOCS, F.col("grams") / BLOCK_GRAMS), deal=False)

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tasks(batches):
            keys, lists = table["key"].to_numpy(), pa.concat_arrays(table["grams"].chunks)
            ends = np.cumsum(np.append(0, lists.value_lengths().to_numpy()))
            a, b = similar_pairs(table["task"].to_numpy(), lists.flatten().to_numpy().view(np.uint64), ends, percent)
            yield pa.RecordBatch.from_arrays([pa.array(keys[a]), pa.array(keys[b])], ["a", "b"])

    together = tasks.join(full, "key").select("task", "key", "grams").repartition("task").sortWithinPartitions("task", "key")
    return together.mapInArrow(verified, "a long, b long")


def _shingles(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads the distinct shingles of the lines whose key and document are wanted."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(1).to_numpy().view(np.uint64)
            for found, grams in text_pieces(batch.column(0)):
                own = np.flatnonzero(in_bits(wanted, found.key[:found.lines] ^ docs[found.text[:found.lines]]))
                sets = [np.unique(grams[a:b]) for a, b in zip(found.low[own].tolist(), found.high[own].tolist())]
                ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                values = pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(found.key[own].view(np.int64)), pa.ListArray.from_arrays(ends, values)], ["key", "grams"])

    return read


def _passages(known: DataFrame, components: DataFrame) -> DataFrame:
    """Keys of passages that several documents share, with the passage and its first document."""
    named = known.select("key", "first", "last", "places").join(components.toDF("key", "component"), "key", "left")
    linked = named.where("component is not null")
    ends = linked.groupBy("component").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last")
    alone = named.where("component is null and first < last").select("key", F.col("key").alias("passage"), "first", "places")
    return linked.drop("first", "last").join(ends, "component").select("key", F.col("component").alias("passage"), "first", "places").unionByName(alone)


def _not_in_one(passages: DataFrame, places: DataFrame) -> DataFrame:
    """Leaves out stretches whose places all lie in lines of one passage."""
    around = places.select("key", "line").distinct().join(passages.select(F.col("key").alias("line"), "passage"), "line", "left")
    same = around.groupBy("key").agg(F.min("passage").alias("a"), F.max("passage").alias("b"), F.count_if(F.isnull("passage")).alias("outside"))
    return passages.join(same.where("a = b and outside = 0").select("key"), "key", "left_anti")
