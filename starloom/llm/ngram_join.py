"""Documents whose sets of word n-grams overlap, as connected components.

The join partitions n-gram sets vertically: the global order of n-grams is
cut into fragments, overlaps are counted fragment by fragment and summed per
pair. Common n-grams come last in the order, so the first fragment of a
document, which any similar document must share a member of, is selective.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import new_scratch_dir
from .bit_sets import collect_bits, in_bits
from .text_arrays import LOWER, NOT_BLANK, find_words, hash_runs, hash_words, mixed, text_bytes, text_chunks

#: One document in so many is read ahead to learn which n-grams are common:
#: those that so many of the documents read ahead share.
AHEAD, COMMON = 8, 3
#: Groups of up to so many documents are compared together, larger ones alone.
SMALL_GROUP = 40
#: Documents and n-grams of a block of a very large group.
BLOCK_DOCS, BLOCK_GRAMS = 3000, 2_000_000
#: n-grams of a fragment of the order while pairs are counted.
FRAGMENT = 2048
#: Rows of a large group's table of overlaps that are counted at once.
ROWS = 500


def gram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams of lower-cased words, as sorted hashes.

    A text of fewer words is one n-gram as a whole; without words, none.
    """
    for low, high in text_chunks(texts):
        data, offsets = text_bytes(texts.slice(low, high - low))
        data = LOWER[data]
        words = find_words(data, offsets, NOT_BLANK)
        h = hash_words(data, words)
        grams = hash_runs(h, size)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            yield np.unique(grams[a:b - size + 1] if b - a >= size else hash_runs(h[a:b], max(1, b - a)))


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                       percent: int = 80) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of at least
    ``percent`` / 100, and return one row per document.

    Columns: the id, ``n_shingles`` (size of its set) and ``component_id``
    (the smallest id reachable by links, its own included). All links
    between different texts count; equal sets are compared once. Texts that
    are NULL or have no words link with nothing, rows without an id keep
    their row, and an id on several rows is one document per row. Other
    columns of ``docs`` are neither read nor returned.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    common = _common_grams(rows, size)

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's first fragment: the grams that a similar one can't all lack."""
        for batch in batches:
            counts, keys, first, profiles = [], [], [], []
            for grams in gram_sets(batch.column(1), size):
                n = len(grams)
                often = in_bits(common, grams)
                counts.append(n)
                profiles.append(fragment_counts(grams).tobytes())
                keys.append(_set_key(grams))
                first.append(np.concatenate([grams[~often], grams[often]])[:n - -(-n * percent // 100) + 1 if n else 0].view(np.int64))
            ends = np.cumsum([0, *map(len, first)])
            grams = pa.array(np.concatenate(first)) if first else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(profiles, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), grams)],
                ["doc_id", "n_shingles", "key", "profile", "first"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    folder = new_scratch_dir(spark, "ngram-sets")
    rows.mapInArrow(firsts, f"doc_id {kind}, n_shingles long, key long, profile binary, first array<long>").write.parquet(folder, mode="append")
    sets = spark.read.parquet(folder)

    links = _links(rows, _groups(sets, percent), sets, size, percent)
    components = connected_components(links)
    joined = sets.select("doc_id", "n_shingles", "key").join(components.withColumnRenamed("node", "key"), "key", "left")
    joined = joined.withColumn("class", F.when(F.col("n_shingles") > 0, F.coalesce("component", "key")))
    smallest = joined.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    smallest = smallest.where("n > 1").drop("n")
    return joined.join(smallest, "class", "left").select(
        F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def fragment_counts(grams: np.ndarray) -> np.ndarray:
    """How many grams lie in each of 256 equal fragments of the hash order.

    Counts stop at 255, which can only make two sets look more alike.
    """
    return np.minimum(np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(np.uint8)


def _set_key(grams: np.ndarray) -> int:
    """One hash for a whole set; equal sets are compared once."""
    return int(mixed(np.array([np.bitwise_xor.reduce(mixed(grams)) + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _common_grams(rows: DataFrame, size: int) -> np.ndarray:
    """A bitmap of n-grams that many documents share.

    It only decides the order of n-grams, so it need not be exact.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in gram_sets(batch.column(0), size):
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["gram"])

    ahead = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(AHEAD)) == 0).select("text")
    counts = ahead.mapInArrow(grams, "gram long").groupBy("gram").count()
    return collect_bits(counts.where(F.col("count") >= COMMON).select("gram"))


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """(leader, bin, key): sets that may be similar have a group in common.

    Two similar sets share a gram of their first fragments, and their sizes
    differ by less than one step of ``bin``, so that they meet in the bin of
    the larger one. The group is named by the smallest set key that has the
    gram there. A group is listed once, however many grams its members share.
    """
    grams = sets.select("key", "n_shingles", F.explode("first").alias("gram")).repartition("gram")
    # Both sides of the join read the same columns, so Spark deals them out once.
    shared = grams.groupBy("gram").agg(F.min("key").alias("leader"), F.max("key").alias("last"), F.max("n_shingles").alias("size"))
    shared = shared.where("leader < last and size > 0")
    step = F.floor(F.log("n_shingles") / F.log(F.lit(101 / percent))).cast("int")
    rows = grams.join(shared.select("gram"), "gram").select("gram", "key", F.explode(F.array(step, step + 1)).alias("bin"))
    met = rows.groupBy("gram", "bin").agg(F.min("key").alias("leader"), F.max("key").alias("last")).where("leader < last")
    return rows.join(met.drop("last"), ["gram", "bin"]).select("leader", "bin", "key").distinct()


def _links(rows: DataFrame, groups: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect all similar sets of each group.

    Members are compared by their counts per fragment first; the full sets
    are only gathered for those that may still have a partner.
    """
    spark = rows.sparkSession
    # Sets are gathered by id, so one that only rows without an id have links with nothing.
    one = sets.where("doc_id IS NOT NULL").groupBy("key").agg(F.min_by(F.struct("doc_id", "n_shingles", "profile"), "doc_id").alias("s")).select("key", "s.*")
    members = groups.withColumn("task", F.xxhash64("leader", "bin")).join(one, "key")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tasks(batches):
            task, counts = table["task"].to_numpy(), table["n_shingles"].to_numpy()
            profiles = np.frombuffer(b"".join(table["profile"].to_pylist()), np.uint8).reshape(-1, 256)
            label = np.arange(len(task))
            for a, b in _runs(task):
                label[a:b] = a + _labels(_may_match(profiles[a:b], counts[a:b], percent))
            kept = np.flatnonzero(np.bincount(label, minlength=len(label))[label] > 1)
            out = table.select(["key", "doc_id", "n_shingles"]).take(pa.array(kept))
            new = mixed(task[kept].view(np.uint64) + mixed(table["key"].to_numpy()[label[kept]].view(np.uint64)))
            yield from out.add_column(0, "task", pa.array(new.view(np.int64))).to_batches()

    kind = rows.schema["doc_id"].dataType.simpleString()
    folder = new_scratch_dir(spark, "ngram-groups")
    spread = _in_blocks(members, F.col("docs") / BLOCK_DOCS)
    spread.mapInArrow(likely, f"task long, key long, doc_id {kind}, n_shingles long").write.parquet(folder, mode="append")
    candidates = spark.read.parquet(folder)
    wanted = collect_bits(candidates.select(F.xxhash64("doc_id")))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_bits(wanted, batch.column(2).to_numpy())))
            for row, found in enumerate(gram_sets(batch.column(1), size)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), pa.array([_set_key(found)]), pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found.view(np.int64)))],
                    ["doc_id", "key", "grams"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tasks(batches):
            keys, lists = table["key"].to_numpy(), table["grams"].combine_chunks()
            lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
            ends = np.cumsum(np.append(0, lists.value_lengths().to_numpy()))
            a, b = similar_pairs(table["task"].to_numpy(), lists.flatten().to_numpy().view(np.uint64), ends, percent)
            yield pa.RecordBatch.from_arrays([pa.array(keys[a]), pa.array(keys[b])], ["a", "b"])

    # An id may stand on several rows with equal texts; their sets are one.
    full = rows.withColumn("h", F.xxhash64("doc_id")).mapInArrow(grams, f"doc_id {kind}, key long, grams array<long>")
    tasks = _in_blocks(candidates, F.greatest(F.col("docs") / BLOCK_DOCS, F.col("grams") / BLOCK_GRAMS), deal=False)
    met = tasks.join(full, ["doc_id", "key"]).select("task", "key", "grams")
    return met.repartition("task").sortWithinPartitions("task", "key").mapInArrow(linked, "a long, b long")


def _in_blocks(members: DataFrame, blocks: Column, deal: bool = True) -> DataFrame:
    """Bring the members of each task together.

    Members of a group that is too large for one task are dealt into blocks,
    and every two blocks make a task of their own.
    """
    sizes = members.groupBy("task").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("grams"))
    large = sizes.select("task", F.ceil(blocks).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    all_blocks = F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)
    spread = members.join(large, "task", "left").withColumn("own", own).withColumn("other", F.explode(all_blocks))
    pair = F.xxhash64("task", F.least("own", "other"), F.greatest("own", "other"))
    spread = spread.withColumn("task", F.when(F.col("blocks").isNull(), F.col("task")).otherwise(pair)).select(members.columns)
    return spread.repartition("task").sortWithinPartitions("task", "key") if deal else spread


def _runs(task: np.ndarray) -> list[tuple[int, int]]:
    """Row ranges of equal tasks."""
    first = np.flatnonzero(np.diff(task, prepend=~task[:1]) != 0).tolist()
    return list(zip(first, [*first[1:], len(task)]))


def _may_match(profiles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar: two sets differ in as many grams at least
    as their counts per fragment do."""
    n = len(counts)
    near, wide = np.zeros((n, n), bool), profiles.astype(np.int16)
    for row in range(n):  # one row at a time, as n can be in the thousands
        near[row] = (100 + percent) * np.abs(wide - wide[row]).sum(1) <= (100 - percent) * (counts + counts[row])
    return near


def _labels(near: np.ndarray) -> np.ndarray:
    """The first row of each row's component."""
    label = np.full(len(near), -1)
    for start in range(len(near)):  # each row is visited once
        if label[start] < 0:
            edge = np.array([start])
            while len(edge):
                label[edge] = start
                edge = np.flatnonzero(near[edge].any(0) & (label < 0))
    return label


def _whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of complete tasks, several small tasks together; rows come sorted."""
    held, size = [], 0
    for batch in batches:
        for low in range(0, len(batch), 500):
            held.append(batch.slice(low, 500))
            size += held[-1].nbytes
            if size > 8 * BLOCK_GRAMS // 2:
                table = pa.Table.from_batches(held)
                task = table["task"].to_numpy()
                if cut := int(np.searchsorted(task, task[-1])):
                    yield table.slice(0, cut)
                    held = table.slice(cut).to_batches()
                    size = sum(x.nbytes for x in held)
    if held:
        yield pa.Table.from_batches(held)


def similar_pairs(task: np.ndarray, grams: np.ndarray, ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect all similar sets of each task."""
    lengths = np.diff(ends)
    first = np.flatnonzero(np.diff(task, prepend=~task[0]) != 0) if len(task) else np.zeros(0, np.int64)
    members = np.diff(first, append=len(task))
    small = np.repeat(members <= SMALL_GROUP, members)
    found = [_count_small(np.repeat(np.cumsum(np.diff(task, prepend=task[:1]) != 0), lengths), np.repeat(np.arange(len(task)), lengths),
                          grams, np.repeat(small, lengths), lengths, percent)]
    for at, n in zip(first[members > SMALL_GROUP].tolist(), members[members > SMALL_GROUP].tolist()):
        a, b = _count_large(grams[ends[at]:ends[at + n]], lengths[at:at + n], percent)
        found.append((a + at, b + at))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _count_small(group, row, grams, small, lengths, percent) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of small groups, all groups at once, by fragments of the order."""
    group, row, grams = group[small], row[small], grams[small]
    key = grams ^ mixed(group.astype(np.uint64) + np.uint64(1))
    fragments = max(1, len(key) >> 18)
    pairs, counts, span = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], len(lengths)
    fragment = (key >> np.uint64(40)).astype(np.int64) % fragments
    for f in range(fragments):
        own = np.flatnonzero(fragment == f)
        own = own[np.argsort(key[own], kind="stable")]
        k, r, met = key[own], row[own], []
        for apart in range(1, SMALL_GROUP):
            same = np.flatnonzero(k[apart:] == k[:-apart]) if len(k) > apart else ()
            if not len(same):
                break
            met.append(r[same] * span + r[same + apart])
        if met:
            pair, count = np.unique(np.concatenate(met), return_counts=True)
            pairs.append(pair)
            counts.append(count)
    pair, at = np.unique(np.concatenate(pairs), return_inverse=True)
    shared = np.bincount(at, np.concatenate(counts), len(pair)).astype(np.int64)
    a, b = pair // span, pair % span
    near = 100 * shared >= percent * (lengths[a] + lengths[b] - shared)
    return a[near], b[near]


def _count_large(grams: np.ndarray, lengths: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the similar sets of one large group: each set with
    the first one of its component."""
    n = len(lengths)
    row = np.repeat(np.arange(n), lengths)
    order = np.argsort(grams, kind="stable")
    gram, row = grams[order], row[order]
    column = np.cumsum(np.diff(gram, prepend=~gram[:1]) != 0) - 1
    often = np.bincount(column)[column] > 1
    row, column = row[often], np.cumsum(np.diff(column[often], prepend=-1) != 0) - 1
    shared = np.zeros((n, n), np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, width, FRAGMENT):
        own = slice(*np.searchsorted(column, [low, low + FRAGMENT]))
        part = np.zeros((n, min(FRAGMENT, width - low)), np.float32)
        part[row[own], column[own] - low] = 1
        for top in range(0, n, ROWS):
            shared[top:top + ROWS] += part[top:top + ROWS] @ part.T
    near = np.zeros((n, n), bool)
    for i in range(n):
        both = shared[i].astype(np.int64)
        near[i] = 100 * both >= percent * (lengths + lengths[i] - both)
    label = _labels(near)
    rest = np.flatnonzero(label != np.arange(n))
    return label[rest], rest
