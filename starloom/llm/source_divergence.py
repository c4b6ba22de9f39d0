"""How differently the sources of a language use its words.

Every source of a language gets a smoothed distribution over the language's
common terms. Two sources are as far apart as the sum of the differences
between their distributions, and a source's most overused terms are those
it uses more than the language as a whole does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.broadcasting import written_side
from .text_arrays import text_chunks

#: Lower-cases A-Z, keeps a-z and all bytes of other characters, blanks the rest.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: What each term holds before any count, and the whole that shares are parts of.
PRIOR, WHOLE = 5, 1_000_000_000
COUNTS = "lang string, source string, term string, n long, docs long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source, for
    rows of language, source and text.

    The empty term, which no text holds, counts the documents themselves.
    """
    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for low, high in text_chunks(texts):
            terms, counts, sizes = [], [], []
            for text in texts.slice(low, high - low).to_pylist():
                found = Counter(text.translate(TERM_BYTES).split())
                found[b""] = 0
                terms.extend(found)
                counts.extend(found.values())
                sizes.append(len(found))
            row = np.repeat(np.arange(low, high), sizes)
            flat = pa.table({"lang": batch.column(0).take(row), "source": batch.column(1).take(row),
                             "term": pa.array(terms, pa.binary()), "n": pa.array(counts, pa.int64())})
            sums = flat.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
            yield from sums.set_column(2, "term", sums["term"].cast(pa.string())).rename_columns(
                ["lang", "source", "term", "n", "docs"]).to_batches()


def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences between all sources of a language, for rows of
    language, shares of sources without the term, and places and shares of
    those with it. A task holds one number per pair of sources."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        lang = batch.column(0).to_numpy(zero_copy_only=False)
        for name in set(lang):
            rows = batch.filter(pa.array(lang == name))
            shares = rows.column(1).flatten().to_numpy().reshape(len(rows), -1).copy()
            used = rows.column(2)
            row = np.repeat(np.arange(len(rows)), used.value_lengths().to_numpy())
            shares[row, used.flatten().field(0).to_numpy()] = used.flatten().field(1).to_numpy()
            total = sums.setdefault(name, np.zeros((shares.shape[1],) * 2, np.int64))
            for a in range(len(total)):
                total[a] += np.abs(shares - shares[:, a:a + 1]).sum(0)
    for name, total in sums.items():
        a, b = np.nonzero(~np.eye(len(total), dtype=bool))
        yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(a), pa.string()), "place": a, "other": b, "value": total[a, b]})


def share(count: Column, size: Column, vocabulary: Column) -> Column:
    """A smoothed share of :data:`WHOLE`, rounded down, plus one. Exact at any size."""
    parts = F.lit(WHOLE).cast("decimal(10,0)") * (count + PRIOR).cast("decimal(20,0)")
    total = F.greatest(size + PRIOR * vocabulary, F.lit(1)).cast("decimal(20,0)")
    return (F.call_function("div", parts, total) + 1).cast("long")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 30, top: int = 50) -> DataFrame:
    """Distances between sources and their overused terms, ranked.

    Terms are runs of letters and of any characters beyond ASCII, with A-Z
    lower-cased; those in at least ``least_docs`` documents of a language
    count. One row per ranked item: ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``. Part ``pair`` lists every other source of the
    language, the farthest first; part ``term`` the ``top`` terms that the
    source uses more than its language does. Ties go by the item's bytes.

    NULL texts, languages and sources count as empty ones. Repeated rows
    count as documents of their own. A language without common terms has
    distances of 0, one with a single source has no pairs, and an empty
    table gives no rows.
    """
    clean = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a)
                          for c, a in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = written_side(clean.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    common = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs")).where(
        (F.col("docs") >= least_docs) | (F.col("term") == "")).drop("docs")
    uses = written_side(counts.drop("docs").join(common, ["lang", "term"]))

    terms = uses.where("term != ''").groupBy("lang", "term").agg(F.max("in_lang").alias("n"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("n").alias("lang_size"))
    sources = uses.groupBy("lang", "source").agg(F.sum("n").alias("size")).join(langs, "lang", "left").na.fill(0)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = written_side(sources.withColumn("place", place))

    p = share(F.col("n"), F.col("size"), F.col("vocabulary"))
    q = share(F.col("in_lang"), F.col("lang_size"), F.col("vocabulary"))
    real = F.col("term") != ""
    rated = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", "place", F.when(real, p).otherwise(0).alias("p"), F.when(real, q).otherwise(0).alias("q"))

    unused = F.struct("place", share(F.lit(0), F.col("size"), F.col("vocabulary")).alias("p"))
    without = groups.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(unused)), lambda s: s["p"]).alias("unused"))
    # The empty term adds nothing to a distance, but brings in every source.
    dense = rated.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("used")).join(without, "lang")
    distances = dense.select("lang", "unused", "used").mapInArrow(add_distances, "lang string, place long, other long, value long")
    names = groups.select("lang", "place", "source")
    pairs = distances.groupBy("lang", "place", "other").agg(F.sum("value").alias("value")).join(names, ["lang", "place"]).join(
        names.select("lang", F.col("place").alias("other"), F.col("source").alias("item")), ["lang", "other"])

    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    overused = rated.where("n > 0 and p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    parts = [pairs.withColumn("rank", F.row_number().over(ranks)).withColumn("part", F.lit("pair")),
             overused.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))]
    return parts[0].select("lang", "source", "part", "item", "value", "rank").unionByName(
        parts[1].select("lang", "source", "part", "item", "value", "rank"))
