"""URL verdicts from rules and from a cascade of Bloom filters.

A Bloom filter of the listed keys, hosts or page addresses, also lets some
others pass. A second one encodes those, taken from all keys of the corpus, a
third one the listed keys that the second lets pass, and so on until none is
left. For every key of the corpus the cascade then gives the exact answer
without a join. All of it is Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_scratch_dir

#: Bits per key and hashes of each filter.
BITS_PER_KEY, HASHES = 12, 4
#: Share of foreign keys that a filter lets pass, rounded up from 0.65 %.
PASSED = 0.01
#: Largest cascade, in bits, that is sent to every task (64 MB).
MAX_BITS = 1 << 29
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and a beginning of paths."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in
    lower case; empty for NULL and other texts."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path with its leading slash, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_address(url: Column) -> Column:
    """Host and path, which name a page however it is linked to; a missing path is ``/``."""
    path = url_path(url)
    return F.concat(url_host(url), F.when(path == "", "/").otherwise(path))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or NULL."""
    text = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        text, verdict = F.when(fits, r.host + r.path).otherwise(text), F.when(fits, r.verdict).otherwise(verdict)
    return text, verdict


class Cascade:
    """Exact membership for every key of a known universe."""

    def __init__(self, levels: DataFrame, sizes: list[int]):
        self.levels, self.sizes = levels, sizes

    def holds(self, key: Column) -> Column:
        """Whether a key is listed. Each level settles the keys it lacks."""
        answer = F.lit(len(self.sizes) % 2 == 1)
        for level in reversed(range(len(self.sizes))):
            words = self.levels.where(F.col("level") == level).select("words").scalar()
            answer = F.when(_in_filter(key, level, self.sizes[level], words), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def _places(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(j)), F.lit(64 * words)) for j in range(HASHES)]


def _in_filter(key: Column, level: int, size: int, words: Column) -> Column:
    found = F.lit(True)
    for place in _places(key, level, size):
        found &= F.getbit(F.get(words, F.shiftright(place, 6).cast("int")), (place % 64).cast("int")) == 1
    return found


def build_cascade(keys: DataFrame) -> Cascade:
    """Build the filters for a table of distinct ``key`` and ``listed``."""
    spark = keys.sparkSession
    folder, sizes = new_scratch_dir(spark, "url-cascade"), []
    keys = keys.where("key is not null")
    levels = None
    while True:
        level = len(sizes)
        own = keys.where(F.col("listed") if level % 2 == 0 else ~F.col("listed"))
        if levels is not None:  # those that all filters so far let pass
            for i in range(level):
                words = levels.where(F.col("level") == i).select("words").scalar()
                own = own.where(_in_filter(F.col("key"), i, sizes[i], words))
        count = own.count()
        if level and not count:
            return Cascade(levels, sizes)
        size = max(1, -(-count * BITS_PER_KEY // 64))
        places = own.select(F.explode(F.array(*_places(F.col("key"), level, size))).alias("place"))
        bits = places.groupBy(F.shiftright("place", 6).alias("id")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
        # One row of bounded size, put in order.
        full = spark.range(size).join(bits, "id", "left").agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("w"))
        full.select(F.lit(level).alias("level"), F.col("w.bits").alias("words")).write.parquet(folder, mode="append")
        sizes.append(size)
        levels = spark.read.schema("level int, words array<long>").parquet(folder)


def cascade_parts(keys: DataFrame) -> int:
    """In how many parts to cut the keys so that no cascade exceeds :data:`MAX_BITS`."""
    n = keys.agg(F.count_if("listed").alias("listed"), F.count("*").alias("all")).first()
    return max(1, -(-int(BITS_PER_KEY * (n["listed"] + PASSED * n["all"])) // MAX_BITS))


def judge_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame, url_col: str = "url",
               key_of: Callable[[Column], Column] = url_host) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest fitting rule decides; without one, urls whose key the
    one-column table ``listed`` holds are blocked and all others allowed.
    ``key_of`` makes the key of a url: its host, or :func:`page_address`.
    NULL urls have an empty host and path. Columns of these names are
    replaced, all others stay. Lists too large for one cascade are cut into
    parts by a hash of the key; the rows are then written by part, and each
    part is judged by its own cascade.
    """
    spark, key = pages.sparkSession, key_of(F.col(url_col))
    named = listed.select(F.col(listed.columns[0]).alias("k")).distinct()
    known = pages.select(key.alias("key")).distinct()
    known = known.join(named, known["key"] == named["k"], "left").select("key", F.col("k").isNotNull().alias("listed"))
    folder = new_scratch_dir(spark, "url-keys")
    known.write.parquet(folder, mode="append")
    known = spark.read.schema("key string, listed boolean").parquet(folder)

    judged = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col)), "_key": key})
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)

    def by_cascade(rows: DataFrame, keys: DataFrame) -> DataFrame:
        method = F.when(build_cascade(keys).holds(F.col("_key")), "block").otherwise("allow")
        return rows.withColumns({"rule": rule, "verdict": F.coalesce(verdict, method)}).drop("_key")

    parts = cascade_parts(known)
    if parts == 1:
        return by_cascade(judged, known)
    part_of = lambda k: F.pmod(F.xxhash64(F.lit("part"), k), F.lit(parts)).cast("int")
    written = new_scratch_dir(spark, "url-parts")
    placed = judged.withColumn("_part", part_of(F.col("_key")))
    placed.write.partitionBy("_part").parquet(written, mode="append")
    rows = spark.read.schema(placed.schema).parquet(written)
    return reduce(DataFrame.unionByName, (
        by_cascade(rows.where(F.col("_part") == p).drop("_part"), known.where(part_of(F.col("key")) == p)) for p in range(parts)))
