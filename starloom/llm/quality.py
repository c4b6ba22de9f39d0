"""Quality of texts: counts of bad signs and a likelihood ratio.

The ratio compares hashed word n-grams under two multinomials, one of
trusted texts and one of the whole corpus. All of it is Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
#: Hash buckets of the multinomials, and what each holds before any count.
BUCKETS, PRIOR = 8192, 1.0
#: Trusted texts that the target is estimated from, about.
TRUSTED = 10_000
#: Texts are kept from this mean log-likelihood ratio on, in nats per n-gram. It
#: lies below the ratios of nearly all good texts of a labelled sample.
THRESHOLD = -0.07


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), lambda v: body(v)), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def page_text(html: Column) -> Column:
    """The text of a web page without its head, scripts, menus and footer.

    Headings are left out too, as many pages repeat theirs in the text.
    """
    body = F.regexp_replace(html, r"(?is)<!--.*?-->|<(head|script|style|nav|footer|h[1-6])\b.*?</\1\s*>", " ")
    return F.regexp_replace(body, r"<[^>]*>|&#?\w+;", " ")


def grams_of(words: Column) -> Column:
    """A hash of each word, then of each word with the next one (the last stands alone)."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bind(hashes, lambda h: F.concat(h, F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1)))))


def repeated_words(pairs: Column) -> Column:
    """Words that stand in windows of five words found twice or more.

    ``pairs`` is the second half of :func:`grams_of`. Only texts with a repeat are sorted.
    """
    size = 5
    windows = F.transform(F.slice(pairs, 1, F.greatest(F.size(pairs) - size + 1, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(pairs, i + 2), F.get(pairs, i + 3)))

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        twice = bind(placed, lambda s: F.filter(s, lambda e, k: F.get(s, k - 1)["x"].eqNullSafe(e["x"]) | F.get(s, k + 1)["x"].eqNullSafe(e["x"])))
        places = F.array_sort(F.transform(twice, lambda e: e["i"]))
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
        return F.aggregate(places, zero, lambda a, i: F.struct(
            (a["n"] + i + size - F.greatest(i, a["upto"])).alias("n"), (i + size).alias("upto")), lambda a: a["n"])

    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts of words and bad signs to every row.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word that equal an earlier one);
    ``n_repeat_words``; and ``grams``, hashes of all words and word pairs.
    NULL counts as a text without words. Columns of these names are
    replaced; all others stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    solid = F.length(F.translate(text, BLANKS, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    made = docs.withColumns({
        "grams": grams_of(words_of(text)), "word_chars": solid.cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
    return made.withColumns({"n_words": (F.size("grams") / 2).cast("long"), "n_repeat_words": bind(F.slice("grams", (F.size("grams") / 2).cast("int") + 1, F.size("grams")), repeated_words).cast("long")})


def fails_base_rules() -> Column:
    """Fewer than ten words, or more than a fifth of them in repeats, by the columns of :func:`with_counts`."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row with the log-likelihood ratio of every bucket, as an array.

    The corpus counts cover every n-gram of ``docs``. The target counts come
    from the documents whose ids ``trusted`` lists, drawn by a hash of the
    id to about :data:`TRUSTED`; that many ids are small enough to broadcast.
    """
    ids = trusted.select(F.col(trusted.columns[0]).alias("_id")).dropna().distinct()
    share = ids.agg(F.greatest(F.lit(1), F.ceil(F.count("*") / TRUSTED)).alias("n"))
    drawn = ids.where(F.pmod(F.xxhash64("_id"), share.scalar()) == 0)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    rows = rows.join(F.broadcast(drawn.withColumn("target", F.lit(1))), "_id", "left")
    grams = rows.select("target", F.explode(grams_of(words_of(F.col("text")))).alias("gram"))
    counts = grams.groupBy(F.pmod("gram", F.lit(BUCKETS)).alias("bucket")).agg(F.count("*").alias("all"), F.count("target").alias("target"))
    every = docs.sparkSession.range(BUCKETS).join(counts, F.col("id") == F.col("bucket"), "left").na.fill(0)
    row = every.agg(F.array_sort(F.collect_list(F.struct("id", "target", "all"))).alias("c"), F.sum("target").alias("t"), F.sum("all").alias("a"))
    return row.select(F.transform("c", lambda x: F.log((x["target"] + PRIOR) / (F.col("t") + PRIOR * BUCKETS)) - F.log((x["all"] + PRIOR) / (F.col("a") + PRIOR * BUCKETS))).alias("ratios"))


def with_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the counts of :func:`with_counts`, ``score``, ``base_failed`` and ``kept``.

    ``score`` is the mean log-likelihood ratio of a text's n-grams (0 for a
    text without any). A text fails the base rules with fewer than ten words
    or more than a fifth of them in repeats; others are kept from a score of
    :data:`THRESHOLD` on. Without trusted texts every score is near 0.
    """
    total = F.aggregate("grams", F.lit(0.0), lambda a, g: a + F.get("_ratios", F.pmod(g, F.lit(BUCKETS)).cast("int")))
    counted = with_counts(docs, text_col).withColumn("_ratios", log_ratios(docs, trusted, id_col, text_col).scalar())
    counted = counted.withColumn("score", F.when(F.size("grams") > 0, total / F.size("grams")).otherwise(0.0)).drop("grams", "_ratios")
    failed = fails_base_rules()
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= THRESHOLD))
