"""Each corpus operator over its whole table, with production settings.

Every function takes the session and the folder of tables and returns one
row per document, page or place of a passage; digests stand for long outputs.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_scratch_dir
from . import bpe, language, ngram_join, paragraphs, personal_data, quality, quality_model, source_divergence, substrings, token_files, url_filter, whitening, winnowing


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every text, and the text decoded from them, as digests."""
    both = documents(spark, folder).select("doc_id", bpe.round_trip()("text").alias("b")).select("doc_id", "b.*")
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token-id files and describes them as read back."""
    files = new_scratch_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), files)
    return token_files.read_token_files(
        spark, files, lambda ids: {"ids_crc32": zlib.crc32(ids)}, "ids_crc32 long")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of each document under links of 80 % shared shingles."""
    return ngram_join.similar_components(documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in passages of the benchmark."""
    hits = winnowing.benchmark_hits(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_sort(F.col("item_ids").cast("array<string>"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every place of a passage that several documents share.

    ``passage`` is the same for all places of one passage, so it tells which
    documents share it; the document with the smallest id keeps it.
    """
    return paragraphs.repeated_paragraphs(documents(spark, folder))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = documents(spark, folder)
    fold = F.crc32(F.col("doc_id").cast("string"))
    model = language.fit(docs.where(fold % 5 != 0), fold)
    found = docs.select("doc_id", language.identifier(model)("text").alias("n"))
    return found.select(
        "doc_id", (fold % 5 == 0).alias("held_out"), F.col("n.language").alias("lang_pred"), F.col("n.cosine").alias("score"), "n.rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Signs of bad text and the verdict on every document."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")
    found = quality.with_quality(documents(spark, folder).select("doc_id", "text"), labels)
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


#: Rules that outrank the list of pages, and words of hosts whose pages are all listed.
URL_RULES = [
    url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"), url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/")]
LISTED_HOSTS = r"(^|[.-])(ads|adult|bets|casino|pills|spam|track)([.-]|$)"


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url.

    Listed are the pages of hosts that :data:`LISTED_HOSTS` names, and pages
    whose text fails the base rules of quality each time it was fetched, so
    that a later crawl can leave them out.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    host, address = url_filter.url_host(F.col("url")), url_filter.page_address(F.col("url"))
    texts = pages.select(host.rlike(LISTED_HOSTS).alias("named"), address.alias("address"), quality.page_text(F.col("html")).alias("text"))
    judged = quality.with_counts(texts).withColumn("poor", quality.fails_base_rules())
    listed = judged.groupBy("address").agg((F.bool_or("named") | F.bool_and("poor")).alias("listed")).where("listed")
    found = url_filter.judge_urls(pages.drop("html"), URL_RULES, listed, key_of=url_filter.page_address)
    return found.select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, as counts and span lists."""
    docs = documents(spark, folder)
    find = personal_data.spans_finder(personal_data.fit(docs))
    found = docs.select("doc_id", find("text").alias("f")).select("doc_id", "f.base", "f.spans")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"))


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that repeat."""
    found = substrings.without_repeats(documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and their overused terms."""
    return source_divergence.source_divergence(documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four main components of all distinct ones.

    ``deviation`` is NULL where it exceeds a long.
    """
    found = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


#: Documents from this score on are predicted to be good ones.
GOOD = 0.3


def learned_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs, fold = documents(spark, folder), F.crc32(F.col("doc_id").cast("string"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold % 5 != 0)
    score = quality_model.scorer(quality_model.fit(docs, labels, "quality"))
    found = docs.select("doc_id", (fold % 5 == 0).alias("held_out"), score("text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
