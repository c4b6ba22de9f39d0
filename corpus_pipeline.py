"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept. ``run`` writes
every result as Parquet and reads it again, so that a lost executor repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, language, ngram_join, personal_data, winnowing
from starloom.session import new_scratch_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are like none of the corpus's languages."""
    identify = language.identifier(language.fit(docs, F.xxhash64("doc_id")))
    return docs.where(~identify("text")["rejected"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by near-equal texts, keep the one with the smallest id.

    Documents without an id stay.
    """
    found = ngram_join.similar_components(docs)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = winnowing.benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of data in place of addresses and numbers."""
    find = personal_data.spans_finder(personal_data.fit(docs))
    found = docs.withColumn("_found", find("text"))
    text = personal_data.masked(F.col("text"), F.col("_found.spans"))
    clean = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the texts."""
    ids = docs.withColumn("token_ids", bpe.encoder()("text"))
    return ids.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("known language", known_language),
    ("one of each group", one_of_each_group),
    ("without benchmark", without_benchmark),
    ("without personal data", without_personal_data),
    ("as tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        written = new_scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(written, mode="append")
        docs = spark.read.parquet(written)
    return docs
