"""Streams for the latest quote per series and for repeated India lines.

The latest quote is a Structured Streaming aggregation with one state row
per series. Repeated lines are reduced batch by batch and merged when read.
Both append to a log of ``batch_id=N`` folders, rewritten if a batch is
replayed, so a restart resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..feeds import FX_SERIES
from ..operators import fx
from ..schemas import LANDED_FIELDS


def _log_writer(path: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}")
    return process


def start_log(agg: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return (agg.writeStream.outputMode("update").foreachBatch(_log_writer(path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_quote_stream(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Track, per series, the latest quote date and its (larger) rate."""
    series = F.create_map(*[x for f, (code, _) in FX_SERIES.items() for x in (F.lit(f), F.lit(code))])
    quotes = fx.parse_quotes(lines).withColumn("series", series[F.col("source_file")]).filter(
        F.col("series").isNotNull())
    agg = quotes.groupBy("series").agg(F.max(F.struct("quote_dt", "rate")).alias("latest"))
    return start_log(agg.select("series", "latest.quote_dt", "latest.rate"), path, checkpoint)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest logged row of each group."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")


def merge_repeats(parts: DataFrame) -> DataFrame:
    """One row per distinct set of the 16 fields (NULL equals NULL): the
    earliest ``first`` and the sum of ``occurrences``. Rows are grouped by a
    256-bit digest of the fields, not by the long texts themselves."""
    fields = F.struct(*LANDED_FIELDS)
    per = parts.groupBy(F.sha2(F.to_json(fields), 256).alias("_digest")).agg(
        F.min("first").alias("first"), F.sum("occurrences").alias("occurrences"), F.first(fields).alias("_fields"))
    return per.select("first", "_fields.*", "occurrences")


def distinct_lines_stream(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Log the distinct India lines of each batch with their first occurrence
    by (file time, file name, line) and their count. Nothing is kept between
    batches, so memory does not grow with the lines seen so far."""
    write = _log_writer(path)

    def process(batch: DataFrame, batch_id: int) -> None:
        write(merge_repeats(batch.select(
            F.struct("file_modified", "file_name", "file_row").alias("first"), *LANDED_FIELDS,
            F.lit(1).cast("long").alias("occurrences"))), batch_id)

    return (lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_distinct_lines(spark: SparkSession, path: str) -> DataFrame:
    """The distinct lines of all logged batches."""
    return merge_repeats(spark.read.parquet(path)).select(
        F.col("first.file_name").alias("first_file_name"), F.col("first.file_row").alias("first_file_row"),
        *LANDED_FIELDS, "occurrences")
