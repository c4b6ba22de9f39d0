"""Sales converted to euros as soon as the exchange rate of their day is known.

Sales and quote lines arrive as two streams, in any order. A sale waits until
the quotes of its day are complete, which a later-dated quote line shows.

Layout, with one folder per batch, so that a repeated batch overwrites its own::

    quotes/batch_id=N      quote lines that arrived
    waiting/batch_id=N     sales that wait after the batch
    converted/batch_id=N   sales that the batch let go
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..feeds import Feed
from ..functions import casts
from ..operators import curate, fx, ingest
from ..operators.broadcasting import bounded_broadcast, written_side
from .feeds import read_batches

LINES = "source_file string, quote_date string, rate string"
SALES = "feed string, file_name string, file_row long, order_id string, order_dt date, final_order_amount decimal(10,2)"
CONVERTED = SALES + ", quote_dt date, exchange_rate decimal(10,3), eur_amount decimal(23,3)"
#: The folder of sales let go at the end of the input.
AT_THE_END = -1


def usable_rates(lines: DataFrame, feed: Feed, days: int = 2) -> DataFrame:
    """For each calendar day the latest paired quote that is at most ``days`` old."""
    paired = fx.pair_quotes(fx.parse_quotes(lines))
    reach = F.explode(F.sequence("exchange_rate_dt", F.date_add("exchange_rate_dt", days), F.expr("INTERVAL 1 DAY")))
    latest = F.max(F.struct(F.col("exchange_rate_dt").alias("quote_dt"), F.col(feed.rate_column).cast("decimal(10,3)").alias("exchange_rate")))
    return paired.select(reach.alias("order_dt"), "exchange_rate_dt", feed.rate_column).groupBy("order_dt").agg(latest.alias("q")).select("order_dt", "q.*")


class ConvertWhenQuoted:
    """Paid and delivered sales of one feed, each converted exactly once.

    A sale without a quote of its day or the two before comes out without
    rate. Only sales that wait are kept and read again, never those already
    converted, so a late file's sales are converted at once.
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed):
        self.spark, self.root, self.feed = spark, root.rstrip("/"), feed

    def _schema(self, text: str) -> StructType:
        return self.spark.createDataFrame([], text).schema

    def _convert(self, sales: DataFrame, batch_id: int) -> None:
        lines = read_batches(self.spark, f"{self.root}/quotes", self._schema(LINES))
        rated = sales.join(bounded_broadcast(usable_rates(lines, self.feed)), "order_dt", "left")
        found = rated.withColumn("eur_amount", curate.to_euro(F.col("final_order_amount"), F.col("exchange_rate").cast("decimal(15,3)")))
        found.select(self._schema(CONVERTED).names).write.mode("overwrite").parquet(f"{self.root}/converted/batch_id={batch_id}")

    def _waiting(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(SALES).parquet(f"{self.root}/waiting/batch_id={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of landed sales rows and quote lines."""
        batch.where("source_file IS NOT NULL").select(self._schema(LINES).names).write.mode("overwrite").parquet(f"{self.root}/quotes/batch_id={batch_id}")
        raw = ingest.load_feed(batch.where("file_name IS NOT NULL").drop(*self._schema(LINES).names), self.feed)
        sales = curate.paid_and_delivered(raw).where("order_dt IS NOT NULL").select(
            F.lit(self.feed.code).alias("feed"), F.col("_metadata_file_name").alias("file_name"), F.col("_metadata_row_number").alias("file_row"),
            "order_id", "order_dt", "final_order_amount")
        if batch_id > 0:
            sales = self._waiting(batch_id - 1).unionByName(sales)
        newest = read_batches(self.spark, f"{self.root}/quotes", self._schema(LINES)).agg(F.max(casts.date_from_text(F.trim("quote_date")))).first()[0]
        complete = F.lit(False) if newest is None else F.col("order_dt") < F.lit(newest)
        taken = written_side(sales)
        self._convert(taken.where(complete), batch_id)
        taken.where(~complete).write.mode("overwrite").parquet(f"{self.root}/waiting/batch_id={batch_id}")

    def start(self, sales: DataFrame, quote_lines: DataFrame, checkpoint: str) -> StreamingQuery:
        """Follow streams of landed sales rows and of quote lines with one checkpoint."""
        both = sales.unionByName(quote_lines, allowMissingColumns=True)
        return both.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    def finish(self, query: StreamingQuery) -> None:
        """Let go all sales that still wait, once no more input will come.
        ``query`` is the last run, which has ended."""
        progress = query.lastProgress
        if progress is not None:
            self._convert(self._waiting(progress.batchId), AT_THE_END)

    def converted(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/converted", self._schema(CONVERTED))
