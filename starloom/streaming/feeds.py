"""Continuous loads of the sales feeds and daily revenue kept current.

Each feed is read as a Structured Streaming file source over a landing
folder of landed-row Parquet files (oldest first). Every micro-batch is
handled in ``foreachBatch``: its rows are loaded with the feed's batch
loader and written into the batch's own folder (``batch_id=N``), so a batch
replayed after a restart overwrites its own output instead of duplicating
it. Keys continue after the largest key of earlier batches. Beside its rows
each batch keeps one row with its largest key and its range of order dates, so
that later batches needn't read the sales again to learn them.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType

from ..feeds import FEEDS, Feed
from ..operators import curate, fx, ingest


#: The file source skips files that are older than the newest one by more than this.
MAX_FILE_AGE = "36500d"


def landed_stream(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows of files as they arrive in ``path`` (oldest first)."""
    # However old a late file is, it is loaded.
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_batches(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of the committed batch folders under ``path`` (optionally only
    those of batches before ``before``), without the batch column."""
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(full).parquet(path)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df.drop("batch_id")


#: What each loaded batch says about itself.
SPAN = StructType([StructField("max_key", LongType()), StructField("lo", DateType()), StructField("hi", DateType())])


def read_spans(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """One row per batch loaded into ``sink``, without reading its sales."""
    return read_batches(spark, f"{sink}-spans", SPAN, before)


def _max_key(spans: DataFrame) -> int:
    return spans.agg(F.coalesce(F.max("max_key"), F.lit(0))).first()[0]


def raw_batch_writer(feed: Feed, sink: str, key_floor=None):
    """A ``foreachBatch`` function loading one feed's landed rows into
    ``sink/batch_id=N``. A bad US or France value raises, so the batch is
    not written and the stream stops. Keys continue after the largest key of
    the sink's earlier batches and after ``key_floor()`` if given (for key
    ranges shared by several feeds)."""
    from ..schemas import raw_sales_schema

    schema = raw_sales_schema(feed.contact_column)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = _max_key(read_spans(spark, sink, before=batch_id))
        if key_floor is not None:
            start = max(start, key_floor())
        raw = ingest.load_feed(batch, feed, start)
        raw.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        written = spark.read.schema(schema).parquet(f"{sink}/batch_id={batch_id}")
        span = written.agg(F.max("sales_order_key").alias("max_key"), F.min("order_dt").alias("lo"), F.max("order_dt").alias("hi"))
        span.write.mode("overwrite").parquet(f"{sink}-spans/batch_id={batch_id}")

    return process


def start_raw_stream(stream: DataFrame, feed: Feed, sink: str, checkpoint: str,
                     available_now: bool = True, key_floor=None) -> StreamingQuery:
    """Start the load of one feed's stream into ``sink``."""
    w = stream.writeStream.foreachBatch(raw_batch_writer(feed, sink, key_floor)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_raw(spark: SparkSession, sink: str, feed: Feed) -> DataFrame:
    from ..schemas import raw_sales_schema

    return read_batches(spark, sink, raw_sales_schema(feed.contact_column))


def max_key_over(spark: SparkSession, sinks: dict[str, str]):
    """A function giving the largest key loaded so far into any of the
    feeds' sinks (feed code -> sink), 0 if none."""
    def floor() -> int:
        return max((_max_key(read_spans(spark, sink)) for sink in sinks.values()), default=0)

    return floor


REVENUE_SCHEMA = "country string, order_dt date, sales long, eur_revenue decimal(33,2), present boolean, seq long"


class DailyRevenue:
    """Daily euro revenue per country, kept current from feed streams.

    After a feed batch is loaded, only the order dates it touched are
    recomputed (with the newest delivery of each day winning), plus the
    first two days of the sales range when the range starts earlier, since
    quotes carry forward into them. Each recomputation appends one row per
    touched (country, day), marked present or absent, to an update log;
    the current figures are the latest row of each key.
    """

    def __init__(self, spark: SparkSession, root: str, quote_lines: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paired = fx.pair_quotes(fx.parse_quotes(quote_lines))

    def raw_sink(self, feed: Feed) -> str:
        return f"{self.root}/raw/{feed.code}"

    @property
    def log(self) -> str:
        return f"{self.root}/daily_revenue_log"

    def _raws(self) -> dict[str, DataFrame]:
        return {f.code: read_raw(self.spark, self.raw_sink(f), f) for f in FEEDS}

    def update(self, feed: Feed, batch_raw: DataFrame, batch_id: int, old_lo) -> None:
        raws = self._raws()
        bounds = self.date_range()
        daily = fx.daily_rates(self.paired, bounds)
        lo = bounds.first()["lo"]
        touched = {feed.code: batch_raw.select("order_dt").distinct()}
        if old_lo is not None and lo is not None and lo < old_lo:
            edge = self.spark.createDataFrame([(old_lo,)], "order_dt date").select(
                F.explode(F.sequence(F.col("order_dt"), F.date_add("order_dt", 1))).alias("order_dt"))
            for f in FEEDS:
                t = touched.get(f.code)
                touched[f.code] = edge if t is None else t.unionByName(edge).distinct()
        for f in FEEDS:
            if f.code not in touched:
                continue
            days = touched[f.code].select(F.col("order_dt").alias("_d"))
            rows = raws[f.code].join(days, F.col("order_dt").eqNullSafe(F.col("_d")), "left_semi")
            cur = curate.curate_feed(rows, daily, f)
            per = cur.groupBy("country", "order_dt").agg(
                F.count(F.lit(1)).alias("sales"),
                F.sum(F.col("eu_total_order_amt").cast(DecimalType(23, 2))).alias("eur_revenue"))
            keys = days.select(F.lit(f.country).alias("country"), F.col("_d").alias("order_dt"))
            per = per.select(F.col("country").alias("_c"), F.col("order_dt").alias("_pd"), "sales", "eur_revenue")
            cond = [F.col("country") == F.col("_c"), F.col("order_dt").eqNullSafe(F.col("_pd"))]
            out = keys.join(per, cond, "left").select(
                "country", "order_dt", F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
                F.col("eur_revenue").cast(DecimalType(33, 2)).alias("eur_revenue"),
                F.col("sales").isNotNull().alias("present"),
                F.lit(time.time_ns()).cast("long").alias("seq"))
            out.write.mode("overwrite").parquet(f"{self.log}/writer={feed.code}/batch_id={batch_id}/feed={f.code}")

    def date_range(self, feed: Feed | None = None, before: int | None = None) -> DataFrame:
        """First and last order date of all feeds, of ``feed`` only in batches
        before ``before``: a replayed batch finds its own rows already written."""
        spans = [read_spans(self.spark, self.raw_sink(f), before if f is feed else None) for f in FEEDS]
        return reduce(DataFrame.unionByName, spans).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))

    def start(self, feed: Feed, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Run one feed's stream: load each batch, then refresh its days."""
        writer = raw_batch_writer(feed, self.raw_sink(feed))
        from ..schemas import raw_sales_schema

        schema = raw_sales_schema(feed.contact_column)

        def process(batch: DataFrame, batch_id: int) -> None:
            lo = self.date_range(feed, batch_id).first()["lo"]
            writer(batch, batch_id)
            written = self.spark.read.schema(schema).parquet(f"{self.raw_sink(feed)}/batch_id={batch_id}")
            self.update(feed, written, batch_id, lo)

        return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def current(self) -> DataFrame:
        """The latest figures of every (country, day) with curated rows."""
        log = self.spark.read.schema(REVENUE_SCHEMA).option("recursiveFileLookup", "true").parquet(self.log)
        latest = log.groupBy("country", "order_dt").agg(F.max("seq").alias("_s")).select(
            F.col("country").alias("_c"), F.col("order_dt").alias("_d"), "_s")
        cond = [F.col("country") == F.col("_c"), F.col("order_dt").eqNullSafe(F.col("_d")),
                F.col("seq") == F.col("_s")]
        return log.join(latest, cond, "left_semi").filter("present").select(
            "country", "order_dt", "sales", "eur_revenue")
