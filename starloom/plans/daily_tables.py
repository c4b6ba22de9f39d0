"""Curated sales kept by day, of which a refresh replaces only what changed.

Layout of a table::

    version=N/day=2024-01-31/   rows of the days that refresh N replaced
    _days/version=N/            one row per replaced day: the refresh's commit

The latest version of a day counts. A refresh writes its own folder and never
touches earlier ones, so unchanged days keep their files, and a refresh that
stopped before its commit is ignored and written anew by the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators import curate, fx
from ..operators.broadcasting import written_side
from .warehouse import LandedFeed, LandedFiles, Warehouse

DAYS = "version long, day string, rows_before long, rows long, digest decimal(38,0)"
#: The name of the day of rows without a date.
NO_DAY = "none"


def day_name(date: Column) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit(NO_DAY))


def row_digest(columns: Sequence[str]) -> Column:
    """A hash of a row that tells NULLs in different columns apart."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")


class DailyTable:
    def __init__(self, spark: SparkSession, root: str, date_col: str, unkeyed: Sequence[str] = ()):
        """``unkeyed`` names columns that don't count when days are compared."""
        self.spark, self.root, self.date_col, self.unkeyed = spark, root.rstrip("/"), date_col, unkeyed

    def _exists(self, path: str) -> bool:
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def days(self) -> DataFrame:
        """The current version of every day: one row per day ever held."""
        if not self._exists(f"{self.root}/_days"):
            return self.spark.createDataFrame([], DAYS)
        log = self.spark.read.schema(DAYS).parquet(f"{self.root}/_days")
        return log.groupBy("day").agg(F.max(F.struct("version", "rows_before", "rows", "digest")).alias("d")).select("d.version", "day", "d.rows_before", "d.rows", "d.digest")

    def read(self, schema: StructType) -> DataFrame:
        """The current rows; files of earlier versions of a day are skipped."""
        current = self.days().where("rows > 0").select("version", "day")
        if not self._exists(f"{self.root}/version=1"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(StructType(schema.fields + [StructField("version", LongType()), StructField("day", StringType())])).parquet(self.root)
        return rows.join(written_side(current), ["version", "day"]).drop("version", "day")

    def changes(self, rows: DataFrame, days: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """``rows`` with their day, and the days on which they differ from the table.

        ``rows`` are all rows of the given ``days`` (dates), or of every day.
        Rows are compared as a bag, by the sum of their digests.
        """
        counted = [c for c in rows.columns if c not in self.unkeyed]
        fresh = written_side(rows.withColumn("day", day_name(F.col(self.date_col))))
        new = fresh.groupBy("day").agg(F.count("*").alias("rows"), F.sum(row_digest(counted)).alias("digest"))
        old = self.days().select("day", F.col("rows").alias("rows_before"), F.col("digest").alias("_digest"))
        if days is not None:
            old = old.join(days.select(day_name(F.col(days.columns[0])).alias("day")).distinct(), "day", "left_semi")
        both = new.join(old, "day", "full").na.fill(0, ["rows", "rows_before"])
        return fresh, written_side(both.where((F.col("rows") != F.col("rows_before")) | ~F.col("digest").eqNullSafe(F.col("_digest")) & (F.col("rows") > 0)).drop("_digest"))

    def replace(self, rows: DataFrame, days: DataFrame | None = None) -> DataFrame:
        """Replace the days whose rows changed; returns them with their numbers of rows."""
        fresh, changed = self.changes(rows, days)
        version = self._next_version()
        # Few files per day, and several for a very large one.
        out = fresh.join(changed.select("day"), "day", "left_semi").hint("rebalance", "day")
        out.write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/version={version}")
        commit = self._commit(changed, version)
        date = F.when(F.col("day") != NO_DAY, F.col("day")).cast("date")
        return self.spark.read.schema(changed.schema).parquet(commit).select(date.alias(self.date_col), "rows_before", F.col("rows").alias("rows_after"))

    def record(self, rows: DataFrame) -> None:
        """Remember what each day holds, to find changes later, without storing the rows."""
        self._commit(self.changes(rows)[1], self._next_version())

    def _next_version(self) -> int:
        return (self.days().agg(F.max("version")).first()[0] or 0) + 1

    def _commit(self, changed: DataFrame, version: int) -> str:
        path = f"{self.root}/_days/version={version}"
        changed.select("day", "rows_before", "rows", "digest").coalesce(1).write.mode("overwrite").parquet(path)
        return path


def curated_table(wh: Warehouse, country: str) -> DailyTable:
    return DailyTable(wh.spark, f"{wh.root}/curated_by_day/{country}", "order_dt", ["sales_order_key"])


def refresh_days(wh: Warehouse, feeds: list[LandedFeed | LandedFiles], quote_lines: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Load new files and bring the curated sales up to date day by day.

    Only days with rows in a new or changed file, or with a changed rate, are
    curated again, and of these only days whose rows differ are replaced.
    Returns one row per country and replaced day with its numbers of rows.
    After a stop at any point the next refresh does what is left.
    """
    for landed in feeds:
        wh.load_files(landed, listing)
    load = wh.next_load_id() - 1
    done = max([0, *map(int, wh.completed_steps("curated by day"))])

    raws = {landed.feed.code: wh.raw(landed.feed) for landed in feeds}
    paired = fx.pair_quotes(fx.parse_quotes(quote_lines))
    rates = DailyTable(wh.spark, f"{wh.root}/curated_by_day/_rates", "exg_dt")
    daily = written_side(fx.daily_rates(paired, fx.date_bounds(*raws.values())))
    rated = rates.changes(daily)[1].select(F.when(F.col("day") != NO_DAY, F.col("day")).cast("date").alias("order_dt"))

    reports = []
    for landed in feeds:
        feed = landed.feed
        days = written_side(wh.changed_days(feed, done).unionByName(rated).distinct())
        named = days.select(F.col("order_dt").alias("_day"))
        rows = raws[feed.code].join(named, F.col("order_dt").eqNullSafe(F.col("_day")), "left_semi")
        report = curated_table(wh, feed.country).replace(curate.curate_feed(rows, daily, feed), days)
        reports.append(report.select(F.lit(feed.country).alias("country"), "order_dt", "rows_before", "rows_after"))
    # The rates and the load are recorded last, so a refresh that stopped finds its days again.
    rates.record(daily)
    wh.mark("curated by day", str(load))
    return curate.union_curated(reports)
