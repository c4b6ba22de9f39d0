"""The sales pipeline over a folder of landed tables.

``SalesPipeline`` wires the operators together for one input folder:
landed rows -> raw tables -> paired and daily rates -> curated feeds ->
dimensions -> fact. Each stage is written once as Parquet under the
session's checkpoint folder and read back, which cuts lineage (a lost
executor recomputes from the stage files, not from the landing data) and
gives the optimizer real sizes for its join choices. Later stages and all
reports read the written stages.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEEDS, FEEDS_BY_CODE, FX_SERIES, Feed
from ..operators import curate, dimensions, fact, fx, ingest
from ..session import new_scratch_dir
from ..sources.landed import read_table


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class _PerFeed:
    """Per-feed stages built on first access and then reused."""

    def __init__(self, build):
        self._build = build
        self._done: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def __getitem__(self, code: str) -> DataFrame:
        with self._lock:
            if code not in self._done:
                self._done[code] = self._build(code)
            return self._done[code]


class SalesPipeline:
    def __init__(self, spark: SparkSession, folder: str, fill_limit: int | None = 2,
                 scratch: str | None = None):
        self.spark = spark
        self.folder = folder
        self.fill_limit = fill_limit
        self._scratch = scratch
        self._lock = threading.RLock()

    @cached_property
    def scratch(self) -> str:
        return self._scratch or new_scratch_dir(self.spark, "stages")

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        return materialize(df, f"{self.scratch}/{label}")

    # -- inputs -----------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def landed(self, feed: Feed) -> DataFrame:
        return self.table(feed.landed_table)

    # -- raw layer ----------------------------------------------------------
    @cached_property
    def raw(self) -> "_PerFeed":
        """Raw rows per feed code, keyed as a first load (built on first use)."""
        return _PerFeed(lambda code: self.keep(ingest.load_feed(self.landed(feed(code)), feed(code)), f"raw_{code}"))

    @cached_property
    def raw_all(self) -> DataFrame:
        """All loaded rows with a ``feed`` column and the contact as ``phone``."""
        frames = [ingest.with_feed(self.raw[f.code], f) for f in FEEDS]
        return curate.union_curated(frames)

    @cached_property
    def quotes(self) -> DataFrame:
        return fx.parse_quotes(self.table("fx_quote_lines"))

    @cached_property
    def exg_rate(self) -> DataFrame:
        """Each series in its own table, and the two paired by date."""
        series = [self.keep(fx.series_rates(self.quotes, source_file, column), source_file.removesuffix(".csv"))
                  for source_file, (_, column) in FX_SERIES.items()]
        return self.keep(fx.pair_rates(*series), "exg_rate")

    @cached_property
    def sales_bounds(self) -> DataFrame:
        return fx.date_bounds(*[self.raw[f.code] for f in FEEDS])

    @cached_property
    def daily_rates(self) -> DataFrame:
        return self.keep(fx.daily_rates(self.exg_rate, self.sales_bounds, self.fill_limit), "daily_rates")

    # -- curated layer ------------------------------------------------------
    @cached_property
    def curated(self) -> "_PerFeed":
        return _PerFeed(lambda code: self.keep(
            curate.curate_feed(self.raw[code], self.daily_rates, feed(code)), f"curated_{code}"))

    @cached_property
    def curated_all(self) -> DataFrame:
        return curate.union_curated([self.curated[f.code] for f in FEEDS])

    @cached_property
    def curated_once(self) -> DataFrame:
        """The same rows for a report that reads them in one pass: made from
        the raw tables as they are read, with only the columns it needs."""
        return curate.union_curated([curate.curate_feed(self.raw[f.code], self.daily_rates, f) for f in FEEDS])

    # -- consumption layer --------------------------------------------------
    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        """The six dimensions as built on an empty warehouse."""
        return {d.table: self.keep(dimensions.build_dimension(self.curated_all, d), d.table)
                for d in dimensions.ALL_DIMENSIONS}

    @cached_property
    def keyed_sales(self) -> DataFrame:
        """The fact with one row per sale, which stands for its ``fact_rows``."""
        return self.keep(fact.keyed_sales(self.curated_all, self.dims), "keyed_sales")

    @cached_property
    def namesakes(self) -> DataFrame:
        return self.keep(fact.namesakes(self.dims["customer_dim"]), "namesakes")

    @cached_property
    def fact(self) -> DataFrame:
        """All fact rows. They grow with the square of a name's customers, so
        they are made where they are read and not written first."""
        return fact.with_customers(self.keyed_sales, self.namesakes)

    def star(self, *tables: str) -> DataFrame:
        """Keyed sales with the attributes of the named dimensions."""
        return star_join(self.keyed_sales, {t: self.dims[t] for t in tables})


STAR_COLUMNS = {
    "date_dim": ["order_dt", "order_year", "order_month", "order_quarter",
                 "order_day", "order_dayofweek", "order_dayname"],
    "region_dim": ["country", "region"],
    "customer_dim": ["customer_name", "contact_no", "shipping_address"],
    "payment_dim": ["payment_method", "payment_provider"],
    "product_dim": ["mobile_key", "brand", "model", "color", "memory"],
    "promo_code_dim": ["promotion_code"],
}


def star_join(fact_df: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with the attributes of their members in the given dimensions.

    Every fact row has a member in each dimension, so one that a report does
    not need can be left out without losing rows. Joins are by key; the
    optimizer broadcasts dimensions whose written size is small."""
    out = fact_df
    for dim in (d for d in dimensions.ALL_DIMENSIONS if d.table in dims):
        side = dims[dim.table].select(F.col(dim.key).alias(dim.fk), *STAR_COLUMNS[dim.table])
        out = out.join(side, dim.fk, "inner")
    return out


_PIPELINES: dict[tuple, SalesPipeline] = {}
_PIPELINES_LOCK = threading.Lock()


def _signature(spark: SparkSession, folder: str):
    """Names, sizes and times of the folder's entries, on any file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((e.getPath().toString(), e.getLen(), e.getModificationTime()) for e in entries))


def pipeline_for(spark: SparkSession, folder: str, fill_limit: int | None = 2) -> SalesPipeline:
    """A pipeline shared by the reports of one session over unchanged
    inputs, so written stages are reused instead of recomputed."""
    key = (spark.sparkContext.applicationId, fill_limit, _signature(spark, folder))
    with _PIPELINES_LOCK:
        if key not in _PIPELINES:
            _PIPELINES[key] = SalesPipeline(spark, folder, fill_limit)
        return _PIPELINES[key]


def clear_pipelines() -> None:
    with _PIPELINES_LOCK:
        _PIPELINES.clear()


def feed(code: str) -> Feed:
    return FEEDS_BY_CODE[code]
