"""Exchange-rate quotes: parsing, pairing, daily spine and bounded fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from ..feeds import FX_SERIES
from ..functions import casts
from .keys import date_key

RATE_TYPE = DecimalType(10, 3)


def parse_quotes(lines: DataFrame) -> DataFrame:
    """Quote lines as (source_file, quote_dt, rate): the date in one of the
    accepted layouts, the rate rounded to 4 then 3 decimals. Lines without
    a usable date or rate are left out."""
    rate4 = casts.amount_from_text(F.trim(F.col("rate")), 10, 4)
    return lines.select(
        "source_file",
        casts.date_from_text(F.trim(F.col("quote_date"))).alias("quote_dt"),
        rate4.cast(RATE_TYPE).alias("rate"),
    ).filter(F.col("quote_dt").isNotNull() & F.col("rate").isNotNull())


def series_rates(quotes: DataFrame, source_file: str, rate_col: str) -> DataFrame:
    """One rate per date for one quote file; the larger of conflicting quotes."""
    return (quotes.filter(F.col("source_file") == source_file)
            .groupBy("quote_dt").agg(F.max("rate").alias(rate_col))
            .withColumnRenamed("quote_dt", "exchange_rate_dt"))


def pair_quotes(quotes: DataFrame) -> DataFrame:
    """The paired rate table of quote lines of both series."""
    return pair_rates(series_rates(quotes, "eur_inr.csv", "eu2inr"), series_rates(quotes, "eur_usd.csv", "eu2usd"))


def pair_rates(inr: DataFrame, usd: DataFrame) -> DataFrame:
    """The paired rate table: one row per date quoted in both series.

    ``exg_key`` is the date as yyyymmdd, unique and stable across reloads.
    """
    paired = inr.join(usd, "exchange_rate_dt")
    return paired.select(
        date_key(F.col("exchange_rate_dt")).alias("exg_key"),
        "exchange_rate_dt",
        F.lit(1).cast(IntegerType()).alias("eu"),
        F.col("eu2usd").cast(RATE_TYPE).alias("eu2usd"),
        F.col("eu2inr").cast(RATE_TYPE).alias("eu2inr"),
    )


def date_bounds(*frames: DataFrame, column: str = "order_dt") -> DataFrame:
    """One row (lo, hi): earliest and latest non-NULL date over the frames."""
    dates = None
    for df in frames:
        part = df.select(F.col(column).alias("_d"))
        dates = part if dates is None else dates.unionByName(part)
    return dates.agg(F.min("_d").alias("lo"), F.max("_d").alias("hi"))


def date_spine(bounds: DataFrame, name: str) -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive (none if NULL)."""
    return bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias(name))


def forward_fill(df: DataFrame, order_col: str, columns: list[str],
                 limit: int | None = 2, partition_by: list[str] | None = None) -> DataFrame:
    """Carry the last non-NULL value of each column forward over at most
    ``limit`` following rows (``None``: without limit)."""
    w = Window.orderBy(order_col)
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(order_col)
    lo = Window.unboundedPreceding if limit is None else -int(limit)
    w = w.rowsBetween(lo, 0)
    return df.select(*[F.last(c, ignorenulls=True).over(w).alias(c)
                       if c in columns else F.col(c) for c in df.columns])


def daily_rates(paired: DataFrame, bounds: DataFrame, limit: int | None = 2) -> DataFrame:
    """One rate row per calendar day of the sales range, quotes carried
    forward at most ``limit`` days; days before the range never serve.

    The spine has one row per day of the range, so its single ordered window
    is small whatever the sales volume.
    """
    spine = date_spine(bounds, "exg_dt")
    joined = spine.join(paired, spine.exg_dt == paired.exchange_rate_dt, "left").select(
        "exg_dt", "exg_key", "eu", "eu2usd", "eu2inr")
    return forward_fill(joined, "exg_dt", ["exg_key", "eu", "eu2usd", "eu2inr"], limit)


def one_sided_days(quotes: DataFrame) -> DataFrame:
    """Dates quoted in exactly one series, with that series' code."""
    series = F.create_map(*[x for f, (code, _) in FX_SERIES.items() for x in (F.lit(f), F.lit(code))])
    per_day = quotes.select("quote_dt", series[F.col("source_file")].alias("s")).filter(
        F.col("s").isNotNull()).distinct()
    return per_day.groupBy("quote_dt").agg(
        F.count(F.lit(1)).alias("_n"), F.min("s").alias("quoted_series")
    ).filter(F.col("_n") == 1).select("quote_dt", "quoted_series")
