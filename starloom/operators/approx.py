"""Sketch-based estimates and seeded sampling, all built-in aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .analytics import CUSTOMER_ID, EUR
from .keys import key_text


def approx_customers_by_month(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country and month."""
    dated = curated.filter(F.col("order_dt").isNotNull())
    return dated.groupBy("country", F.year("order_dt").alias("order_year"),
                         F.month("order_dt").alias("order_month")).agg(
        F.approx_count_distinct(key_text(CUSTOMER_ID), rsd).cast("long").alias("approx_customers"))


def approx_percentiles(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of euro order values per country
    (rank error at most n / accuracy)."""
    vals = curated.filter(F.col(EUR).isNotNull()).select("country", F.col(EUR).cast("double").alias("v"))
    per = vals.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return per.select("country", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                      F.col("_p")[2].alias("p99"))


def heavy_products(raw_all: DataFrame, share: float = 0.01) -> DataFrame:
    """Mobile keys holding at least ``share`` of all loaded rows.

    Counting per key is one partial-then-final aggregate, so a model with a
    tenth of the rows is combined on each mapper; the counts are exact.
    """
    per = raw_all.groupBy("mobile_key").agg(F.count(F.lit(1)).alias("est_rows"))
    total = raw_all.agg(F.count(F.lit(1))).scalar()
    return per.filter(F.col("est_rows") >= total * F.lit(share))


def seeded_sample(df: DataFrame, fraction: float, seed: int, identity: list[str]) -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by
    a seeded hash of the row's identity, so the same seed and input give the
    same rows whatever the partitioning."""
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]), F.lit(scale))
    return df.filter(h < F.lit(int(fraction * scale)))
