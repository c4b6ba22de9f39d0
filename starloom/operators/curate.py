"""Curation: status filter, newest delivery per day, euro conversion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..feeds import DELIVERED, PAID, Feed
from ..schemas import CURATED_COLUMNS
from .broadcasting import bounded_broadcast


def paid_and_delivered(raw: DataFrame) -> DataFrame:
    """Rows whose statuses are exactly 'Paid' and 'Delivered'."""
    return raw.filter((F.col("payment_status") == PAID) & (F.col("shipping_status") == DELIVERED))


def latest_per_group(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Every row whose ``version`` equals the newest version of its group.

    Ties survive (top-1 with ties), NULL keys form one group. The newest
    version per group is a small aggregate (one row per group, here per
    calendar day) joined back with a broadcast semi join, so the rows
    themselves are never shuffled or sorted.
    """
    newest = df.groupBy(*keys).agg(F.max(version).alias("_newest")).select(
        *[F.col(k).alias(f"_n_{k}") for k in keys], "_newest")
    cond = [F.col(k).eqNullSafe(F.col(f"_n_{k}")) for k in keys]
    cond.append(F.col(version) == F.col("_newest"))
    return df.join(bounded_broadcast(newest), cond, "left_semi")


def superseded_rows(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Rows of ``df`` older than the newest version of their group, with
    that newest version as ``_newest``."""
    newest = df.groupBy(*keys).agg(F.max(version).alias("_newest"))
    n = bounded_broadcast(newest.select(*[F.col(k).alias(f"_n_{k}") for k in keys], "_newest"))
    cond = [F.col(k).eqNullSafe(F.col(f"_n_{k}")) for k in keys]
    return (df.join(n, cond, "inner").filter(F.col(version) < F.col("_newest"))
            .drop(*[f"_n_{k}" for k in keys]))


def to_euro(amount, rate) -> F.Column:
    """Local amount divided by local-units-per-euro, rounded half away from
    zero to 3 decimals; NULL when the rate is NULL."""
    return (amount / rate).cast(DecimalType(23, 3))


def curate_feed(raw: DataFrame, daily: DataFrame, feed: Feed) -> DataFrame:
    """Curated rows of one feed.

    ``daily`` has one row per calendar day of the sales range, so it is
    broadcast; the sales rows stay where the scan put them.
    """
    kept = paid_and_delivered(raw)
    newest = latest_per_group(kept, ["order_dt"], "_metadata_last_modified")
    rates = bounded_broadcast(daily.select(
        F.col("exg_dt").alias("_rate_dt"),
        F.col(feed.rate_column).cast(DecimalType(15, 3)).alias("exchange_rate")))
    joined = newest.join(rates, newest.order_dt == rates._rate_dt, "left")
    values = {
        "country": F.lit(feed.country), "region": F.lit(feed.region),
        "local_currency": F.lit(feed.currency),
        "local_unit_price": F.col("unit_price"),
        "local_total_order_amt": F.col("final_order_amount"),
        "local_tax_amt": F.col("tax_amount"),
        "eu_total_order_amt": to_euro(F.col("final_order_amount"), F.col("exchange_rate")),
        "eu_tax_amt": to_euro(F.col("tax_amount"), F.col("exchange_rate")),
        "contact_no": F.col(feed.contact_column),
    }
    return joined.select([values.get(n, F.col(n)).cast(t).alias(n) for n, t in CURATED_COLUMNS])


def union_curated(frames: list[DataFrame]) -> DataFrame:
    """The curated rows of several feeds in one frame (duplicates kept)."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def revenue_by_country(curated: DataFrame) -> DataFrame:
    """Sales count and euro revenue (each amount first rounded to cents)."""
    return curated.groupBy("country").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.col("eu_total_order_amt").cast(DecimalType(23, 2))).alias("eur_revenue"))
