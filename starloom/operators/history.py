"""Members with a history: which value held from when to when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .asof import as_of_join


def validity_ranges(daily: DataFrame, keys: Sequence[str], day: str, value: str, measures: dict[str, Column]) -> DataFrame:
    """Successive days with an equal ``value`` as one version of a member.

    ``daily`` has one row per member and day. A version lasts from its first
    day (``valid_from``) to the day before the next one starts (``valid_to``,
    NULL for the last, which alone is active). ``measures`` are aggregates
    over the version's rows. A value that returns starts a new version.
    """
    in_order = Window.partitionBy(*keys).orderBy(day)
    starts = F.when(F.lag(value).over(in_order).eqNullSafe(F.col(value)) & (F.row_number().over(in_order) > 1), 0).otherwise(1)
    numbered = daily.withColumn("_starts", starts).withColumn("_version", F.sum("_starts").over(in_order))
    # A version has one value; as a key it needs no sorted aggregate.
    versions = numbered.groupBy(*keys, "_version", value).agg(
        F.min(day).alias("valid_from"), *[m.alias(n) for n, m in measures.items()])
    following = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("_version"))
    return versions.select(*keys, value, "valid_from", F.date_sub(following, 1).alias("valid_to"),
                           F.when(following.isNull(), "Y").otherwise("N").alias("is_active"), *measures)


def address_history(curated: DataFrame) -> DataFrame:
    """The delivery addresses of each customer as validity ranges.

    A customer is a country and contact number. Of several addresses on one
    day the smallest counts. ``sales`` and ``eur_revenue`` cover all sales
    dated within a range. Rows without date, contact or address are left out.
    """
    known = curated.dropna(subset=["country", "contact_no", "order_dt", "shipping_address"])
    daily = known.groupBy("country", "contact_no", "order_dt").agg(
        F.min("shipping_address").alias("shipping_address"), F.count("*").alias("_sales"), F.sum("eu_total_order_amt").alias("_eur"))
    return validity_ranges(daily, ["country", "contact_no"], "order_dt", "shipping_address",
                           {"sales": F.sum("_sales"), "eur_revenue": F.sum("_eur").cast("decimal(33,3)")})


def with_valid_member(sales: DataFrame, history: DataFrame, keys: Sequence[str], day: str, values: Sequence[str]) -> DataFrame:
    """Add to each sale the ``values`` of its member as they were on its day."""
    return as_of_join(sales, history, keys, day, "valid_from", values)
