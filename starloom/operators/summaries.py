"""Small daily summaries of sales that answer questions about any date range.

A summary holds two sketches: one of the distinct customers and one of the
order values. Sketches of several days merge into one of all their sales, so
no sale is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .analytics import CUSTOMER_ID, EUR
from .keys import key_text

#: Sizes of the sketches: about 1 % error in customers and 0.5 % in rank.
CUSTOMER_BITS, VALUES_KEPT = 14, 800


def daily_summaries(curated: DataFrame) -> DataFrame:
    """One row per country and order date with the sketches ``customers`` and
    ``order_values`` (NULL if no value is known)."""
    dated = curated.where("order_dt IS NOT NULL")
    amount = F.col(EUR).cast("double")
    return dated.groupBy("country", "order_dt").agg(
        F.hll_sketch_agg(key_text(CUSTOMER_ID), CUSTOMER_BITS).alias("customers"),
        F.when(F.count(EUR) > 0, F.kll_sketch_agg_double(amount, VALUES_KEPT)).alias("order_values"))


def merged() -> list[Column]:
    """Aggregates that answer from summaries: customers and median order value."""
    return [F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"),
            F.when(F.count("order_values") > 0, F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("order_values", VALUES_KEPT), F.lit(0.5))).alias("median_eur")]


def between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Customers and median order value per country from ``first`` to ``last``."""
    return summaries.where(F.col("order_dt").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("country").agg(*merged())


def rolling(summaries: DataFrame, days: int = 28) -> DataFrame:
    """The same for every country and day of its range, over the ``days`` days
    that end there. Each summary is dealt to the days it counts for."""
    one_day = F.expr("INTERVAL 1 DAY")
    reach = summaries.withColumn("order_dt", F.explode(F.sequence("order_dt", F.date_add("order_dt", days - 1), one_day)))
    found = reach.groupBy("country", "order_dt").agg(*merged())
    spine = summaries.groupBy("country").agg(F.min("order_dt").alias("lo"), F.max("order_dt").alias("hi")).select(
        "country", F.explode(F.sequence("lo", "hi", one_day)).alias("order_dt"))
    return spine.join(found, ["country", "order_dt"], "left").select(
        "country", "order_dt", F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"), "median_eur")
