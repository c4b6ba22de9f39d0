"""What later deliveries of the same days changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import Feed
from .broadcasting import written_side
from .curate import curate_feed, union_curated

DELIVERY = ["feed", "order_dt", "_metadata_last_modified"]


def delivery_corrections(raw: DataFrame) -> DataFrame:
    """Orders that each delivery of a day added, dropped and altered.

    ``raw`` holds loaded rows of several feeds. The rows of a feed and order
    date with the same time are one delivery, compared with the one before
    it; first deliveries are left out. An order is altered if its set of
    statuses and amounts differs. Repeated lines and rows without order date
    or id don't count.

    Every order is placed in its own delivery and in the next one, so both
    sides of a comparison meet in one aggregate instead of a join.
    """
    dated = raw.where("order_dt IS NOT NULL")
    by_time = Window.partitionBy("feed", "order_dt").orderBy("_metadata_last_modified")
    times = written_side(dated.select(*DELIVERY).distinct().select(
        *DELIVERY, F.lag("_metadata_last_modified").over(by_time).alias("previous_at"), F.lead("_metadata_last_modified").over(by_time).alias("next_at")))
    state = F.struct("payment_status", "shipping_status", "final_order_amount")
    orders = dated.where("order_id IS NOT NULL").groupBy(*DELIVERY, "order_id").agg(F.sort_array(F.collect_set(state)).alias("state")).join(times, DELIVERY)
    none = F.lit(None)
    sides = F.array(F.struct(F.col("_metadata_last_modified").alias("delivered_at"), F.col("state").alias("now"), none.alias("then")),
                    F.struct(F.col("next_at").alias("delivered_at"), none.alias("now"), F.col("state").alias("then")))
    placed = orders.select("feed", "order_dt", "order_id", F.explode(sides).alias("s")).select("feed", "order_dt", "order_id", "s.*").where("delivered_at IS NOT NULL")
    both = placed.groupBy("feed", "order_dt", "delivered_at", "order_id").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    counts = both.groupBy("feed", "order_dt", "delivered_at").agg(
        F.count_if(F.col("then").isNull()).alias("added"), F.count_if(F.col("now").isNull()).alias("dropped"), F.count_if(F.col("now") != F.col("then")).alias("changed"))
    later = times.where("previous_at IS NOT NULL").select("feed", "order_dt", F.col("_metadata_last_modified").alias("delivered_at"), "previous_at")
    return later.join(counts, ["feed", "order_dt", "delivered_at"], "left").na.fill(0, ["added", "dropped", "changed"])


def revenue_restatements(raws: dict[Feed, DataFrame], daily_rates: DataFrame, close_after: int = 5) -> DataFrame:
    """Monthly euro revenue now and as it stood when the month was closed.

    A month closes ``close_after`` days after its last day. The figure at
    closing comes from the rows delivered before that time, curated by the
    same rules and rates. Missing amounts count as 0.
    """
    month_end = F.add_months(F.trunc("order_dt", "month"), 1)
    in_time = F.col("_metadata_last_modified") < F.date_add(month_end, close_after).cast("timestamp_ntz")
    parts = []
    for feed, raw in raws.items():
        for name, rows in (("current_eur", raw), ("closed_eur", raw.where(in_time))):
            curated = curate_feed(rows, daily_rates, feed).where("order_dt IS NOT NULL")
            parts.append(curated.groupBy("country", F.year("order_dt").alias("order_year"), F.month("order_dt").alias("order_month")).agg(
                F.sum("eu_total_order_amt").alias("eur")).withColumn("figure", F.lit(name)))
    figure = lambda name: F.coalesce(F.sum(F.when(F.col("figure") == name, F.col("eur"))), F.lit(0)).cast("decimal(33,3)").alias(name)
    months = union_curated(parts).groupBy("country", "order_year", "order_month").agg(figure("closed_eur"), figure("current_eur"))
    return months.withColumn("restated_eur", (F.col("current_eur") - F.col("closed_eur")).cast("decimal(34,3)"))
