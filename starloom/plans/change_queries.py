"""Query entry points for histories, corrections and data discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEEDS, FRANCE, INDIA, USA
from ..operators import corrections, curate, history, ingest, references, spelling, summaries
from ..operators.asof import DAY, as_of_join
from ..operators.broadcasting import written_side
from ..operators.dimensions import NO_PROMOTION
from ..sources.contents import scan_contents
from ..sources.landed import read_table
from .pipeline import pipeline_for


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's delivery addresses with their dates, sales and revenue."""
    return history.address_history(pipeline_for(spark, folder).curated_once)


def promo_discount_vs_last_price(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """How much lower prices with a promotion code are than the model's last
    mean price without one, at most ``days`` days earlier."""
    sales = pipeline_for(spark, folder).curated_once.dropna(subset=["order_dt", "mobile_key", "local_total_order_amt"]).where("order_quantity > 0").withColumn(
        "price", F.col("local_total_order_amt").cast("double") / F.col("order_quantity"))
    model, coded = ["country", "mobile_key"], F.coalesce(F.col("promotion_code"), F.lit(NO_PROMOTION)) != NO_PROMOTION
    # Sales of one day share their base price, so their prices are summed first,
    # in one pass over the sales; those without a code have a NULL one.
    daily = written_side(sales.groupBy(*model, "order_dt", F.when(coded, F.col("promotion_code")).alias("promotion_code")).agg(
        F.count("*").alias("sales"), F.sum("price").alias("prices")))
    base = daily.where("promotion_code IS NULL").withColumn("base_price", F.col("prices") / F.col("sales"))
    found = as_of_join(daily.where("promotion_code IS NOT NULL"), base, model, "order_dt", "order_dt", ["base_price"], within=days * DAY, strictly=True)
    compared = F.when(F.col("base_price") > 0, F.col("sales"))
    return found.groupBy("country", "promotion_code").agg(
        F.sum("sales").alias("sales"), F.coalesce(F.sum(compared), F.lit(0)).alias("compared"),
        (F.sum(compared - F.when(F.col("base_price") > 0, F.col("prices") / F.col("base_price"))) / F.sum(compared)).alias("avg_discount"))


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and median order value of the last 28 days, from stored daily summaries."""
    return summaries.rolling(written_side(summaries.daily_summaries(pipeline_for(spark, folder).curated_once)))


def delivery_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Orders added, dropped and altered by every repeated delivery of a day."""
    return corrections.delivery_corrections(pipeline_for(spark, folder).raw_all)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How far deliveries after a month's closing changed its revenue."""
    p = pipeline_for(spark, folder)
    return corrections.revenue_restatements({f: p.raw[f.code] for f in FEEDS}, p.daily_rates)


def misspelt_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names of a country that differ by one or two letters."""
    return spelling.similar_names(pipeline_for(spark, folder).dims["customer_dim"])


#: Tables whose keys and references are looked for.
UNDOCUMENTED = ["customer", "supplier", "part", "orders", "lineitem", "nation", "region"]


def discover_table_references(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of undocumented sales tables that refer to another table's key."""
    return references.find_references({t: spark.read.parquet(f"{folder}/{t}.parquet") for t in UNDOCUMENTED})


def load_raw_landing_files(spark: SparkSession, folder: str, prefix: str = "source=") -> DataFrame:
    """Sales of landed CSV, Parquet and JSON files under a path prefix, loaded
    from their bytes by the rules of the India, USA and France feeds."""
    files, parts, last = read_table(spark, folder, "landing_contents"), [], 0
    for feed, kind in ((INDIA, "csv"), (USA, "parquet"), (FRANCE, "json")):
        raw = written_side(ingest.load_feed(written_side(scan_contents(files, kind, prefix)), feed, last))
        last = raw.agg(F.coalesce(F.max("sales_order_key"), F.lit(last))).first()[0]
        source = F.regexp_extract("_metadata_file_name", "source=([^/]*)/", 1).alias("feed")
        parts.append(raw.withColumnRenamed(feed.contact_column, "phone").select(source, "*"))
    return curate.union_curated(parts)
