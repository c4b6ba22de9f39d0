"""Data-quality profiles of the loaded feeds and the landing area."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import PAID
from .broadcasting import written_side
from .curate import paid_and_delivered, superseded_rows

# The 16 business columns of a raw table, with the contact named phone.
BUSINESS_COLUMNS = [
    "order_id", "customer_name", "mobile_key", "order_quantity", "unit_price",
    "order_value", "promotion_code", "final_order_amount", "tax_amount", "order_dt",
    "payment_status", "shipping_status", "payment_method", "payment_provider",
    "phone", "shipping_address",
]


def superseded_deliveries(raw_all: DataFrame) -> DataFrame:
    kept = paid_and_delivered(raw_all)
    old = superseded_rows(kept, ["feed", "order_dt"], "_metadata_last_modified")
    return old.groupBy("feed", "order_dt", F.col("_metadata_file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows_dropped"),
        F.max("_newest").alias("newest_file_modified"))


def fx_gap_sales(curated: DataFrame) -> DataFrame:
    gaps = curated.filter(F.col("exchange_rate").isNull())
    return gaps.groupBy("country", "order_dt").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("local_total_order_amt").alias("local_amount"))


def duplicate_order_lines(raw_all: DataFrame) -> DataFrame:
    """Order ids on two or more loaded lines of a feed. ``identical`` holds
    when the smallest and largest rows (as structs, NULL-aware) are equal.
    Ids are counted first, so whole rows are compared for repeated ids only."""
    values = F.struct(*[F.col(c) for c in BUSINESS_COLUMNS])
    ids = raw_all.filter(F.col("order_id").isNotNull())
    repeated = ids.groupBy("feed", "order_id").agg(F.count(F.lit(1)).alias("lines")).filter("lines >= 2")
    rows = ids.join(written_side(repeated.drop("lines")), ["feed", "order_id"], "left_semi")
    per = rows.groupBy("feed", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("_metadata_file_name").alias("files"),
        F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    return per.select(
        "feed", "order_id", "lines", "files", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def product_key_shapes(raw_all: DataFrame) -> DataFrame:
    per = raw_all.filter(F.col("mobile_key").isNotNull()).groupBy("mobile_key").agg(
        F.count(F.lit(1)).alias("rows"))
    parts = F.size(F.split(F.col("mobile_key"), "/", -1)).cast("int")
    return per.select("mobile_key", parts.alias("parts"), "rows").filter(F.col("parts") != 4)


def status_values(raw_all: DataFrame) -> DataFrame:
    long = raw_all.select("feed", F.explode(F.array(
        F.struct(F.lit("payment_status").alias("column_name"), F.col("payment_status").alias("value")),
        F.struct(F.lit("shipping_status").alias("column_name"), F.col("shipping_status").alias("value")),
    )).alias("s")).select("feed", "s.column_name", "s.value")
    per = long.groupBy("feed", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return per.withColumn("canonical", F.lower(F.trim(F.col("value"))))


def null_profile(raw_all: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.sum(F.col(c).isNull().cast("long")).alias(c) for c in BUSINESS_COLUMNS]
    per = raw_all.groupBy("feed").agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
                                for c in BUSINESS_COLUMNS]))
    return per.select("feed", "rows", stack.alias("s")).select(
        "feed", "s.column_name", "rows", F.col("s.nulls").cast("long").alias("nulls"))


def return_rate(raw_all: DataFrame) -> DataFrame:
    paid = raw_all.filter(F.col("payment_status") == PAID)
    per = paid.groupBy("mobile_key").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.sum(F.coalesce((F.col("shipping_status") == "Returned").cast("long"), F.lit(0))).alias("returned"))
    return per.withColumn("return_rate", F.col("returned") / F.col("paid_orders"))


def payment_failures(raw_all: DataFrame) -> DataFrame:
    per = raw_all.groupBy("feed", "payment_method", "payment_provider").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.coalesce((F.col("payment_status") == "Failed").cast("long"), F.lit(0))).alias("failed"))
    return per.withColumn("failure_rate", F.col("failed") / F.col("attempts"))


def delivery_arrivals(raw_all: DataFrame) -> DataFrame:
    per = raw_all.filter(F.col("order_dt").isNotNull()).groupBy("feed", "order_dt").agg(
        F.countDistinct("_metadata_file_name").alias("files"),
        F.min("_metadata_last_modified").alias("first_arrival"),
        F.max("_metadata_last_modified").alias("last_arrival"))
    return per.withColumn("lag_days", F.datediff(F.to_date("first_arrival"), F.col("order_dt")).cast("int"))


def landed_files(landing: DataFrame, prefix: str, extension: str) -> DataFrame:
    """Files under ``prefix`` ending in '.<extension>' (case-sensitive)."""
    sel = landing.filter(F.col("path").startswith(prefix) & F.col("path").endswith("." + extension))
    directory = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return sel.select("path", directory.alias("directory"), name.alias("file_name"),
                      "size_bytes", "modified")


SALES_EXTENSIONS = (".csv", ".parquet", ".json")


def new_or_changed(landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed sales files with no manifest row of equal path, size and time."""
    ends = reduce(lambda a, b: a | b, [F.col("path").endswith(e) for e in SALES_EXTENSIONS])
    cand = landing.filter(F.col("path").startswith("source=") & ends)
    m = manifest.select(F.col("path").alias("_p"), F.col("size_bytes").alias("_s"),
                        F.col("modified").alias("_t"))
    same = (F.col("path") == F.col("_p")) & (F.col("size_bytes") == F.col("_s")) & (F.col("modified") == F.col("_t"))
    unrecorded = cand.join(m, same, "left_anti")
    known = manifest.select(F.col("path").alias("_p")).distinct().withColumn("_known", F.lit(True))
    out = unrecorded.join(known, F.col("path") == F.col("_p"), "left")
    return out.select("path", "feed", "size_bytes", "modified",
                      F.when(F.col("_known"), "changed").otherwise("new").alias("change"))


def file_load_audit(landed: DataFrame, raw_all: DataFrame, landing: DataFrame,
                    manifest: DataFrame) -> DataFrame:
    """Per landed sales file: its lines, rows loaded, listed size and the
    rows the latest manifest entry recorded."""
    lines = landed.groupBy(F.col("file_name").alias("path"), "feed").agg(F.count(F.lit(1)).alias("lines"))
    loaded = raw_all.groupBy(F.col("_metadata_file_name").alias("path")).agg(F.count(F.lit(1)).alias("loaded"))
    sizes = landing.select("path", "size_bytes")
    w = Window.partitionBy("path").orderBy(F.col("loaded_at").desc(), F.col("rows_loaded").desc())
    last = manifest.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "path", F.col("rows_loaded").alias("manifest_rows"))
    out = lines.join(loaded, "path", "left").join(sizes, "path", "left").join(last, "path", "left")
    return out.select("path", "feed", "lines", F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
                      "size_bytes", "manifest_rows")
