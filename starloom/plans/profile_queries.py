"""Query entry points for feed and landing-area profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEEDS, INDIA
from ..operators import ingest, profiles
from ..operators.curate import union_curated
from .pipeline import pipeline_for


def superseded_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.superseded_deliveries(pipeline_for(spark, folder).raw_all)


def duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplicate_order_lines(pipeline_for(spark, folder).raw_all)


def product_key_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.product_key_shapes(pipeline_for(spark, folder).raw_all)


def status_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.status_values(pipeline_for(spark, folder).raw_all)


def feed_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.null_profile(pipeline_for(spark, folder).raw_all)


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.return_rate(pipeline_for(spark, folder).raw_all)


def payment_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.payment_failures(pipeline_for(spark, folder).raw_all)


def delivery_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.delivery_arrivals(pipeline_for(spark, folder).raw_all)


def list_landing_files(spark: SparkSession, folder: str, prefix: str = "source=IN/format=csv/",
                       extension: str = "csv") -> DataFrame:
    return profiles.landed_files(pipeline_for(spark, folder).table("landing_files"), prefix, extension)


def new_or_changed_files(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline_for(spark, folder)
    return profiles.new_or_changed(p.table("landing_files"), p.table("load_manifest"))


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline_for(spark, folder)
    landed = union_curated([p.landed(f).select("file_name", F.lit(f.code).alias("feed")) for f in FEEDS])
    return profiles.file_load_audit(landed, p.raw_all, p.table("landing_files"), p.table("load_manifest"))


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of a first load into an empty warehouse, with rejects."""
    p = pipeline_for(spark, folder)
    rejected = ingest.india_rejects(p.landed(INDIA)).agg(F.count(F.lit(1)).alias("n")).scalar()
    rows = []
    for f in FEEDS:
        rej = rejected if f is INDIA else F.lit(0).cast("long")
        rows.append(p.raw[f.code].agg(F.count(F.lit(1)).alias("rows_after")).select(
            F.lit(f.raw_table).alias("table_name"), F.lit(0).cast("long").alias("rows_before"),
            "rows_after", rej.alias("rows_rejected")))
    rows.append(p.exg_rate.agg(F.count(F.lit(1)).alias("rows_after")).select(
        F.lit("source.exg_rate").alias("table_name"), F.lit(0).cast("long").alias("rows_before"),
        "rows_after", F.lit(0).cast("long").alias("rows_rejected")))
    return union_curated(rows)
