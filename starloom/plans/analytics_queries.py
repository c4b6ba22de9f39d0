"""Query entry points for revenue analytics, estimates and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics as A
from ..operators import approx, identity, models
from .pipeline import pipeline_for


def monthly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_revenue(pipeline_for(spark, folder).star("date_dim", "region_dim"))


def daily_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_running_total(pipeline_for(spark, folder).star("date_dim", "region_dim"))


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_products(pipeline_for(spark, folder).star("region_dim", "product_dim"), 10)


def brand_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.brand_share(pipeline_for(spark, folder).star("region_dim", "product_dim"))


def promo_code_performance(spark: SparkSession, folder: str) -> DataFrame:
    return A.promo_performance(pipeline_for(spark, folder).star("region_dim", "promo_code_dim"))


def payment_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return A.payment_mix(pipeline_for(spark, folder).star("region_dim", "payment_dim"))


def customer_lifetime_revenue(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline_for(spark, folder)
    return A.customer_lifetime(p.star("date_dim", "region_dim"), p.namesakes, p.dims["customer_dim"])


def weekday_sales_pattern(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline_for(spark, folder)
    return A.weekday_pattern(p.star("date_dim", "region_dim"), p.dims["date_dim"])


def quarterly_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return A.quarterly_yoy(pipeline_for(spark, folder).star("date_dim", "region_dim"))


def average_order_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.order_value_by_month(pipeline_for(spark, folder).star("date_dim", "region_dim"))


def effective_tax_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.tax_rate(pipeline_for(spark, folder).star("date_dim", "region_dim"))


def memory_variant_mix(spark: SparkSession, folder: str) -> DataFrame:
    return A.memory_mix(pipeline_for(spark, folder).star("region_dim", "product_dim"))


def revenue_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    return A.trend_fit(A.monthly_revenue(pipeline_for(spark, folder).star("date_dim", "region_dim")))


def quantity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return A.quantity_distribution(pipeline_for(spark, folder).curated_all)


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.repeat_rate(pipeline_for(spark, folder).curated_once)


def rfm_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.rfm(pipeline_for(spark, folder).curated_all)


def new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.new_customers(pipeline_for(spark, folder).curated_all)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return A.cohort_retention(pipeline_for(spark, folder).curated_all)


def fx_impact_vs_monthly_rate(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline_for(spark, folder)
    return A.fx_impact(p.curated_all, p.daily_rates)


def fx_monthly_average_rates(spark: SparkSession, folder: str) -> DataFrame:
    return A.fx_monthly(pipeline_for(spark, folder).exg_rate)


def fx_rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return A.fx_volatility(pipeline_for(spark, folder).exg_rate)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_customers_by_month(pipeline_for(spark, folder).curated_all)


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_percentiles(pipeline_for(spark, folder).curated_once)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_products(pipeline_for(spark, folder).raw_all)


def stratified_sales_sample(spark: SparkSession, folder: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    return approx.seeded_sample(pipeline_for(spark, folder).curated_all, fraction, seed,
                                ["country", "sales_order_key"])


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity.identity_clusters(pipeline_for(spark, folder).dims["customer_dim"])


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return models.kmeans_segments(pipeline_for(spark, folder).curated_all)


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline_for(spark, folder)
    return models.seasonal_forecast(A.daily_running_total(p.star("date_dim", "region_dim")))
