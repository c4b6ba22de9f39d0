"""Query entry points for loads, rates and curation.

Every function takes a session and the folder holding the landed tables
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..feeds import FRANCE, INDIA, USA
from ..operators import curate, fx, ingest
from .pipeline import pipeline_for


def ingest_india_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw India rows of a first load; lines that fail to cast are skipped."""
    return pipeline_for(spark, folder).raw[INDIA.code]


def ingest_usa_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw USA rows of a first load; a bad value fails the job."""
    return pipeline_for(spark, folder).raw[USA.code]


def ingest_france_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw France rows of a first load; a bad record fails the job."""
    return pipeline_for(spark, folder).raw[FRANCE.code]


def india_reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """India lines the load skips, with the first failing column and text."""
    return ingest.india_rejects(pipeline_for(spark, folder).landed(INDIA))


def ingest_fx_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Paired euro-rupee and euro-dollar quotes, one row per date."""
    return pipeline_for(spark, folder).exg_rate


def build_daily_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """One rate row per day of the sales range, carried at most two days."""
    return pipeline_for(spark, folder).daily_rates


def daily_fx_rates_unbounded_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rates carried forward without a day limit."""
    return pipeline_for(spark, folder, fill_limit=None).daily_rates


def fx_one_sided_days(spark: SparkSession, folder: str) -> DataFrame:
    """Dates quoted in only one series, which pairing drops."""
    return fx.one_sided_days(pipeline_for(spark, folder).quotes)


def curate_india_sales(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline_for(spark, folder).curated[INDIA.code]


def curate_usa_sales(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline_for(spark, folder).curated[USA.code]


def curate_france_sales(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline_for(spark, folder).curated[FRANCE.code]


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Paid and delivered euro revenue and sales count per country."""
    return curate.revenue_by_country(pipeline_for(spark, folder).curated_all)
