"""Plan-shape checks: built-in operators only on the core path, and sales
rows are not shuffled by curation."""
import glob
import os

import pytest

from starloom.plans import analytics_queries, change_queries
from starloom.plans.pipeline import clear_pipelines, pipeline_for


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_does_not_shuffle_sales(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    from starloom.feeds import INDIA
    from starloom.operators import curate
    from starloom.plans.pipeline import pipeline_for
    p = pipeline_for(spark, folder)
    plan = _plan(curate.curate_feed(p.raw[INDIA.code], p.daily_rates, INDIA))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_ingest_prunes_and_pushes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    from pyspark.sql import functions as F
    from starloom.feeds import USA
    from starloom.operators import ingest
    from starloom.sources.landed import read_table
    raw = ingest.load_usa(read_table(spark, folder, USA.landed_table))
    plan = _plan(raw.filter(F.col("payment_status") == "Paid").select("order_id"))
    assert "PushedFilters: [IsNotNull(payment_status), EqualTo(payment_status,Paid)]" in plan


def test_reports_join_only_the_dimensions_they_need(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = analytics_queries.monthly_revenue_by_country(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 2


@pytest.mark.parametrize("name", [
    "repeat_customer_rate",
    "approx_order_value_percentiles",
    "customer_address_history",
    "promo_discount_vs_last_price",
    "rolling_active_customers",
])
def test_one_pass_reports_write_no_curated_copy(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    clear_pipelines()
    query = getattr(analytics_queries, name, None) or getattr(change_queries, name)
    assert query(spark, folder).count() > 0
    stages = pipeline_for(spark, folder).scratch
    assert glob.glob(f"{stages}/raw_*") and not glob.glob(f"{stages}/curated_*")
