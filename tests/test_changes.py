"""Histories, corrections, summaries and discovery against SQL or plain Python."""

import os
import random
import unicodedata
from datetime import date, datetime, timedelta

import duckdb
import numpy as np
import pytest
from conftest import rows
from pyspark.sql import functions as F

from starloom.operators import history, references, spelling, summaries
from starloom.operators.asof import DAY, as_of_join
from starloom.plans import change_queries
from starloom.plans.pipeline import pipeline_for


@pytest.mark.parametrize("within, strictly", [(None, False), (6 * 3600, False), (2 * DAY, True)])
def test_as_of_join_of_timestamps(spark, within, strictly):
    rng = random.Random(7)
    start = datetime(2024, 1, 1)
    time = lambda: start + timedelta(minutes=rng.randrange(0, 60 * 24 * 30, 60))
    key = lambda: rng.choice(["busy"] * 8 + ["rare", None])  # most rows share one key
    left = [(i, key(), None if i % 50 == 0 else time()) for i in range(600)]
    right = [(key(), time(), rng.randrange(1000)) for _ in range(150)] + [("busy", None, 1)]
    found = as_of_join(spark.createDataFrame(left, "id int, k string, t timestamp_ntz"), spark.createDataFrame(right, "k string, at timestamp_ntz, v int"),
                       ["k"], "t", "at", ["v"], within, strictly, span=DAY)

    def expected(k, t):
        fits = [(at, v) for key, at, v in right if key == k is not None and at and t and (at < t or at == t and not strictly)
                and (within is None or t - at <= timedelta(seconds=within))]
        return max(fits)[1] if fits else None

    assert sorted((r.id, r.v) for r in found.collect()) == [(i, expected(k, t)) for i, k, t in left]


def test_sales_find_the_address_of_their_day(spark, data_dir):
    sales = pipeline_for(spark, os.path.join(data_dir, "sf0.001")).curated_all.dropna(subset=["contact_no", "order_dt", "shipping_address"])
    ranges = history.address_history(sales)
    found = history.with_valid_member(sales.select("country", "contact_no", "order_dt"), ranges, ["country", "contact_no"], "order_dt", ["valid_from", "shipping_address"])
    counts = found.groupBy("country", "contact_no", "valid_from", "shipping_address").agg(F.count("*").alias("sales"))
    assert rows(counts) == rows(ranges, "country", "contact_no", "valid_from", "shipping_address", "sales")


def test_rolling_summaries_stay_within_their_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    sales = pipeline_for(spark, folder).curated_all.where("order_dt IS NOT NULL").selectExpr(
        "country", "order_dt", "struct(customer_name, contact_no, shipping_address) AS c", "CAST(eu_total_order_amt AS double) AS eur").toPandas()
    sales["c"] = sales.c.map(tuple)
    got = change_queries.rolling_active_customers(spark, folder).toPandas()
    assert len(got) == sum((g.order_dt.max() - g.order_dt.min()).days + 1 for _, g in sales.groupby("country"))
    for r in got.iloc[::37].itertuples():
        own = sales[(sales.country == r.country) & (sales.order_dt <= r.order_dt) & (sales.order_dt > r.order_dt - timedelta(days=28))]
        exact, values = own.c.nunique(), own.eur.dropna()
        assert abs(r.active_customers - exact) <= max(1, 0.05 * exact)
        if len(values):
            assert (values < r.median_eur).mean() <= 0.51 and (values > r.median_eur).mean() <= 0.51
        else:
            assert np.isnan(r.median_eur)
    stored = summaries.daily_summaries(pipeline_for(spark, folder).curated_all)
    year = {r.country: r.active_customers for r in summaries.between(stored, "2022-01-01", "2022-12-31").collect()}
    for country, own in sales[(sales.order_dt >= date(2022, 1, 1)) & (sales.order_dt <= date(2022, 12, 31))].groupby("country"):
        assert abs(year[country] - own.c.nunique()) <= 0.05 * own.c.nunique()


def edits(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        line, old = [i], line
        for j, y in enumerate(b, 1):
            line.append(min(old[j] + 1, line[-1] + 1, old[j - 1] + (x != y)))
    return line[-1]


def test_similar_names_match_plain_comparison(spark):
    rng = random.Random(2)
    names = ["".join(rng.choice("abé") for _ in range(rng.randint(0, 6))) for _ in range(150)]  # made up, many alike
    members = [("X", n) for n in names] + [("X", " Ana Roy "), ("X", "ana roy"), ("X", "anna ro"), ("Y", "ana ro"), ("X", None), ("X", "rémi"), ("X", "remy")]
    clean = [(c, unicodedata.normalize("NFC", n).strip(" ").lower()) for c, n in members if n is not None]
    distinct = sorted(set(clean))
    expected = [(c, a, b, edits(a, b), clean.count((c, a)), clean.count((c, b))) for c, a in distinct for d, b in distinct
                if c == d and a < b and edits(a, b) <= 2]
    got = spelling.similar_names(spark.createDataFrame(members, "country string, customer_name string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_references_match_plain_comparison(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in change_queries.UNDOCUMENTED}
    columns = {}
    for name, table in tables.items():
        data = table.toPandas()
        for f in table.schema.fields:
            kind = "number" if f.dataType.typeName() in ("long", "integer", "short", "byte") else f.dataType.typeName()
            if kind in ("number", "string"):
                columns[name, f.name] = kind, data[f.name].dropna().tolist()
    expected = []
    for a, (kind, values) in columns.items():
        own, found = set(values), []
        for b, (other, keys) in columns.items():
            if b[0] != a[0] and kind == other and own and keys and len(set(keys)) == len(keys) and 100 * len(own & set(keys)) >= 95 * len(own):
                found.append((len(own & set(keys)) / len(keys), (*a, *b, len(own), len(own - set(keys)), len(keys))))
        expected += [row for share, row in found if share == max(found)[0]]
    got = rows(references.find_references(tables))
    assert got == sorted(expected) and ("orders", "o_custkey", "customer", "c_custkey") in [r[:4] for r in got]
