import datetime
from decimal import Decimal

from starloom.feeds import FRANCE, INDIA
from starloom.operators import curate, fx
from starloom.schemas import raw_sales_schema

D = datetime.date
T = datetime.datetime


def test_bounded_forward_fill(spark):
    df = spark.createDataFrame([(D(2024, 1, i), v) for i, v in enumerate([None, 5, None, None, None, 7], 1)],
                               "d date, v int")
    got = [r["v"] for r in fx.forward_fill(df, "d", ["v"], 2).orderBy("d").collect()]
    assert got == [None, 5, 5, 5, None, 7]
    unb = [r["v"] for r in fx.forward_fill(df, "d", ["v"], None).orderBy("d").collect()]
    assert unb == [None, 5, 5, 5, 5, 7]


def _quotes(spark, rows):
    return fx.parse_quotes(spark.createDataFrame(rows, "source_file string, quote_date string, rate string"))


def test_pairing_drops_one_sided_days_and_takes_larger(spark):
    q = _quotes(spark, [("eur_inr.csv", "2024-01-01", "90.0"), ("eur_usd.csv", "2024-01-01", "1.1"),
                        ("eur_inr.csv", "2024-01-02", "91.0"),
                        ("eur_inr.csv", "2024-01-03", "92.0"), ("eur_inr.csv", "2024-01-03", "92.5"),
                        ("eur_usd.csv", "2024-01-03", "1.2"), ("eur_usd.csv", "2024-01-03", "1.2")])
    paired = {str(r["exchange_rate_dt"]): (r["eu2inr"], r["eu2usd"], r["exg_key"]) for r in fx.pair_quotes(q).collect()}
    assert paired == {"2024-01-01": (Decimal("90.000"), Decimal("1.100"), 20240101),
                      "2024-01-03": (Decimal("92.500"), Decimal("1.200"), 20240103)}
    one = [(str(r[0]), r[1]) for r in fx.one_sided_days(q).collect()]
    assert one == [("2024-01-02", "INR")]


def _raw(spark, feed, rows):
    """Raw rows made up for the test: (order_id, order_dt, modified, pay, ship, amount)."""
    schema = raw_sales_schema(feed.contact_column)
    recs = []
    for i, (oid, d, mod, pay, ship, amt) in enumerate(rows, 1):
        recs.append((i, oid, "c", "b/m/c/8GB", 1, 10, 10, None, Decimal(amt), Decimal("1.00"), d, pay, ship,
                     "Card", "P", "555", "addr", f"file_{mod.day}", i, mod))
    return spark.createDataFrame(recs, schema)


def test_newest_file_per_day_keeps_ties_and_filters_first(spark):
    d = D(2024, 1, 1)
    old, new = T(2024, 1, 2), T(2024, 1, 3)
    raw = _raw(spark, INDIA, [("A", d, old, "Paid", "Delivered", "1.00"), ("B", d, old, "Paid", "Delivered", "1.00"),
                              ("B", d, new, "Paid", "Delivered", "1.00"), ("C", d, new, "Paid", "Delivered", "1.00"),
                              ("C", d, new, "Paid", "Delivered", "1.00"),
                              ("E", D(2024, 1, 2), old, "Paid", "Delivered", "1.00"),
                              ("E", D(2024, 1, 2), new, "Pending", "Delivered", "1.00"),
                              ("N", None, old, "Paid", "Delivered", "1.00"), ("N2", None, new, "Paid", "Delivered", "1.00")])
    kept = curate.latest_per_group(curate.paid_and_delivered(raw), ["order_dt"], "_metadata_last_modified")
    got = sorted(r["order_id"] for r in kept.collect())
    assert got == ["B", "C", "C", "E", "N2"]


def test_conversion_and_euro_feed_gap(spark):
    d1, d3 = D(2024, 1, 1), D(2024, 1, 3)
    daily = spark.createDataFrame([(d1, 20240101, 1, Decimal("1.100"), Decimal("90.125")),
                                   (d3, None, None, None, None)],
                                  "exg_dt date, exg_key long, eu int, eu2usd decimal(10,3), eu2inr decimal(10,3)")
    m = T(2024, 1, 5)
    raw_in = _raw(spark, INDIA, [("A", d1, m, "Paid", "Delivered", "100.00")])
    cur = curate.curate_feed(raw_in, daily, INDIA).collect()[0]
    assert cur["exchange_rate"] == Decimal("90.125")
    assert cur["eu_total_order_amt"] == Decimal("1.110")
    raw_fr = _raw(spark, FRANCE, [("F", d3, m, "Paid", "Delivered", "100.00"), ("G", d1, m, "Paid", "Delivered", "5.00")])
    fr = {r["order_id"]: r for r in curate.curate_feed(raw_fr, daily, FRANCE).collect()}
    assert fr["F"]["eu_total_order_amt"] is None and fr["F"]["exchange_rate"] is None
    assert fr["G"]["eu_total_order_amt"] == Decimal("5.000") and fr["G"]["country"] == "FR"
