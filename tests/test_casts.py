from decimal import Decimal

from starloom.functions import casts
from starloom.operators import ingest
from starloom.schemas import LANDED_TEXT


def _landed(spark, values):
    """Landed India lines made up for the test: each dict overrides fields
    of a clean line."""
    base = {"order_id": "IN-1", "customer_name": "A", "mobile_model": "b/m/c/8GB",
            "quantity": "1", "price_per_unit": "100", "total_price": "100",
            "promotion_code": None, "order_amount": "118.00", "tax": "18.00",
            "order_date": "2024-01-05", "payment_status": "Paid", "shipping_status": "Delivered",
            "payment_method": "UPI", "payment_provider": "P", "phone": "+91-1", "delivery_address": "X"}
    import datetime
    recs = []
    for i, v in enumerate(values, start=1):
        r = dict(base, **v)
        recs.append(("f.csv", i, datetime.datetime(2024, 1, 6)) + tuple(r[f.name] for f in LANDED_TEXT.fields[3:]))
    return spark.createDataFrame(recs, LANDED_TEXT)


def test_india_lenient_casts(spark):
    landed = _landed(spark, [
        {"quantity": "2.0"}, {"quantity": "x"}, {"price_per_unit": "12,499"}, {"tax": ""},
        {"tax": "null"}, {"order_date": "01/02/2020"}, {"order_date": "05.01.2024"},
        {"order_amount": "2.675"}, {"quantity": "2.5"}, {"quantity": "-2.5"},
        {"customer_name": "null"}, {"customer_name": " A "}, {"order_date": "2024-02-30"},
    ])
    raw = ingest.load_india(landed).orderBy("_metadata_row_number").collect()
    by_row = {r["_metadata_row_number"]: r for r in raw}
    assert sorted(by_row) == [1, 5, 6, 8, 9, 10, 11, 12]
    assert by_row[1]["order_quantity"] == 2
    assert by_row[5]["tax_amount"] is None
    assert str(by_row[6]["order_dt"]) == "2020-01-02"
    assert by_row[8]["final_order_amount"] == Decimal("2.68")
    assert by_row[9]["order_quantity"] == 3 and by_row[10]["order_quantity"] == -3
    assert by_row[11]["customer_name"] is None
    assert by_row[12]["customer_name"] == " A "
    rejects = {r["file_row"]: (r["bad_column"], r["bad_value"]) for r in ingest.india_rejects(landed).collect()}
    assert rejects == {2: ("quantity", "x"), 3: ("price_per_unit", "12,499"), 4: ("tax", ""),
                       7: ("order_date", "05.01.2024"), 13: ("order_date", "2024-02-30")}


def test_keys_continue_from_start_and_skip_rejects(spark):
    landed = _landed(spark, [{}, {"quantity": "x"}, {}])
    keys = [r[0] for r in ingest.load_india(landed, start=100).orderBy("sales_order_key").select("sales_order_key").collect()]
    assert keys == [101, 103]


def test_usa_rounding(spark):
    import datetime
    cols = ("file_name string, file_row long, file_modified timestamp_ntz, order_id string, customer_name string, "
            "mobile_model string, quantity long, price_per_unit double, total_price double, promotion_code string, "
            "order_amount double, tax double, order_date date, payment_status string, shipping_status string, "
            "payment_method string, payment_provider string, phone string, delivery_address string")
    t = datetime.datetime(2024, 1, 2)
    d = datetime.date(2024, 1, 1)
    df = spark.createDataFrame([
        ("u.parquet", 1, t, "US-1", "A", "m", None, 174.5, 174.5, None, 557.440000001, 10.50, d, "Paid", "Delivered", "Card", "P", "1", "X"),
        ("u.parquet", 2, t, "US-2", "A", "m", 1, 99.4, 99.4, None, 1.005, 21.44, d, "Paid", "Delivered", "Card", "P", "1", "X"),
    ], cols)
    out = {r["order_id"]: r for r in ingest.load_usa(df).collect()}
    assert out["US-1"]["order_quantity"] is None
    assert out["US-1"]["unit_price"] == 175 and out["US-2"]["unit_price"] == 99
    assert out["US-1"]["final_order_amount"] == Decimal("557.44")
    assert out["US-1"]["tax_amount"] == Decimal("11.00") and out["US-2"]["tax_amount"] == Decimal("21.00")


def test_usa_bad_value_fails_the_load(spark):
    import datetime

    import pytest
    cols = "file_name string, file_row long, file_modified timestamp_ntz, order_id string, customer_name string, mobile_model string, quantity long, price_per_unit double, total_price double, promotion_code string, order_amount double, tax double, order_date date, payment_status string, shipping_status string, payment_method string, payment_provider string, phone string, delivery_address string"
    df = spark.createDataFrame([("u", 1, datetime.datetime(2024, 1, 1), "US-1", "A", "m", 1, float("nan"), 1.0, None,
                                 1.0, 1.0, datetime.date(2024, 1, 1), "Paid", "Delivered", "c", "p", "1", "x")], cols)
    with pytest.raises(Exception):
        ingest.load_usa(df).collect()


def test_france_json_records(spark):
    import datetime

    import pytest
    t = datetime.datetime(2024, 1, 2)
    good = ('{"Order ID": "FR-1", "Customer Name": "Zoé", "Mobile Model": "a/b", "Quantity": "2", '
            '"Price per Unit": 10, "Total Price": 20.0, "Order Amount": 24.005, "Tax": 4.5, '
            '"Order Date": "03/04/2024", "Payment Status": "Paid", "Shipping Status": "Delivered", '
            '"Payment Method": "Virement", "Payment Provider": null, "Phone": "+33", '
            '"Delivery Address": "1 \\"rue\\"", "Gift Wrap": true}')
    df = spark.createDataFrame([("f.json", 1, t, good)], "file_name string, file_row long, file_modified timestamp_ntz, record string")
    r = ingest.load_france(df).collect()[0]
    assert (r["order_quantity"], r["unit_price"], r["order_value"]) == (2, 10, 20)
    assert r["final_order_amount"] == Decimal("24.01") and r["tax_amount"] == Decimal("5.00")
    assert str(r["order_dt"]) == "2024-03-04" and r["promotion_code"] is None
    assert r["payment_provider"] is None and r["shipping_address"] == '1 "rue"'
    bad = spark.createDataFrame([("f.json", 1, t, '{"Order ID": "FR-2", "Quantity": "two"}')],
                                "file_name string, file_row long, file_modified timestamp_ntz, record string")
    with pytest.raises(Exception):
        ingest.load_france(bad).collect()


def test_quote_rounding_twice(spark):
    from starloom.operators import fx
    lines = spark.createDataFrame([("eur_usd.csv", "2024-01-01", "1.12345"), ("eur_usd.csv", "01/02/2024", "1.1"),
                                   ("eur_usd.csv", "2024-01-03", None)],
                                  "source_file string, quote_date string, rate string")
    got = {str(r["quote_dt"]): r["rate"] for r in fx.parse_quotes(lines).collect()}
    assert got == {"2024-01-01": Decimal("1.124"), "2024-01-02": Decimal("1.100")}


def test_a_newline_after_a_value_is_no_number_or_date(spark):
    df = spark.createDataFrame([("12\n", "2024-01-05\n")], "n string, d string")
    assert df.select(casts.whole_from_text(df.n), casts.amount_from_text(df.n), casts.date_from_text(df.d)).first() == (None, None, None)
