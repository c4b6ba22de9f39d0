import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.operators import checks, dimensions, fact, keys
from starloom.operators.broadcasting import written_side
from starloom.schemas import CURATED
from conftest import rows

D = datetime.date


def _curated(spark, recs):
    """Curated rows made up for the test: dicts overriding a default sale."""
    base = dict(sales_order_key=1, order_id="O", order_dt=D(2020, 1, 6), customer_name="Ann", mobile_key="a/b/c/8GB",
                country="IN", region="APAC", order_quantity=1, local_currency="INR", local_unit_price=10,
                promotion_code=None, local_total_order_amt=Decimal("10.00"), local_tax_amt=Decimal("1.00"),
                exchange_rate=Decimal("90.000"), eu_total_order_amt=Decimal("0.111"), eu_tax_amt=Decimal("0.011"),
                payment_status="Paid", shipping_status="Delivered", payment_method="UPI", payment_provider="P",
                contact_no="555-1", shipping_address="X")
    out = []
    for i, r in enumerate(recs, 1):
        rec = dict(base, sales_order_key=i, **r)
        out.append(tuple(rec[f.name] for f in CURATED.fields))
    return spark.createDataFrame(out, CURATED)


def _dims(cur):
    return {d.table: dimensions.build_dimension(cur, d) for d in dimensions.ALL_DIMENSIONS}


def test_product_split_and_promo_default(spark):
    cur = _curated(spark, [{"mobile_key": "a/b"}, {"mobile_key": "a/b/c/d/e"}, {"mobile_key": "a//c/ d"},
                           {"promotion_code": "NA"}, {"promotion_code": None}, {"promotion_code": " fest"}])
    p = {r["mobile_key"]: (r["brand"], r["model"], r["color"], r["memory"])
         for r in dimensions.build_dimension(cur, dimensions.PRODUCT).collect()}
    assert p["a/b"] == ("a", "b", None, None)
    assert p["a/b/c/d/e"] == ("a", "b", "c", "d")
    assert p["a//c/ d"] == ("a", "", "c", " d")
    promos = rows(dimensions.build_dimension(cur, dimensions.PROMO), "promotion_code")
    assert promos == [(" fest",), ("NA",)]


def test_calendar(spark):
    cur = _curated(spark, [{"order_dt": D(2020, 1, 6)}, {"order_dt": D(2020, 1, 8)}])
    dd = dimensions.build_dimension(cur, dimensions.DATE).orderBy("order_dt").collect()
    assert [r["order_dt"] for r in dd] == [D(2020, 1, 6), D(2020, 1, 7), D(2020, 1, 8)]
    first = dd[0]
    assert (first["date_id_pk"], first["order_dayofweek"], first["order_dayname"], first["order_quarter"]) == (
        20200106, 0, "Monday", 1)


def test_rerun_adds_only_new_members_and_keeps_keys(spark):
    cur1 = _curated(spark, [{"customer_name": "Ann", "payment_provider": None}, {"customer_name": "Bob"}])
    cust1 = dimensions.build_dimension(cur1, dimensions.CUSTOMER)
    pay1 = dimensions.build_dimension(cur1, dimensions.PAYMENT)
    cur2 = _curated(spark, [{"customer_name": "Ann", "payment_provider": None}, {"customer_name": "Cy"}])
    new_c = dimensions.build_dimension(cur2, dimensions.CUSTOMER, cust1)
    assert rows(new_c, "customer_name") == [("Cy",)]
    assert new_c.collect()[0]["customer_id_pk"] > max(r[0] for r in cust1.select("customer_id_pk").collect())
    assert dimensions.build_dimension(cur2, dimensions.PAYMENT, pay1).count() == 0
    assert dimensions.build_dimension(cur1, dimensions.DATE, dimensions.build_dimension(cur1, dimensions.DATE)).count() == 0


def test_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).cast("string").alias("k"))
    a = keys.bucketed_keys(df.repartition(3), "pk", ["k"], 10)
    b = keys.bucketed_keys(df.repartition(17), "pk", ["k"], 10)
    assert rows(a, "k", "pk") == rows(b, "k", "pk")
    pks = [r[0] for r in a.select("pk").collect()]
    assert sorted(pks) == list(range(11, 5011))


def test_namesakes_multiply_and_null_lookup_drops(spark):
    cur = _curated(spark, [{"customer_name": "Ann", "contact_no": "1"}, {"customer_name": "Ann", "contact_no": "2"},
                           {"customer_name": "Bob", "payment_provider": None}])
    dims = _dims(cur)
    assert dims["customer_dim"].count() == 3
    f = fact.build_fact(cur, dims)
    assert f.count() == 4
    dropped = fact.dropped_sales(cur, dims).collect()
    assert [(r["missing_lookup"]) for r in dropped] == ["payment"]
    chk = {r["check_name"]: r["violations"] for r in checks.star_key_checks(cur, dims, f).collect()}
    assert all(v == 0 for k, v in chk.items() if k.startswith(("pk_dup", "fk_orphan")))
    assert chk["lookup_fanout:customer"] == 2 and chk["lookup_dropped"] == 1
    assert len(chk) == 15
    fan = checks.customer_fanout(cur, dims["customer_dim"]).collect()
    assert [(r["customer_name"], r["members"], r["sales"], r["extra_fact_rows"]) for r in fan] == [("Ann", 2, 2, 2)]


def test_fact_keys_are_unique_repeatable_and_need_no_shuffle(spark):
    cur = _curated(spark, [{"customer_name": "Ann", "contact_no": str(i % 3)} for i in range(9)])
    other = cur.withColumns({"country": F.lit("FR"), "region": F.lit("EU")})
    both = cur.unionByName(other)
    dims = {name: written_side(d) for name, d in _dims(both).items()}
    f = fact.build_fact(both, dims)
    assert f.count() == f.select("order_id_pk").distinct().count() == 2 * 9 * 3
    again = fact.build_fact(both.repartition(5), dims)
    assert rows(again, "order_id_pk", "order_code", "customer_id_fk") == rows(
        f, "order_id_pk", "order_code", "customer_id_fk")
    moved = [e for e in f._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in e]
    assert not any("sales_order_key" in e for e in moved)


def test_checks_count_orphans_per_key(spark):
    cur = _curated(spark, [{}, {"customer_name": "Bob"}, {"customer_name": None}])
    dims = _dims(cur)
    f = fact.build_fact(cur, dims).withColumn("product_id_fk", F.lit(99).cast("long"))
    f = f.withColumn("date_id_fk", F.lit(None).cast("long"))
    found = {r["check_name"]: r["violations"] for r in checks.star_key_checks(cur, dims, f).collect()}
    assert {k for k, v in found.items() if v} == {"fk_orphan:product_id_fk", "fk_orphan:date_id_fk", "lookup_dropped"}
    assert found["fk_orphan:product_id_fk"] == found["fk_orphan:date_id_fk"] == 2


def test_a_sale_stays_one_row_until_its_namesakes_are_asked_for(spark):
    cur = _curated(spark, [{"contact_no": str(i)} for i in range(30)] + [{"customer_name": "Bob"}])
    dims = {name: written_side(d) for name, d in _dims(cur).items()}
    sales = written_side(fact.keyed_sales(cur, dims))
    assert sales.count() == 31
    assert sales.agg(F.sum("fact_rows")).first()[0] == 30 * 30 + 1
    assert fact.with_customers(sales, fact.namesakes(dims["customer_dim"])).count() == 30 * 30 + 1


def test_many_fact_rows_of_few_sales_are_made_by_several_tasks(spark, monkeypatch):
    cur = _curated(spark, [{"contact_no": str(i)} for i in range(30)])
    dims = {name: written_side(d) for name, d in _dims(cur).items()}
    sales = written_side(fact.keyed_sales(cur, dims).coalesce(1))
    customers = written_side(fact.namesakes(dims["customer_dim"]))
    whole = rows(fact.with_customers(sales, customers))
    monkeypatch.setattr(fact, "ROWS_PER_TASK", 100)
    spread = fact.with_customers(sales, customers)
    assert rows(spread) == whole and len(whole) == 30 * 30
    assert len({r["task"] for r in spread.withColumn("task", F.spark_partition_id()).collect()}) > 3


def test_shared_keys_are_counted_as_over_all_fact_rows(spark):
    # First keys made equal for the test, also between sales with unequal numbers of fact rows.
    sales = spark.createDataFrame([(10, 3), (20, 3), (20, 1), (20, 2), (30, 2), (30, 2), (None, 4)], "k long, fact_rows long")
    keys_of_rows = sales.select(F.explode(F.expr("transform(sequence(1, fact_rows), i -> k + i - 1)")).alias("k"))
    assert checks.duplicate_first_keys(sales, "k").first() == checks.duplicate_keys(keys_of_rows, "k").first()
