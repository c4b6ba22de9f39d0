import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from conftest import rows
from starloom.feeds import INDIA
from starloom.schemas import LANDED_FIELDS, LANDED_TEXT
from starloom.session import checkpoint_root, new_scratch_dir
from starloom.streaming import feeds, quotes
from starloom.streaming.conversion import ConvertWhenQuoted
from starloom.streaming.silence import read_silences, silence_stream


def _lines(spark, recs):
    """Made-up India lines: (file, row, hour of delivery, order id, tax)."""
    df = spark.createDataFrame(recs, "file_name string, file_row long, hour int, order_id string, tax string")
    when = F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, hour)")
    other = [F.lit("x").alias(c) for c in LANDED_FIELDS if c not in ("order_id", "tax")]
    return df.select("file_name", "file_row", when.alias("file_modified"), "order_id", "tax", *other)


def test_keys_and_dates_come_from_earlier_batches_own_summaries(spark):
    """Made-up sales; the second batch is loaded twice, as after a lost commit."""
    def batch(*orders):
        return spark.createDataFrame([("f.csv", i + 1, datetime(2024, 2, 1), o, "Ann", "a/b/c/d", "1", "10", "10", None, "90", "1", d, "Paid", "Delivered", "UPI", "P", "5", "X")
                                      for i, (o, d) in enumerate(orders)], LANDED_TEXT)

    sink = f"{new_scratch_dir(spark, 'test-spans')}/IN"
    load, floor = feeds.raw_batch_writer(INDIA, sink), feeds.max_key_over(spark, {"IN": sink})
    assert floor() == 0
    load(batch(("A", "2024-01-05"), ("B", "2024-01-02")), 0)
    for _ in range(2):
        load(batch(("C", "2024-01-09")), 1)
    load(batch(("bad", "x")).limit(0), 2)
    load(batch(("D", "2023-12-31")), 3)
    keys = {r.order_id: r.sales_order_key for r in feeds.read_raw(spark, sink, INDIA).collect()}
    assert sorted(keys) == ["A", "B", "C", "D"] and len(set(keys.values())) == 4
    assert max(keys["A"], keys["B"]) < keys["C"] < keys["D"] == floor()
    spans = {(str(r.lo), str(r.hi)) for r in feeds.read_spans(spark, sink).collect()}
    assert spans == {("2024-01-02", "2024-01-05"), ("2024-01-09", "2024-01-09"), ("None", "None"), ("2023-12-31", "2023-12-31")}


def test_repeated_lines_merge_across_batches(spark):
    root = f"{checkpoint_root(spark)}/test-lines-{uuid.uuid4().hex[:8]}"
    waves = [[("b", 1, 5, "1", None), ("b", 2, 5, "1", ""), ("b", 3, 5, "1", None)],
             [("a", 7, 2, "1", None), ("c", 1, 9, None, None)]]
    for wave in waves:
        df = _lines(spark, wave)
        df.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(df.schema).parquet(f"{root}/landing")
        quotes.distinct_lines_stream(stream, f"{root}/log", f"{root}/checkpoint").awaitTermination()
    got = rows(quotes.read_distinct_lines(spark, f"{root}/log"), "order_id", "tax", "first_file_name",
               "first_file_row", "occurrences")
    assert got == [(None, None, "c", 1, 1), ("1", None, "a", 7, 3), ("1", "", "b", 2, 1)]


def test_an_alert_comes_before_the_feed_resumes(spark):
    root = new_scratch_dir(spark, "test-silence")
    start, schema = datetime(2024, 3, 1, 6), "path string, feed string, modified timestamp_ntz"

    def arrive(*files):  # made-up deliveries
        spark.createDataFrame([(f"source={f}/{h}.csv", f, start + timedelta(hours=h)) for f, h in files], schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(schema).parquet(f"{root}/landing")
        silence_stream(stream, f"{root}/log", f"{root}/ckpt").awaitTermination()
        return [(r.feed, r.alert_at, r.resumed_at) for r in read_silences(spark, f"{root}/log").collect()]

    due = start + timedelta(hours=36)
    assert arrive(("IN", 0), ("US", 36)) == []
    assert arrive(("US", 37)) == [("IN", due, None)]
    assert arrive(("US", 50)) == [("IN", due, None)]
    assert arrive(("IN", 60)) == [("IN", due, start + timedelta(hours=60))]


def test_a_sale_waits_for_the_quotes_of_its_day(spark):
    root = new_scratch_dir(spark, "test-conversion")
    conversion, lines = ConvertWhenQuoted(spark, root, INDIA), "source_file string, quote_date string, rate string"

    def arrive(orders, quoted):  # made-up sales and quotes
        sales = [(f"{o}.csv", 1, datetime(2024, 2, 1), o, "Ann", "a/b/c/d", "1", "10", "10", None, "90", "1", d, "Paid", "Delivered", "UPI", "P", "5", "X") for o, d in orders]
        quotes = [(f, d, r) for d in quoted for f, r in (("eur_inr.csv", "90"), ("eur_usd.csv", "1.1"))]
        for name, rows_, schema in (("sales", sales, LANDED_TEXT), ("quotes", quotes, lines)):
            spark.createDataFrame(rows_, schema).coalesce(1).write.mode("append").parquet(f"{root}/in/{name}")
        read = lambda name, schema: spark.readStream.schema(schema).parquet(f"{root}/in/{name}")
        query = conversion.start(read("sales", LANDED_TEXT), read("quotes", lines), f"{root}/ckpt")
        query.awaitTermination()
        return query, sorted((r.order_id, str(r.quote_dt), r.eur_amount) for r in conversion.converted().collect())

    assert arrive([("A", "2024-01-05"), ("B", "2024-01-09")], ["2024-01-04", "2024-01-05"])[1] == []
    assert arrive([], ["2024-01-06"])[1] == [("A", "2024-01-05", 1)]
    query, found = arrive([("late", "2024-01-03"), ("C", "2024-01-06")], [])
    assert found == [("A", "2024-01-05", 1), ("late", "None", None)]
    conversion.finish(query)
    assert [(r.order_id, r.eur_amount) for r in conversion.converted().orderBy("order_id").collect()] == [("A", 1), ("B", None), ("C", 1), ("late", None)]
