"""Landing files read from their bytes."""

import csv
import gzip
import io
import json
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.plans import change_queries
from starloom.schemas import JSON_KEYS, LANDED_FIELDS
from starloom.sources.contents import csv_rows, parquet_rows, scan_contents

# Made-up order with a line break, quotes, an empty text and a missing value.
ORDER = ["X-1", "Ana", "a/b/c/d", "1", "10", "10", None, "11.80", "1.80", "2024-01-05", "Paid", "Delivered", "", "P", "555", 'Flat 1,\n"North"']


def as_csv(*orders, end="\r\n"):
    field = lambda v: "" if v is None else f'"{v.replace(chr(34), chr(34) * 2)}"'
    return end.join([",".join(LANDED_FIELDS), *[",".join(map(field, o)) for o in orders]]).encode()


def test_csv_fields_keep_nulls_empty_texts_and_line_breaks():
    for end in ("\n", "\r\n"):
        assert [list(r.values()) for r in csv_rows(as_csv(ORDER, ORDER, end=end)).to_pylist()] == [ORDER, ORDER]
    assert len(csv_rows(as_csv())) == len(csv_rows(as_csv() + b"\r\n")) == len(csv_rows(b"")) == 0


def test_only_files_under_the_prefix_are_read(spark):
    when = datetime(2024, 1, 6)
    objects = json.dumps([dict(zip(JSON_KEYS, ORDER)) | {"Tax": 1.5}] * 2)
    files = spark.createDataFrame([
        ("source=IN/a.csv", when, as_csv(ORDER)), ("source=IN/b.csv.gz", when, gzip.compress(as_csv(ORDER, ORDER))), ("source=IN/c.csv.bak", when, b"x"),
        ("other/a.csv", when, b"\xff"), ("source=FR/a.json.gz", when, gzip.compress(objects.encode())), ("other/b.json", when, b"{broken")],
        "path string, modified timestamp_ntz, content binary")
    found = [(r.file_name, r.file_row, r.delivery_address) for r in scan_contents(files, "csv", "source=").collect()]
    assert sorted(found) == [("source=IN/a.csv", 1, ORDER[-1]), ("source=IN/b.csv.gz", 1, ORDER[-1]), ("source=IN/b.csv.gz", 2, ORDER[-1])]
    records = [json.loads(r.record) for r in scan_contents(files, "json", "source=").collect()]
    assert len(records) == 2 and records[0]["Tax"] == "1.5" and records[0]["Promotion Code"] is None
    with pytest.raises(Exception, match="JSON"):
        scan_contents(files, "json").collect()


def test_parquet_fields_are_found_by_name():
    columns = {k: pa.array([7.5 if k in ("Tax", "Order Amount") else None]) for k in reversed(JSON_KEYS)}
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    row = parquet_rows(buffer.getvalue()).to_pylist()[0]
    assert list(row) == LANDED_FIELDS and row["tax"] == 7.5 and row["quantity"] is None


def test_all_files_load(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = change_queries.load_raw_landing_files(spark, folder).toPandas()
    assert got.sales_order_key.is_unique and set(got.feed) == {"IN", "US", "FR"}
    lines = 0
    for r in pq.read_table(f"{folder}/landing_contents.parquet").to_pylist():
        data = gzip.decompress(r["content"]) if r["path"].endswith(".gz") else r["content"]
        own = got[got._metadata_file_name == r["path"]]
        if ".csv" in r["path"]:
            ids = [line[0] for line in csv.reader(io.StringIO(data.decode(), newline=""))][1:]
            assert set(own.order_id) <= set(ids) and own._metadata_row_number.max() <= len(ids)
            lines += len(ids) - len(own)
        elif ".json" in r["path"]:
            assert own.sort_values("_metadata_row_number").order_id.tolist() == [o["Order ID"] for o in json.loads(data)]
        else:
            assert own.sort_values("_metadata_row_number").order_id.tolist() == pq.read_table(io.BytesIO(data))["Order ID"].to_pylist()
    assert lines < len(got) / 10
    assert set(change_queries.load_raw_landing_files(spark, folder, "source=FR/").toPandas().feed) == {"FR"}
