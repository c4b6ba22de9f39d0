"""Landed rows from the raw bytes of files kept in a table.

A task parses whole files, one at a time; landing files hold the orders of
one delivery, so they stay small however many there are.
"""

from __future__ import annotations

import gzip
import json
from collections.abc import Callable, Iterator
from io import BytesIO

import pyarrow as pa
import pyarrow.csv as pacsv
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import JSON_KEYS, LANDED_FIELDS
from .files import NAMED_TYPES

LINEAGE = "file_name string, file_row long, file_modified timestamp_ntz, "
CSV_ROWS = LINEAGE + ", ".join(f"{f} string" for f in LANDED_FIELDS)
PARQUET_ROWS = LINEAGE + ", ".join(f"{f} {NAMED_TYPES.get(k, 'string')}" for k, f in zip(JSON_KEYS, LANDED_FIELDS))
JSON_ROWS = LINEAGE + "record string"
ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "date": pa.date32()}


def csv_rows(content: bytes) -> pa.Table:
    """Fields by position below one header line; empty unquoted ones are NULL."""
    empty = pa.table({f: pa.array([], pa.string()) for f in LANDED_FIELDS})
    if not content.partition(b"\n")[2].strip():
        return empty
    return pacsv.read_csv(
        BytesIO(content), pacsv.ReadOptions(column_names=LANDED_FIELDS, skip_rows=1, use_threads=False, block_size=len(content) + 1),
        pacsv.ParseOptions(newlines_in_values=True),
        pacsv.ConvertOptions(column_types={f: pa.string() for f in LANDED_FIELDS}, null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False))


def parquet_rows(content: bytes) -> pa.Table:
    """Fields by name, in any order."""
    found = pq.read_table(BytesIO(content), use_threads=False)
    return pa.table({f: found[k].cast(ARROW_TYPES.get(NAMED_TYPES.get(k), pa.string())) for k, f in zip(JSON_KEYS, LANDED_FIELDS)})


def json_rows(content: bytes) -> pa.Table:
    """The objects of an array as texts; numbers keep their digits as texts."""
    records = json.loads(content, parse_float=str, parse_int=str)
    return pa.table({"record": pa.array([json.dumps(r, ensure_ascii=False) for r in records], pa.string())})


FORMATS = {"csv": (csv_rows, CSV_ROWS), "parquet": (parquet_rows, PARQUET_ROWS), "json": (json_rows, JSON_ROWS)}


def rows_of(parse: Callable[[bytes], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that turns rows of path, time and bytes into landed rows."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, modified, content in zip(*batch.columns):
                data = content.as_py()
                found = parse(gzip.decompress(data) if path.as_py().endswith(".gz") else data)
                n = len(found)
                lineage = {"file_name": pa.array([path.as_py()] * n, pa.string()), "file_row": pa.array(range(1, n + 1), pa.int64()),
                           "file_modified": pa.array([modified.as_py()] * n, pa.timestamp("us"))}
                yield from pa.table(lineage | dict(zip(found.column_names, found.columns))).to_batches()

    return read


def scan_contents(files: DataFrame, kind: str, prefix: str = "") -> DataFrame:
    """Landed rows of all files of a format whose path starts with ``prefix``.

    ``files`` has the columns ``path``, ``modified`` and ``content``. The
    path's ending names the format; a further ``.gz`` means gzip. Bytes of
    other files are never read by Python, and an unreadable file fails the job.
    """
    parse, schema = FORMATS[kind]
    chosen = files.where(F.col("path").startswith(prefix) & F.col("path").rlike(rf"\.{kind}(\.gz)?\z"))
    return chosen.select("path", F.col("modified").cast("timestamp_ntz"), "content").mapInArrow(rows_of(parse), schema)
