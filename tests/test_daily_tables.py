import os
from datetime import date

from conftest import rows
from starloom.plans.daily_tables import DailyTable
from starloom.session import new_scratch_dir
from starloom.sources.landed import read_table


def stored_files(spark, table):
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(f"{table.root}/version=1")
    return rows(files, "path", "modificationTime", "length")


def test_only_changed_days_are_replaced(spark):
    table = DailyTable(spark, new_scratch_dir(spark, "test-days"), "d", ["k"])
    frame = lambda *r: spark.createDataFrame(r, "d date, v string, k int").selectExpr("d", "v", "k")
    day = lambda n: date(2024, 1, n)
    first = table.replace(frame((day(1), "a", 1), (day(1), "a", 2), (day(2), "b", 3), (day(3), "c", 4), (None, None, 5)))
    assert rows(first) == rows(spark.createDataFrame([(None, 0, 1), (day(1), 0, 2), (day(2), 0, 1), (day(3), 0, 1)], "d date, a long, b long"))
    files = stored_files(spark, table)
    # Day 1 differs only in the key, day 2 in a value, day 3 is gone and day 4 new.
    second = table.replace(frame((day(1), "a", 8), (day(1), "a", 9), (day(2), None, 3), (day(4), "d", 4), (None, None, 5)))
    assert rows(second) == [(day(2), 1, 1), (day(3), 1, 0), (day(4), 0, 1)]
    assert rows(table.read(first.sparkSession.createDataFrame([], "d date, v string, k int").schema), "d", "v") == [
        (None, None), (day(1), "a"), (day(1), "a"), (day(2), None), (day(4), "d")]
    assert stored_files(spark, table) == files
    assert table.replace(frame((day(2), "z", 1)), frame((day(2), "", 0)).select("d")).count() == 1
    assert table.replace(frame((day(2), "z", 1)), frame((day(2), "", 0)).select("d")).count() == 0
