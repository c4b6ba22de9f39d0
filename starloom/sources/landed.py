"""Readers for landed-row tables.

A landed-row table holds the rows of landed files exactly as a reader gets
them, with lineage: ``file_name``, ``file_row`` (position from 1) and
``file_modified``. The India and France feeds carry text, the USA feed typed
Parquet values. ``sources.files`` produces the same layout from real files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    for field in df.schema.fields:
        # Landing times are wall-clock UTC without a zone.
        if field.dataType.typeName() == "timestamp":
            df = df.withColumn(field.name, F.col(field.name).cast("timestamp_ntz"))
    return df
