"""Frames in which one row can stand for several equal ones.

Their column ``fact_rows`` says for how many. Sums and counts over such a
frame equal those over the rows written out; a frame without the column is
taken as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ROWS = "fact_rows"


def row_count(df: DataFrame, present: str | None = None) -> Column:
    """Number of rows, or of those with a value in the column ``present``."""
    if ROWS not in df.columns:
        return F.count(F.lit(1) if present is None else F.col(f"`{present}`"))
    counted = F.col(ROWS) if present is None else F.when(F.col(f"`{present}`").isNotNull(), F.col(ROWS))
    return F.coalesce(F.sum(counted), F.lit(0))


def total(df: DataFrame, column: str) -> Column:
    """Sum of a column over the rows, of the type that ``sum`` gives."""
    if ROWS not in df.columns:
        return F.sum(column)
    value = df.schema[column].dataType
    out = DecimalType(min(value.precision + 10, 38), value.scale) if isinstance(value, DecimalType) else value
    return F.sum(F.col(column) * F.col(ROWS)).cast(out)
