"""Surrogate keys that are unique, deterministic and partition-independent.

A global ``row_number()`` runs in a single task, and
``monotonically_increasing_id()`` changes with partitioning. Both schemes
here number rows inside small groups and add group offsets from a tiny
table, so the big data is never funnelled through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .broadcasting import written_side

def _as_column(start) -> Column:
    return start if isinstance(start, Column) else F.lit(int(start))


def max_key(df: DataFrame | None, key_col: str) -> Column:
    """The largest key in ``df`` (0 if empty or absent) as a scalar column."""
    if df is None:
        return F.lit(0).cast("long")
    return df.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long")).scalar()


def key_text(cols: Sequence[str]) -> Column:
    """One string per natural key: each value tagged so that NULL and the
    empty string differ, joined with a control character."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in cols]
    return F.concat_ws("\u0001", *parts)


# Hex digits of the md5 prefix that names a key bucket: 16**6 (16.7M)
# buckets keep a bucket near 60k rows even at a trillion rows.
BUCKET_DIGITS = 6


def key_bucket(cols: Sequence[str]) -> Column:
    """The bucket of a natural key: a fixed-length hex prefix of its md5."""
    return F.substring(F.md5(key_text(cols)), 1, BUCKET_DIGITS)


def bucketed_keys(df: DataFrame, key_col: str, natural: Sequence[str], start=0) -> DataFrame:
    """Add ``key_col`` = start + 1, 2, ... over the rows of ``df``.

    Rows are spread over md5-prefix buckets of the natural key; each bucket
    numbers its rows in natural-key order and is shifted by the count of all
    lower buckets. The result equals ``start + row_number()`` over (bucket,
    natural key) without a single-task sort of the rows, and the same set of
    rows gets the same keys whatever the partitioning. Only the per-bucket
    counts (at most one row per non-empty bucket) are ordered in one task.
    ``natural`` should be unique per row for full determinism; keys are
    unique in any case.
    """
    # Written once, as both the counts and the numbering read it.
    tagged = written_side(df.withColumn("_kb", key_bucket(natural)))
    counts = tagged.groupBy("_kb").agg(F.count(F.lit(1)).alias("_kn"))
    before = Window.orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_kb", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_koff"))
    order = [F.col(c).asc_nulls_first() for c in natural]
    numbered = tagged.withColumn(
        "_krn", F.row_number().over(Window.partitionBy("_kb").orderBy(*order)))
    # One offset row per non-empty bucket: broadcast only after a count.
    out = numbered.join(written_side(offsets), "_kb").withColumn(
        key_col, (_as_column(start) + F.col("_koff") + F.col("_krn")).cast("long"))
    return out.drop("_kb", "_koff", "_krn")


def file_row_keys(df: DataFrame, key_col: str, file_col: str, row_col: str,
                  start=0) -> DataFrame:
    """Add ``key_col`` = start + (lines of earlier files) + row in file.

    Files are ordered by name and each is given the range of its highest
    row number, so keys follow the landed order, leave gaps only where lines
    are later dropped, and need no shuffle of the rows themselves: the
    per-file table is small and is joined back after a size check.
    """
    files = df.groupBy(file_col).agg(F.max(row_col).alias("_fmax"))
    before = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(
        file_col, F.coalesce(F.sum("_fmax").over(before), F.lit(0)).alias("_foff"))
    out = df.join(written_side(offsets), file_col, "left").withColumn(
        key_col, (_as_column(start) + F.col("_foff") + F.col(row_col)).cast("long"))
    return out.drop("_foff")


def date_key(c: Column) -> Column:
    """A readable, stable key for a calendar day: yyyymmdd as a long."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("long")
