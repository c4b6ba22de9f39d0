"""Joins against a side that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def written_side(side: DataFrame) -> DataFrame:
    """``side`` written once as Parquet and read again.

    The planner then knows its size in bytes: it broadcasts a small side and
    shuffles a large one, and the join doesn't compute the side anew.
    """
    from ..session import new_scratch_dir

    path = new_scratch_dir(side.sparkSession, "side")
    side.write.parquet(path, mode="append")
    return side.sparkSession.read.schema(side.schema).parquet(path)


def bounded_broadcast(small: DataFrame) -> DataFrame:
    """Broadcast a side whose row count is bounded by construction (a fixed
    number of buckets, one row per calendar day of a range, a feed list)."""
    return F.broadcast(small)
