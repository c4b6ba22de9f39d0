"""As-of joins: each row with the last earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def micros(time: Column) -> Column:
    """Microseconds since 1970 of a date or timestamp, by its wall-clock time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time.cast("timestamp_ntz"))


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
               values: Sequence[str], within: int | None = None, strictly: bool = False, span: int = 30 * DAY) -> DataFrame:
    """Add to each left row the ``values`` of the last right row with equal
    ``keys`` at or before its time (``strictly``: before it).

    With ``within``, right rows more than that many seconds older don't
    count. Left rows without such a row, or with a NULL key or time, keep
    NULLs; NULL keys match nothing. Of right rows with equal keys and times
    the one with the largest values serves.

    Time is cut into spans of ``span`` seconds, each handled on its own, so a
    busy key is spread over many tasks. The last right row of every span is
    carried into the next one that needs it, across any gap.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    part = lambda time: F.floor(time / F.lit(span * 1_000_000))
    side = lambda df, time: [F.col(k).alias(n) for k, n in zip(keys, names)] + [micros(F.col(time)).alias("_t")]

    rows = left.select(*side(left, left_time), F.struct(*left.columns).alias("_row"))
    found = right.select(*side(right, right_time), *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]).dropna(subset=[*names, "_t"])
    offers = found.select(*names, "_t", F.struct("_t", *[f"_v{i}" for i in range(len(values))]).alias("_v"))

    # Rows that can match nothing are dealt out by their content.
    whole = F.lit(True)
    for c in (*names, "_t"):
        whole = whole & F.col(c).isNotNull()
    spans = rows.select(*names, F.when(whole, part(F.col("_t"))).otherwise(F.pmod(F.xxhash64("_row"), F.lit(4096))).alias("_span"), "_t", "_row")
    offers = offers.withColumn("_span", part(F.col("_t")))

    needed = spans.where(whole).select(*names, "_span", F.lit(None).cast(offers.schema["_v"].dataType).alias("_v"))
    last = needed.unionByName(offers.select(*names, "_span", "_v")).groupBy(*names, "_span").agg(F.max("_v").alias("_v"))
    before = Window.partitionBy(*names).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("_v", F.last("_v", ignorenulls=True).over(before)).where("_v IS NOT NULL").withColumn("_t", F.lit(None).cast("long"))

    events = (spans.withColumn("_order", F.lit(1 if strictly else 2))
              .unionByName(offers.withColumn("_order", F.lit(2 if strictly else 1)), allowMissingColumns=True)
              .unionByName(carried.withColumn("_order", F.lit(0)), allowMissingColumns=True))
    upto = Window.partitionBy(*names, "_span").orderBy(F.asc_nulls_first("_t"), "_order", "_v").rowsBetween(Window.unboundedPreceding, 0)
    seen = events.withColumn("_v", F.last("_v", ignorenulls=True).over(upto)).where("_row IS NOT NULL")
    serves = whole if within is None else whole & (F.col("_t") - F.col("_v._t") <= within * 1_000_000)
    return seen.select("_row.*", *[F.when(serves, F.col(f"_v._v{i}")).alias(v) for i, v in enumerate(values)])
