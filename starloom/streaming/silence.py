"""Alerts for feeds that should deliver regularly and fall silent."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.asof import micros
from .quotes import start_log

HOUR = 3_600_000_000
EVENTS = "feed string, last_file long, resumed long"
#: Sales files; markers and other strays don't tell that a feed delivers.
SALES_FILE = r"^source=.*\.(csv|parquet|json)\z"


def time_of(micros_since_1970: str) -> F.Column:
    return F.timestamp_add("MICROSECOND", F.col(micros_since_1970), F.lit("1970-01-01").cast("timestamp_ntz"))


def silence_stream(listing: DataFrame, path: str, checkpoint: str, hours: int = 36) -> StreamingQuery:
    """Follow a stream of landed files (``path``, ``feed``, ``modified``) and log silences.

    State is one time per feed: that of its last file. When ``hours`` have
    passed since then, by the time of any feed's newest file, the timer of
    the feed raises the alert; its next file is logged as the end of the
    silence. Both survive a restart, and a repeated batch overwrites its log.
    """
    limit = hours * HOUR
    files = listing.where(F.col("path").rlike(SALES_FILE) & F.col("feed").isNotNull()).select("feed", micros(F.col("modified")).alias("at"))
    # A file as old as the newest one known is not late yet.
    timed = files.withColumn("time", F.timestamp_micros("at")).withWatermark("time", "1 millisecond")

    def follow(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, found = state.get[0] if state.exists else None, []
        if state.hasTimedOut:
            found.append((key[0], last, None))
            state.update((last,))
        else:
            for at in sorted({int(t) for b in batches for t in b["at"]}):
                if last is not None and at > last + limit:
                    found.append((key[0], last, at))
                last = at if last is None else max(last, at)
            state.update((last,))
            due = (last + limit) // 1000 - 1
            if due < state.getCurrentWatermarkMs():
                found.append((key[0], last, None))
            else:
                state.setTimeoutTimestamp(due)
        yield pd.DataFrame(found, columns=["feed", "last_file", "resumed"]).astype({"last_file": "Int64", "resumed": "Int64"})

    events = timed.groupBy("feed").applyInPandasWithState(follow, EVENTS, "last long", "update", GroupStateTimeout.EventTimeTimeout)
    return start_log(events, path, checkpoint)


def read_silences(spark: SparkSession, path: str, hours: int = 36) -> DataFrame:
    """One row per silence: the last file before it, the alert, and the next file if any came."""
    log = spark.read.schema(EVENTS).parquet(path)
    return log.groupBy("feed", "last_file").agg(F.max("resumed").alias("resumed")).withColumn("alert", F.col("last_file") + hours * HOUR).select(
        "feed", time_of("last_file").alias("last_file_at"), time_of("alert").alias("alert_at"), time_of("resumed").alias("resumed_at"))
