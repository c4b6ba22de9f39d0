"""Sets of hashes as bitmaps of fixed size, small enough to send to every task.

A bitmap may hold a few values too many, never too few; callers use it only
to skip work, and decide exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of a bitmap, as a power of two; 2 MB whatever the number of rows.
LOG_BITS = 24


def collect_bits(hashes: DataFrame) -> np.ndarray:
    """The bitmap of a one-column table of 64-bit hashes.

    Spark joins the bits; at most 2 ** 18 words reach the driver.
    """
    place = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - LOG_BITS)
    words = hashes.select(F.shiftright(place, 6).alias("word"), F.expr("1L").alias("one"), (place % 64).cast("int").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    out = np.zeros(1 << (LOG_BITS - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def in_bits(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash is in the bitmap."""
    place = hashes.view(np.uint64) >> np.uint64(64 - LOG_BITS)
    return bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) != 0


def in_bits_column(spark: SparkSession, bits: np.ndarray, hashes: Column) -> Column:
    """The same test as a Spark expression, so that no row goes through Python."""
    words = spark.createDataFrame([(bits.view(np.int64).tolist(),)], "words array<long>").scalar()
    place = F.shiftrightunsigned(hashes, 64 - LOG_BITS)
    return F.getbit(F.get(words, F.shiftright(place, 6).cast("int")), (place % 64).cast("int")) == 1
