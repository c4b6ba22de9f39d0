"""Whitening of embedding vectors.

Equal vectors are grouped first, so each distinct one is fitted and whitened
once, with a weight, and its results are joined back to all rows that hold
it. The covariance comes from products of centred vectors, one small matrix
per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.broadcasting import written_side

#: Vectors are kept as whole multiples of one part in SCALE.
SCALE = 256
#: Components whose share of the variance is no more than rounding are left out.
NO_VARIANCE = 1e-12
RESULT = ("component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


def matrix(lists: pa.Array, dims: int) -> np.ndarray:
    """A list column as a matrix; shorter lists are filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), dims), lists.type.value_type.to_pandas_dtype())
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def totals(vectors: DataFrame, kind: str) -> list:
    """The weighted sum of each dimension; one row per dimension is collected."""
    each = vectors.select("weight", F.posexplode("x").alias("at", "value"))
    sums = each.groupBy("at").agg(F.sum(F.col("value").cast(kind) * F.col("weight")).alias("total"))
    return [r.total for r in sums.orderBy("at").collect()]


def covariance(vectors: DataFrame, n: int, sums: list) -> np.ndarray:
    """The weighted covariance, with divisor ``n``, of the column ``x``."""
    dims, mean = len(sums), np.array([float(s) / n for s in sums])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            centred = matrix(batch.column(0), dims) - mean
            total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"at": np.arange(dims * dims), "value": total.ravel()})

    cells = vectors.select("x", "weight").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in cells.orderBy("at").collect()]).reshape(dims, dims) / n


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4,
           weigh_copies: bool = False) -> DataFrame:
    """Rows projected on the main components of their vectors, with variance 1.

    An entry c counts as ``floor(SCALE * c)``. The fit takes each distinct
    vector once, or as often as it occurs with ``weigh_copies``. One row per
    input row and component: the id; ``component`` (from 1, by falling
    variance); ``n``, the weight of the fit; ``deviation``, the exact squared
    distance of n times the vector from the sum of all; ``whitened``;
    ``explained``, the component's share of the variance; and
    ``identity_error``, how far the whitened vectors' covariance is from the
    identity.

    Rows whose vector is NULL or holds a NULL, NaN or infinite entry are left
    out. Repeated rows stay. A vector shorter than others counts as if it
    ended in zeros. Directions without variance give no component, so equal
    vectors, a single one or an empty table give no rows. A ``deviation``
    beyond 38 digits is NULL. The driver holds one matrix of dimensions by
    dimensions.
    """
    spark = rows.sparkSession
    number = lambda c: c.cast("double")
    whole = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda c: c.isNull() | F.isnan(c) | (F.abs(number(c)) == float("inf")))
    scaled = rows.where(whole).select(F.col(id_col), F.transform(vector_col, lambda c: F.floor(number(c) * SCALE)).alias("_x"))
    keyed = scaled.withColumn("_key", F.sha2(F.col("_x").cast("string"), 256))
    copies = keyed.groupBy("_key").agg(F.first("_x").alias("x"), F.count("*").alias("copies"))
    distinct = written_side(copies.withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long")))

    n, everything = distinct.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.coalesce(F.sum("copies"), F.lit(0))).first()
    sums = [int(s) for s in totals(distinct, "decimal(20,0)")]
    empty = spark.createDataFrame([], RESULT)
    if not sums:
        return keyed.select(id_col).limit(0).join(empty)
    values, vectors = np.linalg.eigh(covariance(distinct, n, sums))
    order = [i for i in np.argsort(-values)[:components] if values[i] > NO_VARIANCE * values.sum()]
    if not order or values.sum() <= 0:
        return keyed.select(id_col).limit(0).join(empty)
    project, explained = vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()
    mean = np.array([s / n for s in sums])

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), len(sums))
            # Python's integers, as the squares outgrow 64 bits.
            squares = ((x.astype(object) * n - np.array(sums, object)) ** 2).sum(1)
            exact = pa.array([Decimal(s) if s < 10 ** 38 else None for s in squares], pa.decimal128(38, 0))
            found = (x - mean) @ project
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(order), found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), exact, lists, batch.column(2), batch.column(3)], ["_key", "deviation", "x", "weight", "copies"])

    found = written_side(distinct.select("_key", "x", "weight", "copies").mapInArrow(
        whitened, "_key string, deviation decimal(38,0), x array<double>, weight long, copies long"))
    error = float(np.abs(covariance(found, n, totals(found, "double")) - np.eye(len(order))).max())

    # Fewer than 1,000 vectors can hold more than a thousandth of all rows each.
    side, ids = found.drop("weight"), keyed.select(id_col, "_key")
    common = F.broadcast(side.where(F.col("copies") * 1000 > everything))
    joined = ids.join(common, "_key").unionByName(
        ids.join(common.select("_key"), "_key", "left_anti").join(side.where(F.col("copies") * 1000 <= everything), "_key"))
    shares = F.array(*[F.lit(float(e)) for e in explained])
    return joined.select(id_col, "deviation", F.posexplode("x").alias("_at", "whitened")).select(
        id_col, (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"))
