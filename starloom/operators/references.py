"""Finding which columns of undocumented tables refer to a key of another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHOLE = {"tinyint", "smallint", "int", "bigint"}


def column_values(name: str, table: DataFrame) -> DataFrame | None:
    """All whole-number and text values of a table with their column, unpivoted in one scan."""
    kinds = {f.name: "number" if f.dataType.simpleString() in WHOLE else "text" for f in table.schema.fields
             if f.dataType.simpleString() in WHOLE | {"string"}}
    if not kinds:
        return None
    cells = F.array(*[F.struct(F.lit(name).alias("table"), F.lit(c).alias("column"), F.lit(k).alias("kind"), F.col(f"`{c}`").cast("string").alias("value"))
                      for c, k in kinds.items()])
    return table.select(F.explode(cells).alias("c")).select("c.*").where("value IS NOT NULL")


def find_references(tables: dict[str, DataFrame], least_percent: int = 95) -> DataFrame:
    """Columns and the keys of other tables they refer to.

    A key is a column with values of which none occurs twice. A column may
    refer to it if at least ``least_percent`` of its distinct values occur in
    the key; of several such keys, that whose values the column uses most
    completely is listed, or all with an equal share. Numbers are compared
    with numbers and texts with texts, exactly; other types and columns
    without values are left out.

    Every table is read once. Columns meet at their shared values, so the
    work grows with distinct values, not with pairs of columns.
    """
    parts = [v for v in (column_values(n, t) for n, t in tables.items()) if v is not None]
    column = F.struct("table", "column")
    values = reduce(DataFrame.unionByName, parts).groupBy("kind", "value", column.alias("column")).agg(F.count("*").alias("n"))
    # At most one entry per column, however often a value occurs.
    places = values.groupBy("kind", "value").agg(F.collect_list(F.struct("column", "n")).alias("places"))
    tally = places.select(F.explode("places").alias("a"), "places").select(
        F.col("a.column").alias("a"), F.col("a.n").alias("n"), F.explode("places.column").alias("b"))
    shared = tally.groupBy("a", "b").agg(F.count("*").alias("shared"), F.max("n").alias("most"))
    columns = shared.where("a = b").select("a", F.col("shared").alias("values"), "most")
    keys = columns.where("most = 1").select(F.col("a").alias("b"), F.col("values").alias("key_values"))
    held = shared.where("a.table != b.table").drop("most").join(F.broadcast(columns.drop("most")), "a").join(F.broadcast(keys), "b").where(
        100 * F.col("shared") >= least_percent * F.col("values"))
    share = F.col("shared") / F.col("key_values")
    best = F.max(share).over(Window.partitionBy("a"))
    return held.withColumn("_best", best).where(share == F.col("_best")).select(
        F.col("a.table").alias("from_table"), F.col("a.column").alias("from_column"), F.col("b.table").alias("to_table"), F.col("b.column").alias("to_column"),
        F.col("values").alias("distinct_values"), (F.col("values") - F.col("shared")).alias("missing_values"), "key_values")
