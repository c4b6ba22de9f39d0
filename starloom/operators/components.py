"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_scratch_dir, remove_scratch_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its
    smallest node.

    ``edges`` has two columns of one orderable type; loops and repeats do no
    harm, NULLs are left out. Alternates two steps: each node links its
    larger neighbours to its smallest one, then its smaller neighbours and
    itself. The number of rounds grows with the logarithm of the longest
    chain. Each round is written once, so lost executors repeat one round
    at most, and the loop ends only when nothing changes.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    at, state, folder = None, None, None
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    while True:
        links = now if at is None else _small_star(_large_star(now))
        written = new_scratch_dir(spark, "components")
        links.where("a != b").distinct().write.parquet(written, mode="append")
        now = spark.read.schema(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).schema).parquet(written)
        if folder:
            remove_scratch_dir(spark, folder)
        folder = written
        found = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        at, state = True, found
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.toDF("node", "component").unionByName(roots.withColumn("component", F.col("node")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    edges = edges.where("a != b").distinct()
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(smallest.toDF("a", "b"))
