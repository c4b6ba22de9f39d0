"""Names that differ by a few letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .identity import nfc


def shortened(texts: Column) -> Column:
    """Every text of an array, and each with one character deleted."""
    less = F.flatten(F.transform(texts, lambda t: F.transform(
        F.filter(F.sequence(F.lit(0), F.length(t)), lambda i: i > 0),
        lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))
    return F.array_distinct(F.concat(texts, less))


def similar_names(members: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs of different names of a country within an edit distance.

    Names are compared in Unicode NFC form, without outer blanks and in lower
    case; ``members_a`` and ``members_b`` count the members that share them.
    NULL names are left out.

    Names within the distance have a text in common that is left of both
    after at most that many deletions. Names meet by such texts and are then
    compared exactly. A name occurs once per country however many members
    have it, and Spark splits texts that very many names share.
    """
    names = members.select("country", F.lower(F.trim(nfc(F.col("customer_name")))).alias("name")).dropna().groupBy("country", "name").agg(
        F.count("*").alias("members"))
    left = F.array("name")
    for _ in range(distance):
        left = shortened(left)
    meeting = names.select("country", "name", F.explode(F.transform(left, lambda t: F.xxhash64(t))).alias("text"))
    other = meeting.select("country", F.col("name").alias("name_b"), "text")
    near = F.levenshtein("name_a", "name_b", distance)
    pairs = meeting.withColumnRenamed("name", "name_a").join(other, ["country", "text"]).where("name_a < name_b").withColumn(
        "distance", near).where("distance > 0").select("country", "name_a", "name_b", "distance").distinct()
    counted = lambda side: names.select("country", F.col("name").alias(f"name_{side}"), F.col("members").alias(f"members_{side}"))
    return pairs.join(counted("a"), ["country", "name_a"]).join(counted("b"), ["country", "name_b"]).select(
        "country", "name_a", "name_b", "distance", "members_a", "members_b")
