"""Customer identity clusters: connected members by shared phone digits or
equal normalized name and address."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from .components import connected_components


IDENTITY = ["customer_name", "contact_no", "shipping_address", "country", "region"]


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form (Spark has no built-in normalization)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def phone_digits(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def link_groups(members: DataFrame) -> DataFrame:
    """(node, group) pairs: a member belongs to its phone group and to its
    name-and-address group, both within its country."""
    digits = phone_digits(F.col("contact_no"))
    name = F.lower(F.trim(nfc(F.col("customer_name"))))
    by_phone = members.filter(digits.isNotNull() & (digits != "")).select(
        "node", F.concat_ws("\u0001", F.lit("p"), F.col("country"), digits).alias("grp"))
    by_name = members.filter(name.isNotNull() & F.col("shipping_address").isNotNull()).select(
        "node", F.concat_ws("\u0001", F.lit("n"), F.col("country"), name, F.col("shipping_address")).alias("grp"))
    return by_phone.unionByName(by_name)


def connected_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component.

    Each group links its members to its smallest one, so the graph has one
    link per membership however large a group is.
    """
    smallest = edges.groupBy("grp").agg(F.min("node").alias("first"))
    found = connected_components(edges.join(smallest, "grp").select("node", "first").where("node != first"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))


def identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per customer member with the size and smallest phone digits
    of its cluster. Needs a checkpoint directory on the session."""
    from ..session import checkpoint_root

    checkpoint_root(customers.sparkSession)
    members = customers.select(F.col("customer_id_pk").alias("node"), *IDENTITY).checkpoint()
    edges = link_groups(members).checkpoint()
    labels = connected_labels(edges, members.select("node"))
    digits = phone_digits(F.col("contact_no"))
    tagged = members.join(labels, "node").withColumn(
        "_d", F.when(digits != "", digits))
    per = tagged.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"),
                                      F.min("_d").alias("cluster_phone"))
    return tagged.join(per, "label").select(*IDENTITY, "cluster_size", "cluster_phone")
