"""Dealers that stand under several ids, found by their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions import md5_hex
from starflow.operators.components import connected_components


def plain_name(name: str | Column) -> Column:
    """A name in lower case, trimmed, each run of white space as one space; NULL if
    nothing is left."""
    c = F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))
    return F.when(c != "", c)


def near_names(names: DataFrame) -> DataFrame:
    """Links between the distinct names (``id``: their MD5, ``name``) that differ by one
    inserted, deleted or replaced character: pairs ``a``, ``b`` of ids.

    Each name is cut once at every character. A cut name that is itself a name differs
    by an insertion. Names with the same cut at the same place differ in that character
    alone, so each is linked to the least of them: as many links as names, where pairs
    would grow with their square. No names are compared with one another.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")
    cut = md5_hex(F.concat(F.expr("substring(name, 1, at - 1)"), F.expr("substring(name, at + 1)")))
    cuts = names.select("id", "name", at).select("id", "at", cut.alias("cut"))
    inserted = cuts.select("id", "cut").distinct().join(names.select(F.col("id").alias("cut")), "cut")
    least = F.min("id").over(Window.partitionBy("cut", "at"))
    replaced = cuts.select(F.col("id").alias("a"), least.alias("b")).where("a <> b")
    return inserted.select(F.col("id").alias("a"), F.col("cut").alias("b")).unionByName(replaced)


def identity_groups(dealers: DataFrame) -> DataFrame:
    """Groups of dealers (``source``, ``Dealer_ID``, ``DealerName``, one row per delivery)
    that are linked, directly or through others, by a name of one being within one
    edit of a name of the other.

    One row per dealer with a non-NULL id: its group's first dealer, by source and then
    id, and the group's size. A dealer without a name is a group of its own.
    """
    named = (dealers.where(F.col("Dealer_ID").isNotNull())
             .select("source", "Dealer_ID", plain_name("DealerName").alias("name")).distinct()
             .withColumn("id", md5_hex("name")))
    first = named.groupBy("source", "Dealer_ID").agg(F.min("id").alias("id"))
    # A dealer's own names belong together: each is linked to the dealer's first.
    own = (named.join(first.withColumnRenamed("id", "b"), ["source", "Dealer_ID"])
           .where("id <> b").select(F.col("id").alias("a"), "b"))
    links = near_names(named.where("name IS NOT NULL").select("id", "name").distinct()).unionByName(own)
    found = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    alone = F.concat_ws(":", "source", "Dealer_ID")
    placed = first.join(found, "id", "left").select(
        "source", "Dealer_ID", F.coalesce("component", "id", alone).alias("_group"))
    groups = placed.groupBy("_group").agg(F.min(F.struct("source", "Dealer_ID")).alias("_first"),
                                          F.count(F.lit(1)).alias("group_size"))
    return placed.join(groups, "_group").select(
        "source", "Dealer_ID", F.col("_first.source").alias("group_source"),
        F.col("_first.Dealer_ID").alias("group_dealer_id"), "group_size")
