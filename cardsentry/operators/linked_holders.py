"""Groups of card holders who share a phone or a passport, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.components import connected_components


def _holder_links(card_holders: DataFrame) -> DataFrame:
    """Link every holder of a shared phone or passport to the first holder of it.

    One link per holder and value joins them all, however many share it.
    """
    contacts = (
        card_holders.where(F.col("client_id").isNotNull())
        .select(
            "client_id",
            F.explode(F.create_map(F.lit("phone"), "phone", F.lit("passport"), "passport_num"))
            .alias("kind", "value"),
        )
        .where(F.col("value") != "")
        .distinct()
    )
    shared = (
        contacts.groupBy("kind", "value")
        .agg(F.min("client_id").alias("b"), F.max("client_id").alias("last"))
        .where(F.col("b") != F.col("last"))
    )
    return contacts.join(shared, ["kind", "value"]).select(F.col("client_id").alias("a"), "b")


def linked_holder_groups(card_holders: DataFrame, blacklist: DataFrame) -> DataFrame:
    """One row per group of two or more linked holders, with those whose passport is blacklisted.

    ``blacklist`` is :func:`cardsentry.operators.facts.load_blacklist`.  NULL and
    empty phones and passports link nobody.  Members are sorted; the first
    names the group.
    """
    joined = connected_components(_holder_links(card_holders))
    first = joined.select(F.col("component").alias("node"), "component").distinct()
    listed = (
        card_holders.join(blacklist.select("passport_num"), "passport_num", "left_semi")
        .select(F.col("client_id").alias("node"), F.lit(True).alias("listed"))
        .distinct()
    )
    return (
        joined.unionByName(first)
        .join(listed, "node", "left")
        .groupBy(F.col("component").alias("group_id"))
        .agg(
            F.sort_array(F.collect_list("node")).alias("members"),
            F.sort_array(F.collect_list(F.when(F.col("listed"), F.col("node")))).alias("listed_members"),
        )
    )
