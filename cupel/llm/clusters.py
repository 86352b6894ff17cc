"""Assign connected component ids to rows based on the links between their distinct contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from cupel.operators.joins import lookup_join


def assign_component_ids(contents: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``content``, ``component_id`` and ``leads`` for each content linked to another.

    ``contents`` has the columns ``content``, ``node`` and ``first_id``, the minimum id among the
    rows with that content. ``components`` has ``node`` and ``component``. Each component's leader
    is the content with the smallest ``first_id``, which becomes the component id.
    """
    linked = contents.select("node", "content", "first_id").join(components, "node")
    sort_key = struct(isnull("first_id"), "first_id", "content")
    leaders = linked.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return lookup_join(linked, leaders, "component", "inner").select(
        "content",
        col("leader.first_id").alias("component_id"),
        (col("content") == col("leader.content")).alias("leads"),
    )
