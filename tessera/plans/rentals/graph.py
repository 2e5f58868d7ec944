"""Actor collaboration groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components


def actor_collaboration_groups(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Connected groups of actors linked through shared films.  Films are the
    keys of the actor–film graph, so a film with a huge cast costs one row per
    cast member, never one per pair.  ``group_id`` is the smallest actor id."""
    ids = actor.select(F.col("actor_id").alias("node"))
    edges = film_actor.select(F.col("actor_id").alias("node"), F.col("film_id").alias("key"))
    labels = connected_components(ids, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("actor_id"), F.col("component").alias("group_id"), "group_size"))
