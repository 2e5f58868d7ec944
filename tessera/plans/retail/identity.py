"""Identity resolution: customer ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import strip_outer
from tessera.operators.components import connected_components


def resolve_customer_identities(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Cluster silver customer ids linked by a shared normalised email (outer
    white space removed, lower case) or by emails whose matching profiles
    share a phone number.  ``cluster_id`` is the smallest id of the cluster."""
    ids = customers.where(F.col("client_id").isNotNull()).select(F.col("client_id").alias("node"))
    by_email = (customers.where(F.col("client_id").isNotNull() & F.col("email").isNotNull())
                .select(F.col("client_id").alias("node"),
                        F.concat(F.lit("email:"), F.lower(strip_outer("email"))).alias("key")))
    phones = profiles.select("email", "phone_number").distinct()
    by_phone = (customers.where(F.col("client_id").isNotNull()).select("client_id", "email")
                .join(phones, "email")
                .select(F.col("client_id").alias("node"),
                        F.concat(F.lit("phone:"), F.col("phone_number")).alias("key")))
    labels = connected_components(ids, by_email.unionByName(by_phone))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("client_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))
