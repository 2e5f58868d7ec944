"""Whom to notify: one contact for each buyer email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import is_blank, strip_outer


def notification_recipients(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """One row for each email with at least one sale: ``email``, ``first_name``,
    ``last_name``, ``clients``, ``purchases`` and ``last_purchase``.

    Emails that differ only in case or outer white space are one.  An email may
    belong to several clients, and a client may have several emails or gold rows;
    each of a client's sales still counts once for each of the emails.  Both names
    come from one gold row, the one that misses fewest of them.

    Sales are reduced to a row for each client before the join, so a client with
    very many sales costs no more than others."""
    people = gold.withColumn("email", F.lower(strip_outer("email"))).where("email != ''")
    per_client = (sales.where("client_id is not null").groupBy("client_id")
                  .agg(F.count(F.lit(1)).alias("purchases"), F.max("purchase_date").alias("last_purchase")))
    bought = (people.select("email", "client_id").distinct().join(per_client, "client_id")
              .groupBy("email").agg(F.sum("purchases").alias("purchases"), F.max("last_purchase").alias("last_purchase")))
    missing = is_blank("first_name").cast("int") + is_blank("last_name").cast("int")
    # Nulls come last, so each value is preceded by whether it is missing.
    order = F.struct(missing, *[part for name in ("client_id", "first_name", "last_name")
                                for part in (F.col(name).isNull(), F.col(name))])
    contacts = people.groupBy("email").agg(F.countDistinct("client_id").alias("clients"),
                                           F.min_by(F.struct("first_name", "last_name"), order).alias("name"))
    return (contacts.join(bought, "email")
            .select("email", "name.first_name", "name.last_name", "clients", "purchases", "last_purchase"))
