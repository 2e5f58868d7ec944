"""Copies: return records that can't be right, and stores that lack a film."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.sequences import with_next


def contradicted_returns(rental: DataFrame) -> DataFrame:
    """Rentals whose copy was rented again before their recorded return, or without
    any: the rental with ``next_rental_id`` and ``next_rental_date``.  Of rentals at
    one moment the smaller rental_id comes first.  A copy's last rental contradicts
    nothing, and neither does a return at the moment of the next rental."""
    columns = ["rental_id", "inventory_id", "customer_id", "rental_date", "return_date"]
    following = with_next(rental.select(*columns), "inventory_id", ["rental_date", "rental_id"], F.trunc("rental_date", "month"))
    return (following.where("next is not null and (return_date is null or return_date > next.rental_date)")
            .select(*columns, F.col("next.rental_id").alias("next_rental_id"), F.col("next.rental_date").alias("next_rental_date")))


def stock_gaps_by_store(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Films that are rented more often than the average film but of which a store
    holds no copy, with the store that has most copies to send one.

    Each film carries the few stores that hold it, and its gaps are all other
    stores.  So films and stores are never paired before it is known that they
    belong in the result."""
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))
    per_store = (inventory.join(per_copy, "inventory_id", "left").groupBy("film_id", "store_id")
                 .agg(F.count(F.lit(1)).alias("copies"), F.coalesce(F.sum("rentals"), F.lit(0)).alias("rentals")))
    most = F.max(F.struct("copies", (-F.col("store_id")).alias("less"), "store_id"))
    held = (per_store.groupBy("film_id")
            .agg(F.sum("copies").alias("copies"), F.sum("rentals").alias("rentals"), F.collect_set("store_id").alias("held"), most.alias("most"))
            .join(film.select("film_id", "title"), "film_id"))
    chain = (inventory.agg(F.collect_set("store_id").alias("stores"))
             .crossJoin(F.broadcast(film.agg(F.count(F.lit(1)).alias("films"))))
             .crossJoin(F.broadcast(held.agg(F.sum("rentals").alias("all_rentals")))))
    return (held.crossJoin(F.broadcast(chain)).where("rentals * films > all_rentals")
            .select(F.explode(F.array_except("stores", "held")).alias("store_id"), "film_id", "title", "rentals", "copies",
                    F.col("most.store_id").alias("from_store_id"), F.col("most.copies").alias("from_copies")))
