"""Rental jobs over one data folder: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.catalog import Tables
from tessera.plans.rentals import analytics as a
from tessera.plans.rentals import graph, stock


def films_per_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.films_per_category(t.film, t.film_category, t.category)


def top_actors_by_rentals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.top_actors_by_rentals(t.actor, t.film_actor, t.film, t.inventory, t.rental)


def top_actors_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.top_actors_by_revenue(t.actor, t.film_actor, t.film, t.inventory, t.rental, t.payment)


def top_category_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.top_category_by_revenue(t.film, t.film_category, t.category, t.inventory, t.rental,
                                     t.payment)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.revenue_by_category(t.film, t.film_category, t.category, t.inventory, t.rental, t.payment)


def films_without_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.films_without_inventory(t.film, t.inventory)


def top_children_actors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.top_actors_in_category(t.actor, t.film_actor, t.film, t.film_category, t.category,
                                    "Children", 3)


def rentals_without_payment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.rentals_without_payment(t.rental, t.payment)


def unmatched_payments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.unmatched_payments(t.payment, t.rental)


def copies_never_rented(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.copies_never_rented(t.inventory, t.rental)


def rentals_by_store_and_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.rentals_by_store_and_month(t.rental, t.inventory, t.payment)


def overdue_rentals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.overdue_rentals(t.rental, t.inventory, t.film)


def top_films_per_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.top_films_per_category(t.film, t.film_category, t.category, t.inventory, t.rental)


def top_costar_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.top_costar_pairs(t.film_actor, t.actor)


def revenue_by_category_and_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.revenue_by_category_and_month(t.film, t.film_category, t.category, t.inventory,
                                           t.rental, t.payment)


def top_renting_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.top_renting_customers(t.rental, t.payment)


def rental_length_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.rental_length_by_category(t.rental, t.inventory, t.film, t.film_category, t.category)


def actor_category_spread(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.actor_category_spread(t.actor, t.film_actor, t.film_category)


def revenue_by_rating(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.revenue_by_rating(t.film, t.inventory, t.rental, t.payment)


def store_copies_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.store_copies_by_category(t.inventory, t.film_category, t.rental)


def approx_distinct_renters_by_film(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.approx_distinct_renters_by_film(t.rental, t.inventory)


def actor_collaboration_groups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return graph.actor_collaboration_groups(t.actor, t.film_actor)


def returning_renters_by_month(spark: SparkSession, root: str) -> DataFrame:
    return a.returning_renters_by_month(Tables(spark, root).rental)


def category_affinity_by_store(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.category_affinity_by_store(t.rental, t.inventory, t.film_category)


def late_returns_by_customer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return a.late_returns_by_customer(t.rental, t.inventory, t.film)


def contradicted_returns(spark: SparkSession, root: str) -> DataFrame:
    return stock.contradicted_returns(Tables(spark, root).rental)


def stock_gaps_by_store(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.stock_gaps_by_store(t.film, t.inventory, t.rental)
