"""Film-rental analytics.

``rental`` and ``payment`` are the fact tables; films, copies, actors and
categories are dimensions linked through the ``film_actor`` and
``film_category`` bridges.  Facts are reduced to one row per copy or film
before any bridge is joined, so a rental is never multiplied by its cast size
inside a shuffle; the bridge multiplicity is applied to the reduced counts,
which gives the same totals as the row-level joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.cleaning import utc_month
from tessera.operators.joins import broadcast_if_small
from tessera.operators.ranking import top_k_per_group

MONEY = "decimal(38,2)"
DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000
# Distinct-count sketches that one task holds, about.
SKETCHES_PER_TASK = 10_000


def _count() -> Column:
    return F.count(F.lit(1))


def _money_sum(c) -> Column:
    return F.sum(c).cast(MONEY)


def _paid_by_rental(payment: DataFrame) -> DataFrame:
    """Payments reduced to one row per rental id (null ids never match)."""
    return (payment.where(F.col("rental_id").isNotNull()).groupBy("rental_id")
            .agg(F.sum("amount").alias("amount"), _count().alias("payments")))


def _bridge_multiplicity(bridge: DataFrame, *keys: str) -> DataFrame:
    """Bridge rows reduced to distinct pairs with how often each occurs."""
    return bridge.groupBy(*keys).agg(_count().alias("m"))


def _rentals_per_film(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Rental count per existing film (rental ⋈ inventory ⋈ film)."""
    per_copy = rental.groupBy("inventory_id").agg(_count().alias("rentals"))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("rentals").alias("rentals")))
    return per_film.join(film.select("film_id"), "film_id")


def _revenue_per_film(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                      payment: DataFrame) -> DataFrame:
    """Per existing film: payment total, joined payment rows, and rentals that
    have at least one payment."""
    paid = _paid_by_rental(payment).join(rental.select("rental_id", "inventory_id"), "rental_id")
    per_copy = (paid.groupBy("inventory_id")
                .agg(F.sum("amount").alias("revenue"), F.sum("payments").alias("payments"),
                     _count().alias("paid_rentals")))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id")
                .agg(F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"),
                     F.sum("paid_rentals").alias("paid_rentals")))
    return per_film.join(film.select("film_id"), "film_id")


def _actor_name() -> Column:
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("actor")


# --- the original five questions ---------------------------------------------

def films_per_category(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Film count per category, largest first (ties to the smaller id); a
    repeated bridge row counts twice and categories without films are left out."""
    cats = broadcast_if_small(category.select("category_id", F.col("name").alias("category_name")))
    return (film_category.select("film_id", "category_id")
            .join(film.select("film_id"), "film_id")
            .groupBy("category_id").agg(_count().alias("films"))
            .join(cats, "category_id")
            .select("category_id", "category_name", "films")
            .orderBy(F.desc("films"), F.asc("category_id")))


def top_actors_by_rentals(actor, film_actor, film, inventory, rental, k: int = 10) -> DataFrame:
    """The k actors whose films were rented most often."""
    per_film = _rentals_per_film(rental, inventory, film)
    per_actor = (film_actor.select("actor_id", "film_id").join(per_film, "film_id")
                 .groupBy("actor_id").agg(F.sum("rentals").alias("rentals")))
    return (per_actor.join(actor, "actor_id")
            .select("actor_id", _actor_name(), "rentals")
            .orderBy(F.desc("rentals"), F.asc("actor_id")).limit(k))


def top_actors_by_revenue(actor, film_actor, film, inventory, rental, payment, k: int = 10) -> DataFrame:
    """The k actors whose films earned the most; a payment counts in full for
    every actor of its film."""
    per_film = _revenue_per_film(rental, inventory, film, payment)
    per_actor = (film_actor.select("actor_id", "film_id").join(per_film, "film_id")
                 .groupBy("actor_id").agg(_money_sum("revenue").alias("revenue")))
    return (per_actor.join(actor, "actor_id")
            .select("actor_id", "first_name", "last_name", "revenue")
            .orderBy(F.desc("revenue"), F.asc("actor_id")).limit(k))


def revenue_by_category(film, film_category, category, inventory, rental, payment) -> DataFrame:
    """Per category: payment revenue, joined payment rows and distinct rentals."""
    per_film = _revenue_per_film(rental, inventory, film, payment)
    pairs = _bridge_multiplicity(film_category, "film_id", "category_id")
    cats = broadcast_if_small(category.select("category_id", F.col("name").alias("category_name")))
    return (pairs.join(per_film, "film_id")
            .groupBy("category_id")
            .agg(_money_sum(F.col("revenue") * F.col("m")).alias("revenue"),
                 F.sum(F.col("payments") * F.col("m")).cast("long").alias("payments"),
                 F.sum("paid_rentals").cast("long").alias("rentals"))
            .join(cats, "category_id")
            .select("category_id", "category_name", "revenue", "payments", "rentals"))


def top_category_by_revenue(film, film_category, category, inventory, rental, payment) -> DataFrame:
    """The category with the largest payment revenue (ties to the smaller id)."""
    return (revenue_by_category(film, film_category, category, inventory, rental, payment)
            .select("category_id", "category_name", "revenue")
            .orderBy(F.desc("revenue"), F.asc("category_id")).limit(1))


def films_without_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Titles of films with no copy, one row per film (titles not deduplicated)."""
    return film.join(inventory.select("film_id"), "film_id", "left_anti").select("title")


def top_actors_in_category(actor, film_actor, film, film_category, category,
                           category_name: str = "Children", k: int = 3) -> DataFrame:
    """The k actors appearing most often in films of one category (matched by
    exact name); repeated bridge rows count each time."""
    cats = category.where(F.col("name") == F.lit(category_name)).select("category_id")
    films = (film_category.join(broadcast_if_small(cats), "category_id")
             .groupBy("film_id").agg(_count().alias("m"))
             .join(film.select("film_id"), "film_id"))
    per_actor = (film_actor.select("actor_id", "film_id").join(films, "film_id")
                 .groupBy("actor_id").agg(F.sum("m").alias("films")))
    return (per_actor.join(actor, "actor_id")
            .select("actor_id", _actor_name(), F.col("films").cast("long").alias("films"))
            .orderBy(F.desc("films"), F.asc("actor_id")).limit(k))


# --- completeness and orphan checks -------------------------------------------

def rentals_without_payment(rental: DataFrame, payment: DataFrame) -> DataFrame:
    paid = payment.where(F.col("rental_id").isNotNull()).select("rental_id")
    return (rental.join(paid, "rental_id", "left_anti")
            .select("rental_id", "rental_date", "inventory_id", "customer_id"))


def unmatched_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Payments with a null rental id or one that matches no rental."""
    return (payment.join(rental.select("rental_id"), "rental_id", "left_anti")
            .select("payment_id", "rental_id", "amount", "payment_date",
                    F.when(F.col("rental_id").isNull(), "no_rental_id")
                    .otherwise("unknown_rental").alias("reason")))


def copies_never_rented(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    return (inventory.join(rental.select("inventory_id"), "inventory_id", "left_anti")
            .select("inventory_id", "film_id", "store_id"))


# --- further reports ------------------------------------------------------------

def rentals_by_store_and_month(rental, inventory, payment) -> DataFrame:
    """Rentals, distinct customers and payment revenue per store and month."""
    paid = _paid_by_rental(payment).select("rental_id", "amount")
    rentals = (rental.select("rental_id", "inventory_id", "customer_id",
                             utc_month("rental_date").alias("month"))
               .join(inventory.select("inventory_id", "store_id"), "inventory_id")
               .join(paid, "rental_id", "left"))
    return (rentals.groupBy("store_id", "month")
            .agg(_count().alias("rentals"), F.countDistinct("customer_id").alias("customers"),
                 F.coalesce(_money_sum("amount"), F.lit(0).cast(MONEY)).alias("revenue")))


def overdue_rentals(rental, inventory, film) -> DataFrame:
    """Rentals returned after the film's rental duration, or not returned."""
    allowed = F.unix_micros("rental_date") + F.col("rental_duration").cast("long") * DAY_MICROS
    late_micros = F.unix_micros("return_date") - allowed
    return (rental.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film.select("film_id", "rental_duration"), "film_id")
            .where(F.col("return_date").isNull() | (late_micros > 0))
            .select("rental_id", "film_id", "customer_id", "rental_date", "return_date",
                    F.floor(late_micros / DAY_MICROS).cast("int").alias("days_late")))


def top_films_per_category(film, film_category, category, inventory, rental, k: int = 3) -> DataFrame:
    """The k most rented films of each category (ties to the smaller film id).
    Ranking is two-level, so a category holding most films is still ranked
    across many tasks."""
    per_film = _rentals_per_film(rental, inventory, film)
    pairs = _bridge_multiplicity(film_category, "film_id", "category_id")
    cats = broadcast_if_small(category.select("category_id"))
    scored = (pairs.join(cats, "category_id").join(per_film, "film_id")
              .select("category_id", "film_id", (F.col("rentals") * F.col("m")).cast("long").alias("rentals")))
    top = top_k_per_group(scored, ["category_id"], [F.desc("rentals"), F.asc("film_id")], k,
                          spread_col="film_id")
    return (top.join(film.select("film_id", "title"), "film_id")
            .select("category_id", F.col("rank").cast("int").alias("rank"), "film_id", "title", "rentals"))


def _pair_counts(cast: DataFrame) -> DataFrame:
    a = cast.select(F.col("film_id"), F.col("actor_id").alias("actor_a"))
    b = cast.select(F.col("film_id"), F.col("actor_id").alias("actor_b"))
    return (a.join(b, "film_id").where(F.col("actor_a") < F.col("actor_b"))
            .groupBy("actor_a", "actor_b").agg(_count().alias("films")))


def _top_pairs(cast: DataFrame, k: int) -> DataFrame:
    return _pair_counts(cast).orderBy(F.desc("films"), F.asc("actor_a"), F.asc("actor_b")).limit(k)


def top_costar_pairs(film_actor: DataFrame, actor: DataFrame, k: int = 10,
                     seed_actors: int = 500) -> DataFrame:
    """The k actor pairs sharing the most films (ties by actor ids), exactly.

    A pair's count is at most the film count of each of its actors.  So pairs
    are counted among the ``seed_actors`` actors with the most films, and the
    answer is exact once every actor left out has fewer films than the k-th
    pair shares.  Until then the number of actors is doubled.
    """
    cast = film_actor.select("actor_id", "film_id").distinct()
    degree = cast.groupBy("actor_id").agg(_count().alias("films"))
    while True:
        busiest = degree.orderBy(F.desc("films"), F.asc("actor_id")).limit(seed_actors)
        top = _top_pairs(cast.join(busiest, "actor_id", "left_semi"), k)
        found = top.collect()
        left_out = degree.join(busiest, "actor_id", "left_anti").agg(F.max("films")).first()[0]
        if left_out is None or (len(found) == k and left_out < found[-1].films):
            break
        seed_actors *= 2
    top = cast.sparkSession.createDataFrame(found, top.schema)
    names = actor.select("actor_id", _actor_name())
    na = names.select(F.col("actor_id").alias("actor_a"), F.col("actor").alias("name_a"))
    nb = names.select(F.col("actor_id").alias("actor_b"), F.col("actor").alias("name_b"))
    return (top.join(na, "actor_a", "left").join(nb, "actor_b", "left")
            .select("actor_a", "actor_b", "name_a", "name_b", "films"))


def revenue_by_category_and_month(film, film_category, category, inventory, rental, payment) -> DataFrame:
    """Monthly payment revenue per category with a running total over months."""
    paid = (payment.where(F.col("rental_id").isNotNull())
            .groupBy("rental_id", utc_month("payment_date").alias("month"))
            .agg(F.sum("amount").alias("amount")))
    per_film = (paid.join(rental.select("rental_id", "inventory_id"), "rental_id")
                .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id", "month").agg(F.sum("amount").alias("amount"))
                .join(film.select("film_id"), "film_id"))
    pairs = _bridge_multiplicity(film_category, "film_id", "category_id")
    cats = broadcast_if_small(category.select("category_id"))
    monthly = (pairs.join(cats, "category_id").join(per_film, "film_id")
               .groupBy("category_id", "month")
               .agg(_money_sum(F.col("amount") * F.col("m")).alias("revenue")))
    w = Window.partitionBy("category_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_revenue", F.sum("revenue").over(w).cast(MONEY))


def top_renting_customers(rental: DataFrame, payment: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most rentals, with their payment total."""
    top = (rental.groupBy("customer_id").agg(_count().alias("rentals"))
           .orderBy(F.desc("rentals"), F.asc("customer_id")).limit(k))
    paid = payment.groupBy("customer_id").agg(_money_sum("amount").alias("paid"))
    return (top.join(paid, "customer_id", "left")
            .select("customer_id", "rentals", F.coalesce("paid", F.lit(0).cast(MONEY)).alias("paid")))


def rental_length_by_category(rental, inventory, film, film_category, category) -> DataFrame:
    """Average and longest rental duration in hours per category, over
    returned rentals."""
    hours = (F.unix_micros("return_date") - F.unix_micros("rental_date")) / HOUR_MICROS
    per_film = (rental.where(F.col("return_date").isNotNull())
                .select("inventory_id", hours.alias("hours"))
                .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id")
                .agg(_count().alias("n"), F.sum("hours").alias("total"), F.max("hours").alias("longest"))
                .join(film.select("film_id"), "film_id"))
    pairs = _bridge_multiplicity(film_category, "film_id", "category_id")
    cats = broadcast_if_small(category.select("category_id"))
    return (pairs.join(cats, "category_id").join(per_film, "film_id")
            .groupBy("category_id")
            .agg(F.sum(F.col("n") * F.col("m")).cast("long").alias("rentals"),
                 F.sum(F.col("total") * F.col("m")).alias("total"),
                 F.max("longest").alias("max_hours"))
            .select("category_id", "rentals", (F.col("total") / F.col("rentals")).alias("avg_hours"),
                    "max_hours"))


def actor_category_spread(actor, film_actor, film_category) -> DataFrame:
    """Per actor: distinct films, distinct categories reached and the category
    with most distinct films (ties to the smaller id)."""
    cast = film_actor.select("actor_id", "film_id").distinct()
    genres = film_category.select("film_id", "category_id").distinct()
    films = cast.groupBy("actor_id").agg(_count().alias("films"))
    per_cat = (cast.join(genres, "film_id").groupBy("actor_id", "category_id")
               .agg(_count().alias("n")))
    cats = (per_cat.groupBy("actor_id")
            .agg(_count().alias("categories"),
                 F.min_by("category_id", F.struct(-F.col("n"), F.col("category_id"))).alias("top_category")))
    return (actor.select("actor_id").join(films, "actor_id", "left").join(cats, "actor_id", "left")
            .select("actor_id", F.coalesce("films", F.lit(0)).cast("long").alias("films"),
                    F.coalesce("categories", F.lit(0)).cast("long").alias("categories"),
                    "top_category"))


def revenue_by_rating(film, inventory, rental, payment) -> DataFrame:
    """Rentals and payment revenue per film rating (null rating a group)."""
    paid = _paid_by_rental(payment).select("rental_id", "amount")
    per_copy = (rental.select("rental_id", "inventory_id").join(paid, "rental_id", "left")
                .groupBy("inventory_id").agg(_count().alias("rentals"), F.sum("amount").alias("amount")))
    per_rating = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                  .join(film.select("film_id", "rating"), "film_id")
                  .groupBy("rating")
                  .agg(F.sum("rentals").cast("long").alias("rentals"),
                       F.coalesce(_money_sum("amount"), F.lit(0).cast(MONEY)).alias("revenue")))
    return per_rating.withColumn("avg_per_rental",
                                 (F.col("revenue").cast("double") / F.col("rentals")))


def store_copies_by_category(inventory, film_category, rental) -> DataFrame:
    """Copies per store and category, and how many were ever rented."""
    rented = rental.select("inventory_id").distinct().withColumn("rented", F.lit(1))
    genres = film_category.select("film_id", "category_id").distinct()
    return (inventory.select("inventory_id", "film_id", "store_id")
            .join(rented, "inventory_id", "left")
            .join(genres, "film_id")
            .groupBy("store_id", "category_id")
            .agg(_count().alias("copies"), F.count("rented").alias("rented_copies")))


def approx_distinct_renters_by_film(rental: DataFrame, inventory: DataFrame,
                                    rsd: float = 0.01) -> DataFrame:
    """Exact rentals and estimated distinct renters (HyperLogLog++) per film.

    A film's sketch takes 13 KB, however few its rentals are.  Rentals are dealt by
    film first, so each sketch is in one task only, and no task has too many."""
    films = inventory.select("film_id").distinct().count()
    tasks = max(inventory.sparkSession.sparkContext.defaultParallelism, films // SKETCHES_PER_TASK + 1)
    per_film = (rental.select("inventory_id", "customer_id")
                .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .repartition(tasks, "film_id").groupBy("film_id")
                .agg(_count().alias("rentals"),
                     F.approx_count_distinct("customer_id", rsd).alias("estimate")))
    return per_film.select("film_id", "rentals",
                           F.least(F.col("rentals"), F.greatest(F.lit(1), F.col("estimate"))).alias("renters"))


def returning_renters_by_month(rental: DataFrame) -> DataFrame:
    """Per rental month (UTC): distinct renters, first-time renters and
    renters who rented in an earlier month."""
    months = rental.select("customer_id", utc_month("rental_date").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    return (months.join(first, "customer_id").groupBy("month")
            .agg(_count().alias("renters"),
                 F.count_if(F.col("month") == F.col("first_month")).alias("new_renters"),
                 F.count_if(F.col("month") != F.col("first_month")).alias("returning_renters")))


def category_affinity_by_store(rental: DataFrame, inventory: DataFrame, film_category: DataFrame) -> DataFrame:
    """Per store and category: rentals, the category's share of the store's
    rentals, its share chain-wide, and their ratio (above 1 means the store
    rents the category more than the chain does).  A film in two categories
    counts for both."""
    per_copy = rental.groupBy("inventory_id").agg(_count().alias("n"))
    per_store_film = (per_copy.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
                      .groupBy("store_id", "film_id").agg(F.sum("n").alias("n")))
    genres = film_category.select("film_id", "category_id").distinct()
    cells = (per_store_film.join(genres, "film_id").groupBy("store_id", "category_id")
             .agg(F.sum("n").cast("long").alias("rentals")))
    store_total = Window.partitionBy("store_id")
    category_total = Window.partitionBy("category_id")
    everything = Window.partitionBy()
    with_shares = cells.select(
        "store_id", "category_id", "rentals",
        (F.col("rentals") / F.sum("rentals").over(store_total)).alias("store_share"),
        (F.sum("rentals").over(category_total) / F.sum("rentals").over(everything)).alias("chain_share"))
    return with_shares.withColumn("affinity", F.col("store_share") / F.col("chain_share"))


def late_returns_by_customer(rental, inventory, film, k: int = 10) -> DataFrame:
    """The k customers with the most overdue days over returned rentals, with
    how many rentals they returned late and how many they still hold
    (ties to the smaller customer id)."""
    overdue = overdue_rentals(rental, inventory, film)
    per_customer = (overdue.groupBy("customer_id")
                    .agg(F.count(F.col("days_late")).alias("late_returns"),
                         F.coalesce(F.sum("days_late"), F.lit(0)).cast("long").alias("days_late"),
                         F.count_if(F.col("return_date").isNull()).alias("open_rentals")))
    return (per_customer.orderBy(F.desc("days_late"), F.asc("customer_id")).limit(k)
            .select("customer_id", "late_returns", "days_late", "open_rentals"))
