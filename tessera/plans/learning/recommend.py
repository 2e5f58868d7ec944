"""Film recommendations from the rental history of all customers.

Implicit-feedback ALS (alternating least squares, distributed in Spark ML)
learns customer and film factors from rental counts.  Each customer gets the
ten best-scored films they have never rented.  A score is at most the product
of the lengths of both factors, so films are scored in bands of falling length:
every customer against the first band, then each only against bands that can
still beat their tenth best film so far.  The bands left out hold no film of the
answer, so it is the same as with every film scored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import checkpoint_root

BAND_FILMS = 4096
BLOCK_CUSTOMERS = 8192
SCORED_AT_ONCE = 1024
# Scores are 32-bit sums; a bound must not fall below one by rounding.
ROUNDING = 1 + 1e-5


def rental_counts(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """(customer_id, film_id, rentals) for rentals of existing films."""
    return (rental.select("customer_id", "inventory_id")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film.select("film_id"), "film_id")
            .groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("rentals")))


def dense_ids(rows: DataFrame, column: str) -> DataFrame:
    """``column`` and ``dense``, its place among all distinct values.  Sorted ranges
    number their own values and are shifted by the ranges before them."""
    ranges = (rows.select(column).distinct().repartitionByRange(column)
              .withColumn("part", F.spark_partition_id()).checkpoint())
    shifts = ranges.groupBy("part").count().selectExpr("part", "sum(count) over (order by part) - count as shift")
    return (ranges.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy(column)))
            .join(shifts, "part").select(column, (F.col("place") + F.col("shift") - 1).cast("int").alias("dense")))


def train_als(counts: DataFrame, rank: int = 16, max_iter: int = 10, reg: float = 0.05,
              alpha: float = 20.0, seed: int = 3):
    checkpoint_root(counts.sparkSession)
    data = counts.select(F.col("customer_id").cast("int").alias("user"),
                         F.col("film_id").cast("int").alias("item"),
                         F.col("rentals").cast("float").alias("rating"))
    als = ALS(userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=True, rank=rank,
              maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop",
              checkpointInterval=5)
    return als.fit(data)


def in_ranges(rows: DataFrame, size: int, name: str, *order) -> DataFrame:
    """``rows`` with ``name``, the number of their range of about ``size`` rows in ``order``."""
    ranges = max(1, math.ceil(rows.count() / size))
    return rows.repartitionByRange(ranges, *order).withColumn(name, F.spark_partition_id()).checkpoint()


def _factors(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["features"]).to_numpy().reshape(table.num_rows, -1)


def _best_films(k: int):
    """The k best unseen films of one band for each customer of one block, without
    those below the customer's ``floor`` (null: none yet)."""
    def run(customers: pa.Table, films: pa.Table) -> pa.Table:
        found = [(np.empty(0, "int32"), np.empty(0, "int32"), np.empty(0, "float32"))]
        if customers.num_rows and films.num_rows:
            films = films.sort_by("item")
            users, items = customers["user"].to_numpy(), films["item"].to_numpy()
            user_factors, item_factors = _factors(customers), _factors(films)
            floors = pc.fill_null(customers["floor"], -np.inf).to_numpy()
            seen = pc.list_flatten(customers["seen"]).to_numpy()
            column = np.minimum(np.searchsorted(items, seen), len(items) - 1)
            here = items[column] == seen
            row = np.repeat(np.arange(len(users)), pc.list_value_length(customers["seen"]).to_numpy())[here]
            column = column[here]
            for start in range(0, len(users), SCORED_AT_ONCE):
                part = slice(start, start + SCORED_AT_ONCE)
                scores = user_factors[part] @ item_factors.T
                first, last = np.searchsorted(row, (start, start + SCORED_AT_ONCE))
                scores[row[first:last] - start, column[first:last]] = -np.inf
                floor = np.maximum(floors[part], np.finfo("float32").min).astype("float32")
                no_floor = np.isneginf(floors[part])
                if len(items) > k and no_floor.any():
                    floor[no_floor] = np.maximum(floor[no_floor], np.partition(scores[no_floor], -k, axis=1)[:, -k])
                r, c = np.nonzero(scores >= floor[:, None])
                score = scores[r, c]
                best = np.lexsort((c, -score, r))
                best = best[np.arange(len(r)) - np.searchsorted(r, r) < k]
                found.append((users[part][r[best]], items[c[best]], score[best]))
        return pa.table(dict(zip(("user", "item", "score"), map(np.concatenate, zip(*found)))))
    return run


def _best_in_bands(customers: DataFrame, films: DataFrame, k: int) -> DataFrame:
    """The k best unseen films of each customer in each ``band`` they are paired with."""
    blocks = in_ranges(customers, BLOCK_CUSTOMERS, "block", "band", "user")
    cells = blocks.select(F.col("block").alias("of"), F.col("band").alias("at")).distinct()
    block_films = films.join(cells, F.col("band") == F.col("at")).select(
        F.col("of").alias("block"), F.col("at").alias("band"), "item", "features")
    return (blocks.groupBy("block", "band").cogroup(block_films.groupBy("block", "band"))
            .applyInArrow(_best_films(k), "user int, item int, score float"))


def recommend_unseen(model, counts: DataFrame, k: int = 10, band_films: int = BAND_FILMS) -> DataFrame:
    """The k best-scored unseen films per customer: customer_id, rank, film_id, score."""
    checkpoint_root(counts.sparkSession)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)).alias("length")
    films = in_ranges(model.itemFactors.select(F.col("id").alias("item"), "features", length),
                      band_films, "band", F.desc("length"), "item")
    seen = counts.groupBy(F.col("customer_id").cast("int").alias("user")).agg(
        F.collect_list(F.col("film_id").cast("int")).alias("seen"))
    customers = model.userFactors.select(F.col("id").alias("user"), "features", length).join(seen, "user").checkpoint()

    first = _best_in_bands(customers.withColumns({"band": F.lit(0), "floor": F.lit(None).cast("float")}),
                           films, k).checkpoint()
    floors = first.groupBy("user").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
    bands = films.where("band > 0").groupBy("band").agg(F.max("length").alias("longest"))
    can_beat = F.col("floor").isNull() | (F.col("length") * F.col("longest") * ROUNDING >= F.col("floor"))
    more = _best_in_bands(customers.join(floors, "user", "left").join(F.broadcast(bands), can_beat).drop("longest"),
                          films, k)

    ranked = first.unionByName(more).withColumn(
        "rank", F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item"))))
    return ranked.where(F.col("rank") <= k).select(
        F.col("user").cast("long").alias("customer_id"), F.col("rank").cast("int").alias("rank"),
        F.col("item").cast("long").alias("film_id"), F.col("score").cast("double").alias("score"))


def recommend_films(rental: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 10) -> DataFrame:
    """The k best-scored unseen films per customer.  The model works on 32-bit ids,
    so customers and films get dense numbers first, whatever their own ids are."""
    checkpoint_root(rental.sparkSession)
    counts = rental_counts(rental, inventory, film).checkpoint()
    customers = dense_ids(counts, "customer_id").withColumnRenamed("dense", "user").checkpoint()
    films = dense_ids(counts, "film_id").withColumnRenamed("dense", "item").checkpoint()
    numbered = (counts.join(customers, "customer_id").join(films, "film_id")
                .select(F.col("user").alias("customer_id"), F.col("item").alias("film_id"), "rentals").checkpoint())
    best = recommend_unseen(train_als(numbered), numbered, k).toDF("user", "rank", "item", "score")
    return best.join(customers, "user").join(films, "item").select("customer_id", "rank", "film_id", "score")
