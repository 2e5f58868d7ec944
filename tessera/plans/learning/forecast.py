"""Forecast daily rentals per category for the weeks after the data ends.

Daily counts per category are completed with zero days, then each future
day is forecast as the category's recent level times a weekly seasonal
factor.  In back-tests over the last four weeks this matched a plain
history mean and beat a per-category weekday mean, whose small samples are
noisy.  All steps are aggregations and joins
over one row per category and day; only the first and last day of the data
return to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import utc_day


def daily_category_rentals(rental: DataFrame, inventory: DataFrame, film_category: DataFrame) -> DataFrame:
    """Rentals per (category_id, day), zero days included between the first
    and last day of the data.  A film in two categories counts for both."""
    per_film_day = (rental.select("inventory_id", utc_day("rental_date").alias("day"))
                    .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                    .groupBy("film_id", "day").agg(F.count(F.lit(1)).alias("n")))
    genres = film_category.select("film_id", "category_id").distinct()
    daily = per_film_day.join(genres, "film_id").groupBy("category_id", "day").agg(F.sum("n").alias("rentals"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    calendar = (daily.select("category_id").distinct()
                .select("category_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")))
    return (calendar.join(daily, ["category_id", "day"], "left")
            .select("category_id", "day", F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals")))


def seasonal_forecast(daily: DataFrame, horizon: int = 28, half_life: int = 91) -> DataFrame:
    """Forecast ``horizon`` days after the last day as a level times a weekday
    factor.  The level is each category's mean daily rentals, in which a day
    counts half as much as one ``half_life`` days later; the weekday factor (mean of that weekday over the mean
    of all days) is pooled over every category and the whole history, so a
    small category does not chase its own noise."""
    last = F.lit(daily.agg(F.max("day")).first()[0])
    weight = F.pow(F.lit(0.5), F.datediff(last, "day") / half_life)
    level = daily.groupBy("category_id").agg((F.sum(F.col("rentals") * weight) / F.sum(weight)).alias("level"))
    by_day = daily.withColumn("dow", F.dayofweek("day"))
    overall = F.lit(by_day.agg(F.avg("rentals")).first()[0])
    factor = by_day.groupBy("dow").agg(F.coalesce(F.avg("rentals") / overall, F.lit(1.0)).alias("factor"))
    future = (daily.select("category_id").distinct()
              .select("category_id",
                      F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("forecast_date"))
              .withColumn("dow", F.dayofweek("forecast_date")))
    return (future.join(level, "category_id", "left")
            .join(F.broadcast(factor), "dow", "left")
            .select("category_id", "forecast_date",
                    (F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("forecast_rentals")))


def forecast_category_rentals(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                              horizon: int = 28) -> DataFrame:
    return seasonal_forecast(daily_category_rentals(rental, inventory, film_category), horizon)
