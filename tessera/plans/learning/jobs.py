"""Learning jobs over one data folder: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.catalog import Tables
from tessera.plans.learning import buyer_age, forecast, recommend
from tessera.plans.retail import layers


def predict_buyer_age_band(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sales = layers.silver_sales(layers.bronze_sales(t.raw_sales))
    customers = layers.silver_customers(layers.bronze_customers(t.customer_dumps))
    profiles = layers.silver_user_profiles(layers.bronze_profiles(t.user_profiles))
    gold = layers.gold_profiles_enriched(customers, profiles)
    return buyer_age.predict_buyer_age_band(sales, customers, gold)


def recommend_films(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recommend.recommend_films(t.rental, t.inventory, t.film)


def forecast_category_rentals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecast.forecast_category_rentals(t.rental, t.inventory, t.film_category)
