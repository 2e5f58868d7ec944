"""Predict the ten-year age band of buyers whose profile gives no birth date.

Features are built per client from silver sales with one aggregation (the
product mix over hashed groups of all products, spend and activity), so a client
holding a large share of the sales still costs one partially aggregated row.
A multinomial logistic regression is trained, distributed, on clients whose
gold profile gives a birth date (their band at their latest purchase) and
applied to the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import age_band, age_in_years, strip_outer
from tessera.sinks.files import stored_once

# Every product counts, in one of so many groups by a hash of its name.
PRODUCT_GROUPS = 256
OLDEST_AGE_BAND = 110
BAND_YEARS = 10
# Clients whose features are joined at once, at most about.
CLIENTS_PER_PART = 50_000


def client_features(sales: DataFrame, product_groups: int = PRODUCT_GROUPS) -> tuple[DataFrame, list[str]]:
    """One row per client with purchase behaviour features, and their names."""
    s = (sales.where(F.col("client_id").isNotNull())
         .withColumn("product_group", F.pmod(F.xxhash64(F.lower(strip_outer("product_name"))), F.lit(product_groups))))
    mix_cols = [f"mix_{i}" for i in range(product_groups)]
    mix = (s.groupBy("client_id").pivot("product_group", list(range(product_groups)))
           .agg(F.count(F.lit(1))).na.fill(0).toDF("client_id", *mix_cols))
    totals = (s.groupBy("client_id")
              .agg(F.count(F.lit(1)).alias("purchases"),
                   F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("spend"),
                   F.coalesce(F.avg("price"), F.lit(0)).alias("avg_price"),
                   F.countDistinct("purchase_date").alias("active_days"),
                   F.max("purchase_date").alias("last_purchase")))
    feats = totals.join(mix, "client_id")
    shares = [(F.col(c) / F.col("purchases")).alias(c) for c in mix_cols]
    numeric = ["purchases", "spend", "avg_price", "active_days"]
    feats = feats.select("client_id", "last_purchase", *numeric, *shares)
    return feats, numeric + mix_cols


def labelled_clients(features: DataFrame, gold: DataFrame) -> DataFrame:
    """Clients with a known birth date and their age band at their latest purchase.  A
    birth date that gives an impossible age is left out."""
    births = (gold.where(F.col("client_id").isNotNull() & F.col("birth_date").isNotNull())
              .groupBy("client_id").agg(F.max("birth_date").alias("birth_date")))
    return (features.join(births, "client_id")
            .where(F.col("last_purchase").isNotNull())
            .withColumn("age_band", age_band(age_in_years("birth_date", "last_purchase"), BAND_YEARS))
            .where(F.col("age_band").between(0, OLDEST_AGE_BAND)))


def train_age_model(labelled: DataFrame, feature_cols: list[str]):
    """Multinomial logistic regression on standardised features.  Training is
    a distributed L-BFGS over partial gradient sums; the model holds one
    weight per feature and band, whatever the number of clients.  Bands are
    numbered without gaps, since the model has a class for every number up to
    the largest, and features are not centred, so that zeros take no memory."""
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    model = LogisticRegression(labelCol="label", featuresCol="features", family="multinomial",
                               maxIter=100, regParam=0.1)
    return Pipeline(stages=[assembler, scaler, model]).fit(
        labelled.withColumn("label", (F.col("age_band") / BAND_YEARS).cast("double")))


def predict_age_bands(model, clients: DataFrame) -> DataFrame:
    """Predicted band and the model's confidence in it."""
    scored = model.transform(clients)
    return scored.select(
        "client_id", (F.col("prediction") * BAND_YEARS).cast("int").alias("predicted_age_band"),
        F.array_max(vector_to_array("probability")).alias("confidence"))


def predict_buyer_age_band(sales: DataFrame, customers: DataFrame, gold: DataFrame) -> DataFrame:
    """Predicted age band of every silver customer who has purchases but no
    known birth date."""
    features, cols = client_features(sales)
    features = stored_once(features, "buyer-features")
    # Rows are wide but pack well, so by their packed size too many would share a task.
    spark = sales.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), features.count() // CLIENTS_PER_PART + 1)
    features = features.repartition(parts, "client_id")
    labelled = labelled_clients(features, gold).coalesce(spark.sparkContext.defaultParallelism)
    model = train_age_model(labelled, cols)
    known = gold.where("birth_date is not null").select("client_id")
    wanted = (customers.where(F.col("client_id").isNotNull()).select("client_id").distinct()
              .join(known, "client_id", "left_anti"))
    return predict_age_bands(model, features.join(wanted, "client_id"))
