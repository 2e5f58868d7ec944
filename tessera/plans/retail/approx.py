"""Approximate and sampled views of silver sales.

These are the bounded-memory answers a team uses on the full history:
quantile sketches per product, heavy-hitter detection with a frequent-items
summary, and a seeded stratified sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.config import checkpoint_root
from tessera.operators.joins import broadcast_if_small

QUANTILES = [0.5, 0.9, 0.99]


def approx_price_quantiles_by_product(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact row count and approximate median, 90th and 99th percentile price
    per product.  ``percentile_approx`` keeps a mergeable Greenwald-Khanna
    summary per product (rank error at most n / accuracy) and returns values
    that occur in the data."""
    q = F.percentile_approx("price", QUANTILES, accuracy)
    return (sales.where(F.col("price").isNotNull())
            .groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("product_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_heavy_clients(sales: DataFrame, min_share: float = 0.01,
                         candidate_support: float = 0.005) -> DataFrame:
    """Clients holding at least ``min_share`` of the sales rows.

    A frequent-items summary (one pass, bounded memory per task) proposes
    every client above ``candidate_support``; there are at most
    ``1 / candidate_support`` candidates, so they can be broadcast and counted
    exactly in a second pass.  Clients below the support are never returned.
    """
    rows = sales.where(F.col("client_id").isNotNull()).select("client_id")
    total = rows.count()
    if total == 0:
        return rows.select("client_id", F.lit(0).cast("long").alias("sales"),
                           F.lit(0.0).alias("share")).limit(0)
    candidates = rows.stat.freqItems(["client_id"], candidate_support).first()[0]
    spark = sales.sparkSession
    cand = spark.createDataFrame([(int(c),) for c in candidates if c is not None], "client_id long")
    counted = (rows.join(broadcast_if_small(cand, int(1 / candidate_support) + 1), "client_id")
               .groupBy("client_id").agg(F.count(F.lit(1)).alias("sales")))
    return (counted.where(F.col("sales") >= F.lit(min_share * total))
            .select("client_id", "sales", (F.col("sales") / F.lit(total)).alias("share")))


def row_draw(seed: int = 7) -> Column:
    """A number from 0 to 1 for each row of a file scan.  It follows from the seed,
    the file's name and the row's place in it, however the scan is split."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return F.pmod(place, F.lit(2**53)) / F.lit(float(2**53))


def sample_sales_by_product(sales: DataFrame, fraction: float = 0.01, min_group: int = 100) -> DataFrame:
    """A stratified Bernoulli sample of about ``fraction`` of the rows of every
    product, plus, for products with at least ``min_group`` rows, the row with
    the smallest draw, so no such product is left without a row.

    ``sales`` carries each row's ``draw`` (see :func:`row_draw`).  Rows are picked
    where they are read, so no product's rows are ever gathered in one task.
    """
    checkpoint_root(sales.sparkSession)
    named = sales.where(F.col("product_name").isNotNull())
    unpicked = (named.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"), F.min("draw").alias("draw"))
                .where((F.col("n") >= min_group) & (F.col("draw") >= fraction)).select("product_name", "draw").checkpoint())
    least = named.where(F.col("draw") >= fraction).join(broadcast_if_small(unpicked), ["product_name", "draw"])
    columns = ["client_id", "purchase_date", "product_name", "price"]
    return named.where(F.col("draw") < fraction).select(*columns).union(least.select(*columns))
