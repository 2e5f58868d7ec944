"""Products that are bought together.

A basket is the set of products that one client buys on one day.  Pairs are
formed by joining baskets with themselves.  Products of a large basket are dealt
to tiles, and each pair of tiles is joined under a key of its own, so no task has
to form all pairs of one basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import strip_outer
from tessera.operators.joins import broadcast_if_small
from tessera.sinks.files import stored_once

BASKET = ["client_id", "purchase_date"]
# Products of one basket in a tile, about.
TILE = 200


def products_bought_together(sales: DataFrame, tile: int = TILE) -> DataFrame:
    """Pairs of products that share a basket: ``product_a`` (the smaller text),
    ``product_b``, the ``baskets`` that hold both, and the ``lift``, how many times
    more often that is than if products were bought independently.  Products that
    differ only in case or outer white space are one.

    The baskets are stored before they are joined, so sales are cleaned once and no
    task has to find the distinct products beside its other work."""
    items = stored_once(sales.where("client_id is not null and purchase_date is not null")
                        .select(*BASKET, F.lower(strip_outer("product_name")).alias("product")).distinct(), "baskets")
    sizes = items.groupBy(*BASKET).agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    large = broadcast_if_small(sizes.where("tiles > 1"))
    dealt = (items.join(large, BASKET, "left").fillna(1, ["tiles"])
             .withColumn("own", F.pmod(F.xxhash64("product"), "tiles").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))))
    first = dealt.select(*BASKET, F.col("own").alias("tile_a"), F.col("other").alias("tile_b"), F.col("product").alias("product_a"))
    second = dealt.select(*BASKET, F.col("other").alias("tile_a"), F.col("own").alias("tile_b"), F.col("product").alias("product_b"))
    pairs = (first.join(second, [*BASKET, "tile_a", "tile_b"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    holding = broadcast_if_small(items.groupBy("product").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.join(holding.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(holding.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .crossJoin(F.broadcast(sizes.agg(F.count(F.lit(1)).alias("total"))))
            .select("product_a", "product_b", "baskets",
                    (F.col("baskets").cast("double") * F.col("total") / F.col("n_a") / F.col("n_b")).alias("lift")))
