"""Silver sales that can take a delivery again.

A corrected delivery replaces all that its folders delivered before, whatever
the purchase dates, and leaves rows of other folders alone.  The table is
partitioned by purchase date, so an index remembers which dates each folder
touched, and a redelivery rewrites just those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import path_segment_after
from tessera.plans.retail import layers
from tessera.sinks import versioned
from tessera.sinks.files import stored_once

SALES_SCHEMA = "client_id bigint, product_name string, price bigint, folder string, purchase_date date"
DATES_SCHEMA = "purchase_date date, folder string"


def load_deliveries(spark: SparkSession, raw_sales: DataFrame, root: str) -> DataFrame:
    """Load the folders of ``raw_sales`` into the sales table under ``root``, in place
    of what they delivered before, and return the table.

    ``raw_sales`` needs the four sales columns and ``src_file``, which names the
    folder behind ``sales/``.  Loading a delivery again changes nothing.  A run that
    stopped half-way is repaired by the next load of its folders: the index learns
    of new dates before the table does."""
    folder = path_segment_after("src_file", "sales").alias("folder")
    lines = raw_sales.select(*layers.SALES_COLUMNS, folder)
    rows = stored_once(layers.silver_sales(lines, keep=("folder",)), "delivered-sales")
    folders = F.broadcast(rows.select("folder").distinct())
    now = rows.select("folder", "purchase_date").distinct()
    before = versioned.read_newest(spark, f"{root}/dates", DATES_SCHEMA, ["folder"]).join(folders, "folder", "left_semi")
    touched = stored_once(now.unionByName(before).distinct(), "touched-dates")
    versioned.write_version(touched.repartition("folder"), f"{root}/dates", ["folder"])
    dates = [row["purchase_date"] for row in touched.select("purchase_date").distinct().collect()]
    touches = F.col("purchase_date").isin([date for date in dates if date])
    if None in dates:
        touches = touches | F.col("purchase_date").isNull()
    others = (versioned.read_newest(spark, f"{root}/sales", SALES_SCHEMA, ["purchase_date"])
              .where(touches).join(folders, "folder", "left_anti"))
    versioned.write_version(others.unionByName(rows).hint("rebalance", "purchase_date"), f"{root}/sales",
                            ["purchase_date"], scope=touched)
    versioned.write_version(now.repartition("folder"), f"{root}/dates", ["folder"])
    return delivered_sales(spark, root)


def delivered_sales(spark: SparkSession, root: str) -> DataFrame:
    """The silver sales of all deliveries."""
    return (versioned.read_newest(spark, f"{root}/sales", SALES_SCHEMA, ["purchase_date"])
            .select("client_id", "purchase_date", "product_name", "price"))
