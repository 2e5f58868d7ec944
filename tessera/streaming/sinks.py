"""Idempotent sinks for streaming aggregates.

Aggregates in ``update`` mode emit the full current value of every group that
changed in a micro-batch.  ``upsert_keys`` replaces those groups in a
versioned table (:mod:`tessera.sinks.versioned`): the groups of every
partition key the batch touches are rewritten as a new version of that key.
Replaying a micro-batch writes the same values again as a newer version, so
the table never double-counts, and no file is ever overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sinks import versioned

# About how many changed rows share a file.
ROWS_PER_FILE = 500_000


def upsert_keys(batch: DataFrame, root: str, keys: list[str], partition_key: str, schema: str) -> str | None:
    """Replace the rows of ``batch``'s keys (matched null-safely) in the table
    at ``root``, whose versions are kept per ``partition_key``.

    ``batch`` is computed once.  Returns the version written, which holds all rows
    of every partition key in ``batch``, or None when ``batch`` is empty."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        rows = batch.count()
        if rows == 0:
            return None
        touched = batch.select(partition_key).distinct().persist()
        values = [row[0] for row in touched.collect()]
        # Named values let the read skip the folders of all other partition keys.
        current = versioned.read_newest(spark, root, schema, [partition_key]).where(F.col(partition_key).isin(values))
        # The batch stands in this plan once: Spark would compute a second mention anew.
        both = (current.withColumn("_new", F.lit(False))
                .unionByName(batch.select(*current.columns).withColumn("_new", F.lit(True))))
        merged = (both.withColumn("_replaced", F.max("_new").over(Window.partitionBy(*keys)))
                  .where(F.col("_new") == F.col("_replaced")).drop("_new", "_replaced"))
        # A folder gets files by its number of rows, not one from every task.
        parts = rows // (len(values) * ROWS_PER_FILE) + 1
        merged = merged.repartition(partition_key, F.pmod(F.xxhash64(*keys), F.lit(parts)))
        version = versioned.write_version(merged, root, [partition_key], scope=touched)
        touched.unpersist()
        return version
    finally:
        batch.unpersist()


def replace_whole(batch: DataFrame, root: str) -> None:
    """Write a small result table (``complete`` mode output) as a new version."""
    versioned.write_version(batch, root, [])
