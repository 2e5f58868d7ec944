"""Access to the input tables of one data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Tables are read lazily, so a job only scans what it uses, and Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Tables whose rows carry the per-row work (cleaning, parsing, joins).  When
# one of them arrives in fewer splits than the cluster has cores (a single
# large row group, a few big files), it is spread round-robin first, so the
# CPU-heavy stages after the scan use every core.  A large table is read in
# many splits and is left as it is.
FACT_TABLES = {"raw_sales", "customer_dumps", "api_sale_pages", "rental", "payment"}


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Round-robin ``df`` into ``min_partitions`` when it has fewer."""
    if df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df


class Tables:
    """Lazy, per-folder table reader: ``Tables(spark, root).raw_sales``."""

    def __init__(self, spark: SparkSession, root: str, spread_facts: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spread_facts = spread_facts
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.parquet(self.path(name))
            if self.spread_facts and name in FACT_TABLES:
                df = spread(df, self.spark.sparkContext.defaultParallelism)
            self._cache[name] = df
        return self._cache[name]

    def derived(self, name: str, build) -> DataFrame:
        """A DataFrame built once per reader from its tables (``build(self)``),
        so a job that needs it twice plans it once."""
        key = f"derived:{name}"
        if key not in self._cache:
            self._cache[key] = build(self)
        return self._cache[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
