"""Append-only tables replaced key by key through versions.

A write adds its rows as a new version (``data/version=<v>/<keys>/...``) and
then records, in a small index, every key it covers, including keys for
which it has no rows.  Readers take the newest version of each key.  So a
rerun replaces exactly the keys it covers (a key rewritten with no rows
disappears), other keys keep their rows, a write that fails before its index
entry is invisible, and no file is ever deleted.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALL = "_all"


def new_version() -> str:
    """Sortable, unique version id: UTC time first, then a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _with_key(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, keys
    return df.withColumn(ALL, F.lit(1)), [ALL]


def write_version(df: DataFrame, root: str, keys: list[str], scope: DataFrame | None = None,
                  version: str | None = None, fmt: str = "parquet",
                  extra_partitions: list[str] | None = None, key_folders: bool = True, **options) -> str:
    """Write ``df`` as a new version of the keys in ``scope`` (default: the
    keys present in ``df``).  ``extra_partitions`` adds partition levels below
    the keys (one folder per value).  Without ``key_folders`` the keys are columns
    of the files, which suits keys with few rows each: the number of files then
    follows the amount of data, not the number of keys.  Returns the version id."""
    version = version or new_version()
    df, key_cols = _with_key(df, keys)
    if not keys:
        # The table as a whole is replaced, also by no rows.
        scope = df.sparkSession.createDataFrame([(1,)], f"{ALL} int")
    elif scope is None:
        scope = df.select(*key_cols).distinct()
    else:
        scope, _ = _with_key(scope.select(*keys).distinct(), keys)
    writer = (df.withColumn("version", F.lit(version)).write.mode("append").format(fmt)
              .partitionBy("version", *(key_cols if key_folders else []), *(extra_partitions or [])))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(f"{root}/data")
    record_version(scope, root, version)
    return version


def record_version(scope: DataFrame, root: str, version: str) -> None:
    """Make the rows written as ``version`` the newest of the keys in ``scope``."""
    scope.withColumn("version", F.lit(version)).write.mode("append").parquet(f"{root}/index")


def newest_versions(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """(keys..., version) of the newest version of every key, or None before
    the first write."""
    try:
        index = spark.read.parquet(f"{root}/index")
    except AnalysisException:
        return None
    key_cols = keys or [ALL]
    return index.groupBy(*key_cols).agg(F.max("version").alias("version"))


def read_version(spark: SparkSession, root: str, version: str, schema: str) -> DataFrame:
    """The rows that one write of a Parquet table added, whether newer ones exist or not."""
    return (spark.read.schema(f"{schema}, version string").option("basePath", f"{root}/data")
            .parquet(f"{root}/data/version={version}").drop("version"))


def read_newest(spark: SparkSession, root: str, schema: str, keys: list[str], fmt: str = "parquet",
                **options) -> DataFrame:
    """Rows of the newest version of every key.  ``schema`` lists the data
    columns and the key (and extra partition) columns with their types.  Only
    folders of versions that are newest for some key are listed and read."""
    key_cols = keys or [ALL]
    full_schema = schema + ", version string" + ("" if keys else f", {ALL} int")
    newest = newest_versions(spark, root, keys)
    reader = spark.read.format(fmt).schema(full_schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    empty = spark.createDataFrame([], schema)
    if newest is None:
        return empty
    live = sorted(row["version"] for row in newest.select("version").distinct().collect())
    try:
        data = reader.option("basePath", f"{root}/data").load(f"{root}/data/version={{{','.join(live)}}}")
    except AnalysisException:
        return empty
    # Null keys have versions too.
    current = newest.select(*[F.col(c).alias(f"_live_{c}") for c in newest.columns])
    is_current = reduce(Column.__and__, [data[c].eqNullSafe(current[f"_live_{c}"]) for c in newest.columns])
    out = data.join(current, is_current, "left_semi").drop("version")
    return out if keys else out.drop(ALL)
