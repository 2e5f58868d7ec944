"""File sinks for the landing, staging and table layers.

Nothing here deletes or overwrites files: days are replaced by writing new
versions (:mod:`tessera.sinks.versioned`), and tables by writing a new
version folder and turning the table name to it once the write succeeded.
"""

from __future__ import annotations

import os
import re
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import run_folder
from tessera.sinks import versioned

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Avro schema of staged API sales.  Every field of a record is required; the source
# and the day it was requested for stand beside it.
STAGED_SALES_AVRO_SCHEMA = """{
  "type": "record", "name": "StagedSale", "namespace": "tessera.staging",
  "fields": [
    {"name": "page", "type": "int"},
    {"name": "pos", "type": "int"},
    {"name": "client", "type": "string"},
    {"name": "purchase_date", "type": {"type": "int", "logicalType": "date"}},
    {"name": "product", "type": "string"},
    {"name": "price", "type": "int"},
    {"name": "source_id", "type": ["null", "long"]},
    {"name": "sale_date", "type": ["null", "string"]}
  ]
}"""

STAGED_READ_SCHEMA = ("page int, pos int, client string, purchase_date date, product string, "
                      "price int, source_id bigint, sale_date string")
QUARANTINE_READ_SCHEMA = ("page int, pos int, record string, reasons string, "
                          "source_id bigint, sale_date string")


# Avro schema of sales staged from a folder of files.
FOLDER_SALES_AVRO_SCHEMA = """{
  "type": "record", "name": "StagedFolderSale", "namespace": "tessera.staging",
  "fields": [
    {"name": "client", "type": "string"},
    {"name": "purchase_date", "type": {"type": "int", "logicalType": "date"}},
    {"name": "product", "type": "string"},
    {"name": "price", "type": "int"}
  ]
}"""
FOLDER_SALES_READ_SCHEMA = "client string, purchase_date date, product string, price int"
FOLDER_QUARANTINE_READ_SCHEMA = "src_file string, pos int, record string, reasons string"

DAY_KEYS = ["source_id", "sale_date"]
LANDED_READ_SCHEMA = "value string, source_id bigint, sale_date string, page int"


def new_run_id() -> str:
    """Sortable id of one run: UTC time first, then a random suffix."""
    return versioned.new_version()


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, stored in the shared checkpoint folder and read back:
    computed once, whatever is done with them, even if executors are lost."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _folder_name(column: str, value) -> str:
    """``column=value`` as Spark names the folder of a partition."""
    if value is None or value == "":
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    return f"{column}=" + re.sub(r"""[\x01-\x1f"#%'*/:=?\\{}\[\]^\x7f]""", lambda m: f"%{ord(m[0]):02X}", str(value))


def _page_files(folder: str):
    """Writes each page of a task to a file of its own below ``folder``.  A task that
    runs again writes the same files again."""
    def write(pages) -> None:
        for page in pages:
            path = os.path.join(folder, *[_folder_name(c, page[c]) for c in (*DAY_KEYS, "page")])
            os.makedirs(path, exist_ok=True)
            with open(os.path.join(path, "page.json"), "w", encoding="utf-8", newline="") as file:
                file.write((page["value"] or "") + "\n")
    return write


def write_landed_pages(pages: DataFrame, root: str, run_id: str, days: DataFrame | None = None) -> None:
    """Land each page body unchanged as its own file under
    ``data/version=<run>/source_id=/sale_date=/page=``.  ``days`` lists the
    days this run answers for (default: the days with pages); each becomes a
    new version, so a rerun replaces those days (stale pages and all, even
    when it lands no page) and leaves every other day as it was.

    In a mounted folder the tasks write the files themselves: Hadoop starts several
    processes there for every new file, which takes longer than all other steps."""
    target = urlparse(root)
    if target.scheme == "file":
        bodies = pages.select(F.col("body").alias("value"), *DAY_KEYS, "page")
        bodies.foreachPartition(_page_files(f"{unquote(target.path)}/data/version={run_id}"))
        scope = pages if days is None else days
        versioned.record_version(scope.select(*DAY_KEYS).distinct(), root, run_id)
        return
    versioned.write_version(pages.select(F.col("body").alias("value"), *DAY_KEYS, "page"), root,
                            DAY_KEYS, scope=days, version=run_id, fmt="text", extra_partitions=["page"])


def read_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """The pages of the newest run of each day: ``source_id, sale_date, page, body``."""
    raw = versioned.read_newest(spark, root, LANDED_READ_SCHEMA, DAY_KEYS, fmt="text", wholetext=True)
    return raw.select(*DAY_KEYS, "page", F.regexp_replace("value", r"\n$", "").alias("body"))


def landed_days(spark: SparkSession, root: str) -> DataFrame | None:
    """Every day the landing answers for (with or without pages)."""
    newest = versioned.newest_versions(spark, root, DAY_KEYS)
    return None if newest is None else newest.select(*DAY_KEYS)


def write_staged_avro(staged: DataFrame, root: str, days: DataFrame | None = None,
                      version: str | None = None) -> None:
    """Staged records as Avro under the fixed record schema, as a new version
    of the days in ``days`` (default: the days with records)."""
    cols = ["page", "pos", "client", "purchase_date", "product", "price", *DAY_KEYS]
    versioned.write_version(staged.select(*cols), root, DAY_KEYS, scope=days, version=version,
                            fmt=AVRO_FORMAT, key_folders=False, avroSchema=STAGED_SALES_AVRO_SCHEMA)


def read_staged_avro(spark: SparkSession, root: str) -> DataFrame:
    return (versioned.read_newest(spark, root, STAGED_READ_SCHEMA, DAY_KEYS, fmt=AVRO_FORMAT)
            .select("source_id", "sale_date", "page", "pos", "client", "purchase_date", "product", "price"))


def write_quarantine(bad: DataFrame, root: str, days: DataFrame | None = None,
                     version: str | None = None) -> None:
    versioned.write_version(bad, root, DAY_KEYS, scope=days, version=version, fmt="json", key_folders=False)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_newest(spark, root, QUARANTINE_READ_SCHEMA, DAY_KEYS, fmt="json")


def write_staged_folder(staged: DataFrame, root: str) -> None:
    """Sales of a folder of files as Avro, in place of those staged before."""
    versioned.write_version(staged.select("client", "purchase_date", "product", "price"), root, [],
                            fmt=AVRO_FORMAT, avroSchema=FOLDER_SALES_AVRO_SCHEMA)


def read_staged_folder(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_newest(spark, root, FOLDER_SALES_READ_SCHEMA, [], fmt=AVRO_FORMAT)


def write_folder_quarantine(bad: DataFrame, root: str) -> None:
    versioned.write_version(bad, root, [], fmt="json")


def read_folder_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_newest(spark, root, FOLDER_QUARANTINE_READ_SCHEMA, [], fmt="json")


def write_partitioned(df: DataFrame, path: str, column: str, max_records_per_file: int = 5_000_000) -> None:
    """Write a new table (``path`` must not exist) partitioned by ``column``
    (null values get their own partition).  Rows are brought together by value,
    and Spark splits large values and joins small ones at runtime, so files
    have an even size."""
    (df.hint("rebalance", column)
     .write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(column).parquet(path))


def replace_table(spark: SparkSession, df: DataFrame, name: str, root: str,
                  partition_by: str | None = None) -> DataFrame:
    """Replace the table ``name`` with ``df``.

    The rows are written to a new version folder under ``root/name``.  The name is
    a view of one version's files, and it turns to the new version only after the
    write has succeeded, so every validation inside the plan has passed.  A failed
    run leaves the previous version in place, and readers find either the old or
    the new table at any time.  A table that something else made under this name
    is an error and stays as it is.
    """
    path = f"{root.rstrip('/')}/{name.replace('.', '/')}/v-{new_run_id()}"
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        raise ValueError(f"{name} exists and is not a view of stored versions; it is left as it is")
    if partition_by:
        write_partitioned(df, path, partition_by)
    else:
        df.write.mode("errorifexists").parquet(path)
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in df.schema)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")
    return spark.table(name)
