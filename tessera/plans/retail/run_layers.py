"""The retail layer run: bronze → silver → gold tables, then a question to them.

Bronze tables are names over the delivered files, of which no row is copied.
Each further layer is built from the tables of the one before.  A table is
replaced only after its new version has been written completely, so a failed
validation (a required field missing, a birth date that is not a date)
leaves the previous version in place.  Rerunning over the same raw inputs
gives identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.retail import layers, reports
from tessera.sinks.files import replace_table
from tessera.sources import files as sources

# Fields may hold quotes, commas and line breaks, so a file is read as a whole.
CSV_OPTIONS = {"header": "true", "recursiveFileLookup": "true", "pathGlobFilter": "*.csv", "mode": "FAILFAST",
               "multiLine": "true", "escape": '"', "emptyValue": ""}


def _view(spark: SparkSession, name: str, source: str, fields: list[str], condition: str = "true") -> None:
    spark.sql(f"CREATE OR REPLACE VIEW bronze.{name} AS SELECT {', '.join(fields)} FROM bronze.{source} WHERE {condition}")


def _required(table: str, *columns: str) -> list[str]:
    """Fields that fail whoever reads a null in them."""
    return [f"coalesce({c}, raise_error('bronze.{table}: {c} is required')) AS {c}" for c in columns]


def register_bronze(spark: SparkSession, raw_sales: str, customer_dumps: str, user_profiles: str) -> None:
    """Name Parquet files of delivered lines as tables, all text under their source
    names: ``bronze.sales`` has all sales lines, ``bronze.customers`` the newest
    dump and ``bronze.user_profiles`` all profiles."""
    for table, path in (("raw_sales", raw_sales), ("customer_dumps", customer_dumps), ("profile_lines", user_profiles)):
        sources.external_table(spark, f"bronze.{table}", path, "parquet")
    newest = " OR ".join("startswith(src_file, '{}')".format(folder.replace("\\", r"\\").replace("'", r"\'"))
                         for folder in layers.newest_dump_folders(spark.table("bronze.customer_dumps")))
    _view(spark, "sales", "raw_sales", _required("sales", *layers.SALES_COLUMNS))
    _view(spark, "customers", "customer_dumps", [*_required("customers", "Id"), *layers.CUSTOMER_COLUMNS[1:]], newest)
    _view(spark, "user_profiles", "profile_lines", _required("user_profiles", *layers.PROFILE_COLUMNS))


def register_bronze_files(spark: SparkSession, sales_root: str, customers_root: str, profiles_path: str) -> None:
    """The same tables over the raw zones: sales CSV files in one folder per delivery
    day, customer dumps as CSV in one folder per dump date, of which only the
    newest is read, and profiles as JSON Lines.  An empty required field is empty
    text; any other empty field is missing."""
    newest = sources.newest_dated_folder(spark, customers_root, "customers")
    for table, path, columns in (("sales_files", sales_root, layers.SALES_COLUMNS),
                                 ("customer_files", newest, layers.CUSTOMER_COLUMNS)):
        sources.external_table(spark, f"bronze.{table}", path, "csv", sources.text_schema(columns), CSV_OPTIONS)
    sources.external_table(spark, "bronze.profile_files", profiles_path, "json",
                           sources.text_schema(layers.PROFILE_COLUMNS), {"mode": "FAILFAST"})
    _view(spark, "sales", "sales_files", [f"coalesce({c}, '') AS {c}" for c in layers.SALES_COLUMNS])
    _view(spark, "customers", "customer_files",
          ["coalesce(Id, '') AS Id", *[f"nullif({c}, '') AS {c}" for c in layers.CUSTOMER_COLUMNS[1:]]])
    _view(spark, "user_profiles", "profile_files", _required("user_profiles", *layers.PROFILE_COLUMNS))


def build_silver_and_gold(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Build silver and gold tables from the bronze tables.  Returns the sales and
    the gold profiles as written."""
    sales = replace_table(spark, layers.silver_sales(spark.table("bronze.sales")), "silver.sales",
                          warehouse, partition_by="purchase_date")
    customers = replace_table(spark, layers.silver_customers(spark.table("bronze.customers")),
                              "silver.customers", warehouse)
    profiles = replace_table(spark, layers.silver_user_profiles(spark.table("bronze.user_profiles")),
                             "silver.user_profiles", warehouse)
    gold = replace_table(spark, layers.gold_profiles_enriched(customers, profiles),
                         "gold.user_profiles_enriched", warehouse)
    return sales, gold


def run_retail_layers(spark: SparkSession, raw_sales: str, customer_dumps: str, user_profiles: str,
                      warehouse: str) -> DataFrame:
    """Build every layer in order and answer the TV question from the silver and
    gold tables as written."""
    register_bronze(spark, raw_sales, customer_dumps, user_profiles)
    return reports.top_state_for_product(*build_silver_and_gold(spark, warehouse))


def run_retail_layers_from_files(spark: SparkSession, sales_root: str, customers_root: str,
                                 profiles_path: str, warehouse: str) -> DataFrame:
    """Build every layer from the files as delivered, then analyse sales by the
    buyers' state and age."""
    register_bronze_files(spark, sales_root, customers_root, profiles_path)
    return reports.sales_by_state_and_age(*build_silver_and_gold(spark, warehouse))
