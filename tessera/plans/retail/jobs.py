"""Retail jobs over one data folder: each takes ``(spark, root)`` and returns
a lazy DataFrame built from the raw inputs through the layers it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.catalog import Tables
from tessera.config import run_folder
from tessera.sinks.files import replace_table
from tessera.plans.retail import approx, baskets, identity, layers, quality, recipients, reports, run_layers, snapshots


def _sales(t: Tables) -> DataFrame:
    """Silver sales for analysis.  The required-field check of bronze runs
    when the layers are built (``silver_sales``, ``run_retail_layers``);
    leaving it out here lets filters such as ``product_name = 'TV'`` reach
    the Parquet scan."""
    return t.derived("silver_sales", lambda t: layers.silver_sales(t.raw_sales))


def _customers(t: Tables) -> DataFrame:
    return t.derived("silver_customers",
                     lambda t: layers.silver_customers(layers.bronze_customers(t.customer_dumps)))


def _profiles(t: Tables) -> DataFrame:
    return t.derived("silver_user_profiles",
                     lambda t: layers.silver_user_profiles(layers.bronze_profiles(t.user_profiles)))


def _gold(t: Tables) -> DataFrame:
    return t.derived("gold", lambda t: layers.gold_profiles_enriched(_customers(t), _profiles(t)))


def _stored(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Replace the table ``name`` with ``df`` and return the table's rows."""
    return replace_table(spark, df, name, run_folder(spark, "warehouse"), partition_by).select(df.columns)


# --- layers -------------------------------------------------------------------

def register_bronze_tables(spark: SparkSession, root: str) -> DataFrame:
    """Name the delivered files as tables without copying them, and return bronze sales.

    ``bronze.sales`` and ``bronze.user_profiles`` show all lines,
    ``bronze.customers`` the newest dump, all as text under their source names."""
    t = Tables(spark, root)
    run_layers.register_bronze(spark, *[t.path(name) for name in ("raw_sales", "customer_dumps", "user_profiles")])
    return spark.table("bronze.sales")


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``silver.sales``, partitioned by purchase date, and report its null
    counts in ``silver.sales_null_counts``."""
    sales = _stored(spark, layers.silver_sales(layers.bronze_sales(Tables(spark, root).raw_sales)),
                    "silver.sales", partition_by="purchase_date")
    _stored(spark, quality.null_counts(sales, ["client_id", "purchase_date", "price"]), "silver.sales_null_counts")
    return sales


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``silver.customers``."""
    return _stored(spark, _customers(Tables(spark, root)), "silver.customers")


def silver_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``silver.user_profiles``."""
    return _stored(spark, _profiles(Tables(spark, root)), "silver.user_profiles")


def gold_profiles_as_coded(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``gold.user_profiles``."""
    t = Tables(spark, root)
    return _stored(spark, layers.gold_profiles_as_coded(_customers(t), _profiles(t)), "gold.user_profiles")


def gold_profiles_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``gold.user_profiles_enriched``."""
    return _stored(spark, _gold(Tables(spark, root)), "gold.user_profiles_enriched")


def latest_customer_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return layers.latest_customer_snapshot(Tables(spark, root).customer_dumps)


# --- reports ------------------------------------------------------------------

def top_state_tv_buyers(spark: SparkSession, root: str) -> DataFrame:
    """The state whose buyers aged 20-30 bought the most TVs on 1-10 September."""
    t = Tables(spark, root)
    return reports.top_state_for_product(_sales(t), _gold(t))


def sales_by_state_and_age(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.sales_by_state_and_age(_sales(t), _gold(t))


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.revenue_by_state(_sales(t), _gold(t))


def sales_by_state_and_age_band_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.sales_by_state_and_age_band_rollup(_sales(t), _gold(t))


def running_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.running_revenue_by_state(_sales(t), _gold(t))


def product_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.product_share_by_state(_sales(t), _gold(t))


def approx_distinct_buyers_by_state_day(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.approx_distinct_buyers_by_state_day(_sales(t), _gold(t))


def daily_sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_sales_by_product(_sales(Tables(spark, root)))


def top_clients_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_clients_by_revenue(_sales(Tables(spark, root)))


def repeat_product_buyers(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeat_product_buyers(_sales(Tables(spark, root)))


def monthly_new_and_returning_buyers(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_new_and_returning_buyers(_sales(Tables(spark, root)))


def days_to_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.days_to_first_purchase(_sales(t), _customers(t))


def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.orphan_sales(_sales(t), _customers(t))


def customers_without_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.customers_without_profile(_customers(t), t.user_profiles)


def profiles_without_customer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.profiles_without_customer(t.user_profiles, _customers(t))


def duplicate_profile_emails(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_profile_emails(Tables(spark, root).user_profiles)


def conflicting_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    return reports.conflicting_customer_ids(_customers(Tables(spark, root)))


def state_mismatches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.state_mismatches(_customers(t), t.user_profiles)


def enrichment_fill_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.enrichment_fill_report(_customers(t), _gold(t))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(_sales(Tables(spark, root)))


def notification_recipients(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recipients.notification_recipients(_sales(t), _gold(t))


# --- raw data quality ---------------------------------------------------------

def quarantine_raw_sales(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``quarantine.raw_sales`` with the raw rows that fail cleaning."""
    return _stored(spark, quality.quarantined_sales(Tables(spark, root).raw_sales), "quarantine.raw_sales")


def sales_quality_by_folder(spark: SparkSession, root: str) -> DataFrame:
    return quality.sales_quality_by_folder(Tables(spark, root).raw_sales)


def date_spellings(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_spellings(Tables(spark, root).raw_sales)


def price_spellings(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_spellings(Tables(spark, root).raw_sales)


def product_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_name_variants(Tables(spark, root).raw_sales)


def repeated_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_sales_rows(Tables(spark, root).raw_sales)


def sales_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    return quality.sales_delivery_lag(Tables(spark, root).raw_sales)


# --- customer dumps over time -------------------------------------------------

def customer_dump_labels(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.customer_dump_labels(Tables(spark, root).customer_dumps)


def merge_customer_dumps(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.merge_customer_dumps(Tables(spark, root).customer_dumps)


def customer_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``silver.customer_history``."""
    return _stored(spark, snapshots.customer_change_history(Tables(spark, root).customer_dumps), "silver.customer_history")


# --- identities and approximate views -----------------------------------------

def resolve_customer_identities(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return identity.resolve_customer_identities(_customers(t), t.user_profiles)


def approx_price_quantiles_by_product(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_price_quantiles_by_product(_sales(Tables(spark, root)))


def approx_heavy_clients(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_clients(_sales(Tables(spark, root)))


def sample_sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    raw = spark.read.parquet(Tables(spark, root).path("raw_sales"))
    return approx.sample_sales_by_product(layers.silver_sales(raw.withColumn("draw", approx.row_draw()), keep=("draw",)))


# --- the layered run ------------------------------------------------------------

def run_retail_layers(spark: SparkSession, root: str) -> DataFrame:
    """Write bronze, silver and gold tables in a fresh warehouse folder under the
    shared checkpoint folder, then answer the TV question from them."""
    t = Tables(spark, root)
    return run_layers.run_retail_layers(spark, t.path("raw_sales"), t.path("customer_dumps"), t.path("user_profiles"),
                                        run_folder(spark, "warehouse"))
