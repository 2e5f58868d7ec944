"""Analyses of silver sales by buyer, joined to gold customer profiles.

Sales are the large, skewed side (one client may hold a large share of all
rows).  Every report therefore first reduces sales to one row per join key and
whatever else it groups by (partial aggregation happens map-side, before the
shuffle), and only then joins the much smaller result to the gold table.  A
sale that matches k gold rows counts k times, as a row-level join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.cleaning import age_band, age_in_years, in_days_of_month, is_blank, strip_outer


def _per_client_day(sales: DataFrame, *extra: str) -> DataFrame:
    """Sales reduced to (client_id, purchase_date, extra...) with their count and
    price total; null client ids are dropped because they never match."""
    return (sales.where(F.col("client_id").isNotNull())
            .groupBy("client_id", "purchase_date", *extra)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue")))


def _with_buyers(reduced: DataFrame, gold: DataFrame, *cols: str) -> DataFrame:
    buyers = gold.where(F.col("client_id").isNotNull()).select("client_id", *cols)
    return reduced.join(buyers, on="client_id", how="inner")


def top_state_for_product(sales: DataFrame, gold: DataFrame, product: str = "TV",
                          month: int = 9, first_day: int = 1, last_day: int = 10,
                          min_age: int = 20, max_age: int = 30) -> DataFrame:
    """The state whose buyers in an age range bought the most units of one
    product during a range of days of one month (any year).  Ties go to the
    smallest state text; no row when nothing qualifies."""
    wanted = sales.where((F.col("product_name") == F.lit(product))
                         & in_days_of_month("purchase_date", month, first_day, last_day))
    joined = _with_buyers(_per_client_day(wanted), gold, "state", "birth_date")
    age = age_in_years("birth_date", "purchase_date")
    return (joined.where(F.col("state").isNotNull() & age.between(min_age, max_age))
            .groupBy("state").agg(F.sum("n").alias("purchases"))
            .orderBy(F.desc("purchases"), F.asc("state"))
            .limit(1))


def sales_by_state_and_age(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Purchases and revenue by buyer state and age at purchase; null state and
    null age form groups of their own."""
    joined = _with_buyers(_per_client_day(sales), gold, "state", "birth_date")
    return (joined.withColumn("age", age_in_years("birth_date", "purchase_date"))
            .groupBy("state", "age")
            .agg(F.sum("n").alias("purchases"), F.sum("revenue").alias("revenue")))


def revenue_by_state(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Purchases, revenue and distinct buyers per buyer state."""
    per_client = (sales.where(F.col("client_id").isNotNull()).groupBy("client_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue")))
    joined = _with_buyers(per_client, gold, "state")
    return (joined.groupBy("state")
            .agg(F.sum("n").alias("purchases"), F.sum("revenue").alias("revenue"),
                 F.countDistinct("client_id").alias("buyers")))


def sales_by_state_and_age_band_rollup(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Purchases and revenue by state and ten-year age band, with a subtotal
    row per state and a grand total.  ``level`` tells detail rows (whose nulls
    are real) from subtotals."""
    joined = _with_buyers(_per_client_day(sales), gold, "state", "birth_date")
    banded = joined.withColumn("age_band", age_band(age_in_years("birth_date", "purchase_date")))
    g = F.grouping_id("state", "age_band")
    return (banded.rollup("state", "age_band")
            .agg(g.alias("gid"), F.sum("n").alias("purchases"), F.sum("revenue").alias("revenue"))
            .select(F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "state")
                    .otherwise("all").alias("level"),
                    "state", "age_band", "purchases", "revenue"))


def running_revenue_by_state(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Daily revenue per buyer state with its running total.  The window runs
    over one row per (state, day), never over raw sales."""
    joined = _with_buyers(_per_client_day(sales.where(F.col("purchase_date").isNotNull())),
                          gold, "state")
    daily = (joined.where(F.col("state").isNotNull())
             .groupBy("state", "purchase_date")
             .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue")))
    w = Window.partitionBy("state").orderBy("purchase_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(w))


def product_share_by_state(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Each product's share of the units sold in each buyer state, with its
    rank within the state."""
    per_client = (sales.where(F.col("client_id").isNotNull())
                  .groupBy("client_id", "product_name").agg(F.count(F.lit(1)).alias("n")))
    joined = _with_buyers(per_client, gold, "state")
    units = (joined.where(F.col("state").isNotNull())
             .groupBy("state", "product_name").agg(F.sum("n").alias("units")))
    by_state = Window.partitionBy("state")
    ranked = Window.partitionBy("state").orderBy(F.desc("units"), F.asc("product_name"))
    return units.select(
        "state", "product_name", "units",
        (F.col("units") / F.sum("units").over(by_state)).alias("share"),
        F.row_number().over(ranked).alias("rank"))


def approx_distinct_buyers_by_state_day(sales: DataFrame, gold: DataFrame,
                                        rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per state and day (HyperLogLog++ sketches
    merged across partitions); the set of rows is exact."""
    pairs = (sales.where(F.col("client_id").isNotNull() & F.col("purchase_date").isNotNull())
             .select("client_id", "purchase_date").distinct())
    joined = _with_buyers(pairs, gold, "state").where(F.col("state").isNotNull())
    return (joined.groupBy("state", "purchase_date")
            .agg(F.greatest(F.lit(1), F.approx_count_distinct("client_id", rsd)).alias("buyers")))


# --- reports on silver sales alone ------------------------------------------

def daily_sales_by_product(sales: DataFrame) -> DataFrame:
    """Units, revenue and distinct buyers per purchase day and product."""
    return (sales.groupBy("purchase_date", "product_name")
            .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"),
                 F.countDistinct("client_id").alias("buyers")))


def top_clients_by_revenue(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k clients with the largest total spend (ties to the smaller id)."""
    return (sales.where(F.col("client_id").isNotNull() & F.col("price").isNotNull())
            .groupBy("client_id")
            .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("purchases"))
            .orderBy(F.desc("revenue"), F.asc("client_id")).limit(k))


def repeat_product_buyers(sales: DataFrame) -> DataFrame:
    """Per product: distinct buyers, buyers with two or more purchases and
    buyers who bought it on two or more days."""
    per_client = (sales.where(F.col("client_id").isNotNull())
                  .groupBy("product_name", "client_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("purchase_date").alias("days")))
    return (per_client.groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
                 F.count_if(F.col("days") >= 2).alias("multi_day_buyers")))


def monthly_new_and_returning_buyers(sales: DataFrame) -> DataFrame:
    """Per purchase month, distinct buyers split into first-time buyers and
    buyers seen in an earlier month."""
    months = (sales.where(F.col("client_id").isNotNull() & F.col("purchase_date").isNotNull())
              .select("client_id", F.trunc("purchase_date", "month").alias("month")).distinct())
    first = months.groupBy("client_id").agg(F.min("month").alias("first_month"))
    return (months.join(first, "client_id")
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("month") == F.col("first_month")).alias("new_buyers"),
                 F.count_if(F.col("month") != F.col("first_month")).alias("returning_buyers")))


def days_to_first_purchase(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: registration date, first purchase and the days between."""
    reg = (customers.where(F.col("client_id").isNotNull()).groupBy("client_id")
           .agg(F.min("registration_date").alias("registration_date")))
    first = (sales.where(F.col("client_id").isNotNull() & F.col("purchase_date").isNotNull())
             .groupBy("client_id").agg(F.min("purchase_date").alias("first_purchase")))
    return (reg.join(first, "client_id", "left")
            .select("client_id", "registration_date", "first_purchase",
                    F.datediff("first_purchase", "registration_date").alias("days")))


def orphan_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per client id, sales whose client is not among silver customers."""
    known = customers.where(F.col("client_id").isNotNull()).select("client_id").distinct()
    per_client = (sales.where(F.col("client_id").isNotNull()).groupBy("client_id")
                  .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue"),
                       F.min("purchase_date").alias("first_date"),
                       F.max("purchase_date").alias("last_date")))
    return per_client.join(known, "client_id", "left_anti")


# --- customer and profile checks --------------------------------------------

def customers_without_profile(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Silver customers whose email matches no profile (null emails included),
    with how many of first name, last name and state are missing."""
    emails = profiles.select("email").distinct()
    missing = sum(F.when(is_blank(c), 1).otherwise(0) for c in ("first_name", "last_name", "state"))
    return (customers.join(emails, "email", "left_anti")
            .select("client_id", "email", "first_name", "last_name", "state",
                    missing.cast("int").alias("missing_fields")))


def profiles_without_customer(profiles: DataFrame, customers: DataFrame) -> DataFrame:
    """Profile rows (raw text) whose email matches no silver customer."""
    emails = customers.where(F.col("email").isNotNull()).select("email").distinct()
    return profiles.join(emails, "email", "left_anti").select(
        "state", "birth_date", "full_name", "phone_number", "email")


def duplicate_profile_emails(profiles: DataFrame) -> DataFrame:
    """Emails carried by two or more profiles."""
    return (profiles.groupBy("email")
            .agg(F.count(F.lit(1)).alias("profiles"), F.countDistinct("state").alias("states"),
                 F.countDistinct("phone_number").alias("phones"))
            .where(F.col("profiles") >= 2))


def conflicting_customer_ids(customers: DataFrame) -> DataFrame:
    """Client ids with more than one silver customer row."""
    return (customers.where(F.col("client_id").isNotNull()).groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("email").alias("emails"),
                 F.count_if(F.col("registration_date").isNull()).alias("null_dates"))
            .where(F.col("rows") >= 2))


def enrichment_fill_report(customers: DataFrame, gold: DataFrame) -> DataFrame:
    """Missing first name, last name, state and birth date before (silver
    customers) and after (gold) enrichment."""
    fields = ["first_name", "last_name", "state"]
    before = customers.agg(F.count(F.lit(1)).alias("rows"),
                           *[F.count_if(is_blank(c)).alias(c) for c in fields])
    before = before.withColumn("birth_date", F.col("rows"))
    after = gold.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(is_blank(c)).alias(c) for c in fields],
                     F.count_if(F.col("birth_date").isNull()).alias("birth_date"))
    all_fields = fields + ["birth_date"]

    def long_form(df: DataFrame, rows: str, missing: str) -> DataFrame:
        pairs = ", ".join(f"'{f}', `{f}`" for f in all_fields)
        return df.selectExpr(f"rows AS {rows}", f"stack({len(all_fields)}, {pairs}) AS (field, {missing})")

    b = long_form(before, "rows_before", "missing_before")
    a = long_form(after, "rows_after", "missing_after")
    return b.join(a, "field").select("field", "rows_before", "missing_before",
                                     "rows_after", "missing_after")


def state_mismatches(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs of (customer state, profile state) that disagree for customers
    matched to a profile by exact email, with how many customer-profile
    matches show each pair.  States are compared after removing outer white
    space; a blank or missing customer state is not a disagreement (the
    profile fills it)."""
    matched = (customers.where(F.col("email").isNotNull() & ~is_blank("state"))
               .select("client_id", "email", F.col("state").alias("customer_state"))
               .join(profiles.select("email", F.col("state").alias("profile_state")), "email"))
    matched = matched.withColumns({c: strip_outer(c) for c in ("customer_state", "profile_state")})
    return (matched.where("customer_state != profile_state")
            .groupBy("customer_state", "profile_state")
            .agg(F.count(F.lit(1)).alias("matches"), F.countDistinct("client_id").alias("customers")))
