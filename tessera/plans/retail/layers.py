"""Bronze, silver and gold retail layers.

The raw inputs arrive as text exactly as the source systems deliver them:
sales lines from daily CSV deliveries, daily full customer dumps and profile
lines.  Each layer is a pure DataFrame transform of the previous one; writing
is done separately by :mod:`tessera.sinks.files`, so a whole layer is one
Catalyst plan that is validated before anything is replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import (
    clean_date, clean_long, clean_price, fill_missing, iso_date, name_token,
    path_segment_after, require,
)

SALES_COLUMNS = ["CustomerId", "PurchaseDate", "Product", "Price"]
CUSTOMER_COLUMNS = ["Id", "FirstName", "LastName", "Email", "RegistrationDate", "State"]
PROFILE_COLUMNS = ["state", "birth_date", "full_name", "phone_number", "email"]

GOLD_COLUMNS = ["client_id", "email", "registration_date", "state", "birth_date",
                "phone_number", "first_name", "last_name"]


# --- bronze -----------------------------------------------------------------

def bronze_sales(raw_sales: DataFrame) -> DataFrame:
    """All sales lines as text under their source names; every field is
    required, so a null fails the read."""
    return raw_sales.select(*[require(c, f"bronze sales: {c} is required").alias(c)
                              for c in SALES_COLUMNS])


def bronze_profiles(user_profiles: DataFrame) -> DataFrame:
    """Profile lines unchanged, all five fields required."""
    return user_profiles.select(*[require(c, f"bronze profiles: {c} is required").alias(c)
                                  for c in PROFILE_COLUMNS])


def dump_label(src_file) -> F.Column:
    """The dump label: the folder right after ``customers/`` in a file path."""
    return path_segment_after(src_file, "customers")


def dump_date(label) -> F.Column:
    """A dump label read as a year-month-day date, null when it is not one."""
    return iso_date(label)


def newest_dump_folders(customer_dumps: DataFrame, path_col: str = "src_file") -> list[str]:
    """Path prefixes of the newest dated dump.

    Labels are compared as dates, never as text, and labels that are not dates
    are ignored.  Folders that spell the same day differently (``2022-08-9`` and
    ``2022-08-09``) form one dump.  Only these few prefixes return to the driver.
    """
    folder = F.regexp_extract(path_col, r"^((?:.*?/)?customers/[^/]+/)", 1)
    row = (customer_dumps.select(folder.alias("folder"), dump_date(dump_label(F.col(path_col))).alias("d"))
           .where(F.col("d").isNotNull() & (F.col("folder") != "")).distinct()
           .groupBy("d").agg(F.collect_set("folder").alias("folders"))
           .agg(F.max_by("folders", "d").alias("folders")).first())
    if row is None or row["folders"] is None:
        raise ValueError("no customer dump folder is named by a date")
    return sorted(row["folders"])


def latest_customer_snapshot(customer_dumps: DataFrame) -> DataFrame:
    """Every raw row of the newest dated dump, unchanged.  The path prefix is
    pushed into the scan, which skips the older dumps' row groups."""
    in_folder = [F.col("src_file").startswith(folder) for folder in newest_dump_folders(customer_dumps)]
    return customer_dumps.where(reduce(Column.__or__, in_folder))


def bronze_customers(customer_dumps: DataFrame) -> DataFrame:
    """The newest dump's rows under their source names; Id is required."""
    snap = latest_customer_snapshot(customer_dumps)
    return snap.select(require("Id", "bronze customers: Id is required").alias("Id"),
                       *CUSTOMER_COLUMNS[1:])


# --- silver -----------------------------------------------------------------

def silver_sales(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, renamed sales: one row per bronze row, repeats and nulls kept;
    ``keep`` names extra columns to carry along unchanged."""
    return bronze.select(
        clean_long("CustomerId").alias("client_id"),
        clean_date("PurchaseDate").alias("purchase_date"),
        F.col("Product").alias("product_name"),
        clean_price("Price").alias("price"), *keep,
    )


def convert_customers(dump_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type and rename customer dump rows (no deduplication); ``keep`` names
    extra columns to carry along unchanged."""
    return dump_rows.select(
        clean_long("Id").alias("client_id"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        F.col("Email").alias("email"),
        clean_date("RegistrationDate").alias("registration_date"),
        F.col("State").alias("state"),
        *(keep or []),
    )


def silver_customers(bronze: DataFrame) -> DataFrame:
    """Typed customers of one dump with identical rows removed.  An id whose
    rows still differ (another email, a date that did not parse) keeps
    several rows."""
    return convert_customers(bronze).distinct()


def silver_user_profiles(bronze: DataFrame) -> DataFrame:
    """Profiles with a typed birth date; a null field or a birth date that is
    not a real date fails the job."""
    return bronze.select(
        require("state", "profiles: state is required").alias("state"),
        require(iso_date(require("birth_date", "profiles: birth_date is required")),
                "profiles: birth_date is not a date").alias("birth_date"),
        require("full_name", "profiles: full_name is required").alias("full_name"),
        require("phone_number", "profiles: phone_number is required").alias("phone_number"),
        require("email", "profiles: email is required").alias("email"),
    )


# --- gold -------------------------------------------------------------------

_PROFILE_PICK = {"state": "p_state", "birth_date": "p_birth_date",
                 "full_name": "p_full_name", "phone_number": "p_phone_number", "email": "p_email"}


def _customers_with_profiles(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    right = profiles.select(F.col("email"), *[F.col(k).alias(v) for k, v in _PROFILE_PICK.items()])
    return customers.join(right, "email", "left")


def gold_profiles_as_coded(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per customer and matching profile: the profile's state, birth date
    and phone, and the customer's name.  A customer without a profile keeps
    only id, email and registration date."""
    found = _customers_with_profiles(customers, profiles)
    names = [F.when(F.col("p_email").isNotNull(), F.col(c)).alias(c) for c in ("first_name", "last_name")]
    return found.select("client_id", "email", "registration_date", F.col("p_state").alias("state"),
                        F.col("p_birth_date").alias("birth_date"), F.col("p_phone_number").alias("phone_number"), *names)


def gold_profiles_enriched(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Gold as specified: customer values are kept and gaps (null or blank) in
    first name, last name and state are filled from the matching profile."""
    j = _customers_with_profiles(customers, profiles)
    return j.select(
        "client_id", "email", "registration_date",
        fill_missing("state", "p_state").alias("state"),
        F.col("p_birth_date").alias("birth_date"),
        F.col("p_phone_number").alias("phone_number"),
        fill_missing("first_name", name_token("p_full_name", 0)).alias("first_name"),
        fill_missing("last_name", name_token("p_full_name", 1)).alias("last_name"),
    )
