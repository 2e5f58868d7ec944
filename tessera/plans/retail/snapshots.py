"""Customer dumps over time: labels, upserts and change history.

Each daily dump repeats every customer registered so far.  Dumps are told
apart by the folder label in their file path; labels that are not dates (a
stray ``tmp`` folder) are ignored, and labels are ordered as dates, never as
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.plans.retail.layers import convert_customers, dump_date, dump_label

CUSTOMER_VALUES = ["first_name", "last_name", "email", "registration_date", "state"]

# Upper bound on the number of dumps for broadcasting the per-dump table (one
# row per day of history).
MAX_DUMPS_BROADCAST = 100_000


def customer_dump_labels(customer_dumps: DataFrame) -> DataFrame:
    """One row per dump folder: parsed date, rows, distinct ids, newest flag."""
    per_label = (customer_dumps.withColumn("label", dump_label("src_file"))
                 .groupBy("label")
                 .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("Id").alias("customers"))
                 .withColumn("dump_date", dump_date("label")))
    newest = Window.partitionBy()
    return per_label.select(
        "label", "dump_date", "row_count", "customers",
        F.coalesce(F.col("dump_date") == F.max("dump_date").over(newest), F.lit(False)).alias("is_latest"))


def dated_customer_rows(customer_dumps: DataFrame) -> DataFrame:
    """Converted customer rows of every dated dump, with the dump date; rows
    with a null client id are left out."""
    rows = customer_dumps.withColumn("dump_date", dump_date(dump_label("src_file")))
    rows = rows.where(F.col("dump_date").isNotNull())
    return (convert_customers(rows, keep=["dump_date"])
            .where(F.col("client_id").isNotNull()))


def _preference() -> F.Column:
    """Ordering used to pick one row per client within a dump: a known
    registration date first, then the smallest values with nulls last."""
    parts = [F.col("registration_date").isNull()]
    for c in ("email", "first_name", "last_name", "state"):
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def merge_customer_dumps(customer_dumps: DataFrame) -> DataFrame:
    """The customer table after upserting every dated dump, oldest first.

    Upserting dumps in date order leaves, for each client id, its values in
    the newest dump that contains it.  That is computed here directly with
    one aggregation per client id (partially combined before the shuffle),
    which equals replaying the upserts and gives the same table on a rerun.
    """
    return upsert_rows(dated_customer_rows(customer_dumps))


def upsert_rows(rows: DataFrame) -> DataFrame:
    """Reduce dated customer rows (``dump_date`` plus the silver columns) to one
    row per client id: the newest dump wins, and within it the preferred row.
    Applying the same rows again, or in another order, gives the same table."""
    newest_then_preferred = F.struct((-F.unix_date("dump_date")).alias("newest_first"), _preference())
    values = F.struct(*CUSTOMER_VALUES, F.col("dump_date").alias("last_seen"))
    best = rows.groupBy("client_id").agg(F.min_by(values, newest_then_preferred).alias("best"))
    return best.select("client_id", *[F.col(f"best.{c}").alias(c) for c in CUSTOMER_VALUES],
                       F.col("best.last_seen").alias("last_seen"))


def customer_change_history(customer_dumps: DataFrame) -> DataFrame:
    """Slowly changing history: one version per run of consecutive dumps in
    which a client's set of rows stays the same.

    A client's snapshot in a dump is its set of distinct converted rows.  Sets
    are compared by a fingerprint (row count and the XOR of two independent
    64-bit and 32-bit row hashes), which is order-free and never gathers a
    client's rows in one place.  The per-client window then runs over one
    row per dump, and each version's rows are joined back from the dump
    where it starts.
    """
    rows = dated_customer_rows(customer_dumps).select("client_id", *CUSTOMER_VALUES, "dump_date").distinct()
    dumps = (customer_dumps.select(dump_date(dump_label("src_file")).alias("dump_date"))
             .where(F.col("dump_date").isNotNull()).distinct())
    dumps = dumps.withColumn("idx", F.dense_rank().over(Window.orderBy("dump_date")))
    dumps = broadcast_if_small(dumps, MAX_DUMPS_BROADCAST)

    # Hashes skip nulls, so each value is hashed together with whether it is null.
    values = [part for c in CUSTOMER_VALUES for part in (F.col(c), F.col(c).isNull())]
    prints = (rows.groupBy("client_id", "dump_date")
              .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*values)).alias("h1"),
                   F.bit_xor(F.hash(*values)).alias("h2"))
              .join(dumps, "dump_date"))
    w = Window.partitionBy("client_id").orderBy("idx")
    same_as_before = ((F.lag("idx").over(w) == F.col("idx") - 1)
                      & (F.lag("n").over(w) == F.col("n"))
                      & (F.lag("h1").over(w) == F.col("h1"))
                      & (F.lag("h2").over(w) == F.col("h2")))
    starts = prints.withColumn("new_version", F.when(F.coalesce(same_as_before, F.lit(False)), 0).otherwise(1))
    versions = (starts.withColumn("version", F.sum("new_version").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("client_id", "version")
        .agg(F.min("dump_date").alias("valid_from"), F.max("idx").alias("last_idx")))
    following = dumps.select((F.col("idx") - 1).alias("last_idx"), F.col("dump_date").alias("valid_to"))
    spans = (versions.join(following, "last_idx", "left")
             .select("client_id", F.col("valid_from").alias("dump_date"), "valid_to"))
    return (rows.join(spans, ["client_id", "dump_date"])
            .select("client_id", *CUSTOMER_VALUES, F.col("dump_date").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))
