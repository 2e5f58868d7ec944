"""Incremental (Structured Streaming) versions of the retail and rental jobs.

Every job reads newly arrived files from a folder, keeps its progress in a
checkpoint folder (so a restart resumes where it stopped, without loss or
double rows), and by default runs until it has caught up with the files that
are present (``availableNow``), which suits a scheduler; pass
``wait=False`` and a processing-time trigger for a long-running stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.retail import layers, quality, snapshots
from tessera.sinks import versioned
from tessera.streaming.sinks import replace_whole, upsert_keys

RAW_SALES_SCHEMA = "CustomerId string, PurchaseDate string, Product string, Price string, src_file string"
CUSTOMER_DUMP_SCHEMA = ("Id string, FirstName string, LastName string, Email string, "
                        "RegistrationDate string, State string, src_file string")
PAYMENT_SCHEMA = ("payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, "
                  "amount decimal(5,2), payment_date timestamp")
BY_BUYER_SCHEMA = "product_name string, client_id bigint, units bigint, revenue bigint, purchase_date date"
DAILY_SCHEMA = "product_name string, units bigint, revenue bigint, buyers bigint, purchase_date date"
HOURLY_SCHEMA = "hour_start timestamp, payments bigint, revenue decimal(38,2), month date"
OPEN_RENTALS_SCHEMA = "store_id int, open_rentals bigint, rentals bigint"
CUSTOMER_TABLE_SCHEMA = ("client_id bigint, first_name string, last_name string, email string, "
                         "registration_date date, state string, last_seen date")
RENTAL_SCHEMA = ("rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, "
                 "return_date timestamp, staff_id int, last_update timestamp")


def read_new_files(spark: SparkSession, folder: str, schema: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files arriving under ``folder``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, recursiveFileLookup=True, pathGlobFilter="*.csv",
                                mode="FAILFAST", emptyValue="", escape='"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_raw_sales_stream(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Raw sales lines as they arrive.  CSV deliveries (``sales/<day>/*.csv``)
    carry four text columns, keep empty fields as empty text and take
    ``src_file`` from each file's path; other formats carry ``src_file``."""
    if fmt != "csv":
        return read_new_files(spark, source, RAW_SALES_SCHEMA, fmt)
    lines = read_new_files(spark, source, ", ".join(f"{c} string" for c in layers.SALES_COLUMNS), "csv")
    return lines.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in layers.SALES_COLUMNS],
                        F.col("_metadata.file_path").alias("src_file"))


def _start(writer, checkpoint: str, wait: bool, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start(path) if path else writer.start()
    if wait:
        query.awaitTermination()
    return query


def sales_files_to_silver(spark: SparkSession, source: str, silver: str, quarantine: str,
                          checkpoint: str, fmt: str = "parquet", wait: bool = True,
                          trigger: dict | None = None) -> list[StreamingQuery]:
    """Clean arriving sales files into the silver sales table (appended,
    partitioned by purchase date) and put rows that fail cleaning in a
    quarantine table beside it.  Both use the exactly-once file sink."""
    raw = read_raw_sales_stream(spark, source, fmt)
    clean = layers.silver_sales(layers.bronze_sales(raw))
    silver_q = _start(clean.writeStream.format("parquet").outputMode("append").partitionBy("purchase_date"),
                      f"{checkpoint}/silver", wait, trigger, silver)
    bad_q = _start(quality.quarantined_sales(raw).writeStream.format("parquet").outputMode("append"),
                   f"{checkpoint}/quarantine", wait, trigger, quarantine)
    return [silver_q, bad_q]


def daily_product_revenue(spark: SparkSession, source: str, output: str, checkpoint: str,
                          lateness: str = "10 days", fmt: str = "parquet", wait: bool = True,
                          trigger: dict | None = None, by_buyer: str | None = None) -> StreamingQuery:
    """Units, revenue and distinct buyers per purchase day and product.

    Event time is the purchase date; the watermark lets rows arrive up to
    ``lateness`` late and drops the state of days that can no longer change.
    The streaming state holds one small row (units, revenue) per day,
    product and buyer.  Each micro-batch upserts its changed rows into a
    per-buyer table (``by_buyer``, partitioned by day) and recomputes the
    daily rows of only the days it touched, so no group's buyers are ever
    collected into one value."""
    by_buyer = by_buyer or output.rstrip("/") + "_by_buyer"
    raw = read_raw_sales_stream(spark, source, fmt)
    sales = (layers.silver_sales(layers.bronze_sales(raw))
             .where(F.col("purchase_date").isNotNull())
             .withColumn("event_time", F.col("purchase_date").cast("timestamp")))
    per_buyer = (sales.withWatermark("event_time", lateness)
                 .groupBy("event_time", "purchase_date", "product_name", "client_id")
                 .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue")))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        version = upsert_keys(batch.drop("event_time"), by_buyer, ["purchase_date", "product_name", "client_id"],
                              "purchase_date", BY_BUYER_SCHEMA)
        if version is None:
            return
        # The new version holds all buyers of the days that the micro-batch touched, and no other day.
        buyers = versioned.read_version(spark, by_buyer, version, BY_BUYER_SCHEMA)
        daily = (buyers.groupBy("purchase_date", "product_name")
                 .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
                      F.count("client_id").alias("buyers")))
        versioned.write_version(daily.repartition("purchase_date"), output, ["purchase_date"],
                                scope=buyers.select("purchase_date"))

    writer = per_buyer.writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, checkpoint, wait, trigger)


def read_daily_product_revenue(spark: SparkSession, output: str) -> DataFrame:
    return versioned.read_newest(spark, output, DAILY_SCHEMA, ["purchase_date"]).select(
        "purchase_date", "product_name", "units", "revenue", "buyers")


def hourly_payment_revenue(spark: SparkSession, source: str, output: str, checkpoint: str,
                           wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Payment count and revenue per clock hour of payment time (UTC hours;
    refunds subtract), upserted into a table partitioned by month.  A payment
    counts however late it arrives: the state, one row per hour, is kept."""
    payments = read_new_files(spark, source, PAYMENT_SCHEMA)
    agg = (payments.where("payment_date is not null")
           .groupBy(F.window("payment_date", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,2)").alias("revenue"))
           .select(F.col("w.start").alias("hour_start"), "payments", "revenue",
                   F.trunc(F.to_date(F.col("w.start")), "month").alias("month")))
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda batch, _id: upsert_keys(batch, output, ["hour_start"], "month", HOURLY_SCHEMA))
    return _start(writer, checkpoint, wait, trigger)


def read_hourly_payment_revenue(spark: SparkSession, output: str) -> DataFrame:
    return versioned.read_newest(spark, output, HOURLY_SCHEMA, ["month"]).select(
        "hour_start", "payments", "revenue")


def open_rentals_by_store(spark: SparkSession, source: str, inventory: DataFrame, output: str,
                          checkpoint: str, wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Live count of rentals not yet returned, and of all rentals, per store.
    The stream is joined to the (static) inventory for the store; the state
    is one row per store."""
    rentals = read_new_files(spark, source, RENTAL_SCHEMA)
    per_store = (rentals.join(inventory.select("inventory_id", "store_id"), "inventory_id")
                 .groupBy("store_id")
                 .agg(F.count_if(F.col("return_date").isNull()).alias("open_rentals"),
                      F.count(F.lit(1)).alias("rentals")))
    writer = per_store.writeStream.outputMode("complete").foreachBatch(
        lambda batch, _id: replace_whole(batch, output))
    return _start(writer, checkpoint, wait, trigger)


def read_open_rentals(spark: SparkSession, output: str) -> DataFrame:
    return versioned.read_newest(spark, output, OPEN_RENTALS_SCHEMA, []).select(
        "store_id", "open_rentals", "rentals")


def read_customer_table(spark: SparkSession, table: str) -> DataFrame | None:
    """Newest version of the upserted customer table, or None before the first."""
    if versioned.newest_versions(spark, table, []) is None:
        return None
    return versioned.read_newest(spark, table, CUSTOMER_TABLE_SCHEMA, []).select(
        "client_id", "first_name", "last_name", "email", "registration_date", "state", "last_seen")


def _apply_dumps(batch: DataFrame, table: str) -> None:
    spark = batch.sparkSession
    rows = snapshots.dated_customer_rows(batch)
    current = read_customer_table(spark, table)
    if current is not None:
        rows = rows.unionByName(current.withColumnRenamed("last_seen", "dump_date"))
    versioned.write_version(snapshots.upsert_rows(rows), table, [])


def customer_dumps_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                          wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Apply each arriving dated customer dump as an upsert keyed by client id.

    Each micro-batch writes a new version of the table (the previous version
    plus the batch's dumps, newest dump winning per client); replaying a
    micro-batch or reapplying a dump gives the same table again."""
    dumps = read_new_files(spark, source, CUSTOMER_DUMP_SCHEMA)
    writer = dumps.writeStream.outputMode("append").foreachBatch(
        lambda batch, _id: _apply_dumps(batch, table))
    return _start(writer, checkpoint, wait, trigger)
