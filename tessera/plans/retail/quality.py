"""Data-quality reports over raw sales lines.

These explain what the silver cleaning rules do to the raw text: which rows
fail, how each spelling is read, and where repeats and late rows come from.
They group by raw text and combine rows before they are brought together,
whatever the skew of individual values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.cleaning import (
    clean_date, clean_long, clean_price, iso_date, path_segment_after, strip_outer,
)

RAW_SALES_COLUMNS = ["CustomerId", "PurchaseDate", "Product", "Price", "src_file"]
# Parts to which the copies of one line are dealt.
COPY_PARTS = 16


def _flags(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "bad_client_id": clean_long("CustomerId").isNull(),
        "bad_date": clean_date("PurchaseDate").isNull(),
        "bad_price": clean_price("Price").isNull(),
    })


def quarantined_sales(raw_sales: DataFrame) -> DataFrame:
    """Raw sales rows that fail any cleaning rule, with which rules failed."""
    flagged = _flags(raw_sales.select(*RAW_SALES_COLUMNS))
    return flagged.where(F.col("bad_client_id") | F.col("bad_date") | F.col("bad_price"))


def counted_lines(raw_sales: DataFrame, count: str) -> DataFrame:
    """The distinct raw lines, and in ``count`` how often each occurs.

    Most lines occur once, so a task that counted the lines where it reads them would
    keep nearly all of its input in memory.  They are dealt to smaller parts first, and
    copies of one line to several parts, so that no line is the work of one task."""
    dealt = (raw_sales.select(*RAW_SALES_COLUMNS, (F.monotonically_increasing_id() % COPY_PARTS).alias("_part"))
             .repartition(*RAW_SALES_COLUMNS, "_part"))
    return dealt.groupBy(*RAW_SALES_COLUMNS).agg(F.count(F.lit(1)).alias(count))


def sales_quality_by_folder(raw_sales: DataFrame) -> DataFrame:
    """Per delivery folder: rows, cleaning failures, exact repeats and rows whose
    purchase date is before the delivery day.

    Identical rows are collapsed first (with their multiplicity), so the
    cleaning rules run once per distinct line and the repeat count falls out
    of the same aggregation."""
    distinct_rows = counted_lines(raw_sales, "n")
    folder = path_segment_after("src_file", "sales")
    late = clean_date("PurchaseDate") < iso_date(folder)
    flagged = _flags(distinct_rows).withColumns({"folder": folder, "late": F.coalesce(late, F.lit(False))})

    def weighted(flag: str) -> F.Column:
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).cast("long")

    return (flagged.groupBy("folder")
            .agg(F.sum("n").alias("rows"),
                 weighted("bad_client_id").alias("bad_client_ids"),
                 weighted("bad_date").alias("bad_dates"),
                 weighted("bad_price").alias("bad_prices"),
                 (F.sum("n") - F.count(F.lit(1))).alias("repeats"),
                 weighted("late").alias("late_rows")))


def date_spellings(raw_sales: DataFrame) -> DataFrame:
    """Every distinct purchase date text, what it cleans to and how often."""
    return (raw_sales.groupBy(F.col("PurchaseDate").alias("raw_date"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_date", clean_date("raw_date").alias("parsed_date"), "rows"))


def price_spellings(raw_sales: DataFrame) -> DataFrame:
    """Every distinct price text, what it cleans to and how often."""
    return (raw_sales.groupBy(F.col("Price").alias("raw_price"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_price", clean_price("raw_price").alias("price"), "rows"))


def product_name_variants(raw_sales: DataFrame) -> DataFrame:
    """Product spellings that differ only in case or outer white space."""
    counts = (raw_sales.groupBy(F.col("Product").alias("raw_name"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("normal_name", F.lower(strip_outer("raw_name"))))
    spellings = Window.partitionBy("normal_name")
    return (counts.withColumn("spellings", F.count(F.lit(1)).over(spellings))
            .where(F.col("spellings") >= 2)
            .select("normal_name", "raw_name", "rows"))


def repeated_sales_rows(raw_sales: DataFrame) -> DataFrame:
    """Raw lines that occur more than once, with their number of copies."""
    return counted_lines(raw_sales, "copies").where(F.col("copies") >= 2)


def sales_delivery_lag(raw_sales: DataFrame) -> DataFrame:
    """Per delivery folder and lag in days (folder date minus cleaned purchase
    date): how many rows arrived that late.  Rows whose date does not parse
    are left out.  The largest lag sizes the lateness a stream must accept."""
    folder = path_segment_after("src_file", "sales")
    lag = F.datediff(iso_date(folder), clean_date("PurchaseDate"))
    return (raw_sales.select(folder.alias("folder"), lag.alias("lag_days"))
            .where(F.col("lag_days").isNotNull())
            .groupBy("folder", "lag_days").agg(F.count(F.lit(1)).alias("rows")))


def null_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row: ``row_count``, and for each column how many rows lack a value."""
    return rows.agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])
