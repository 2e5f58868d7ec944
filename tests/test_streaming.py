"""Streaming jobs on made-up files that arrive in batches, with restarts."""

import datetime as dt
import glob
from decimal import Decimal

from tessera.plans.retail import layers
from tessera.streaming import jobs

RAW = "CustomerId string, PurchaseDate string, Product string, Price string, src_file string"

# Made-up sales lines in three deliveries; the second repeats a line.
BATCHES = [
    [("1", "2022-09-01", "TV", "$5", "sales/2022-09-01/a.csv"), ("2", "2022/9/1", "TV", "7", "sales/2022-09-01/a.csv")],
    [("1", "2022-09-02", "Phone", "3", "sales/2022-09-02/a.csv"), ("1", "2022-09-02", "Phone", "3", "sales/2022-09-02/a.csv"),
     ("x", "bad", "Phone", "USD", "sales/2022-09-02/a.csv")],
    [("3", "2022-09-01", "TV", "", "sales/2022-09-05/a.csv"), ("2", "2022-09-05", "tv", "1", "sales/2022-09-05/a.csv")],
]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(folder)


def test_sales_stream_equals_the_batch_silver_table(spark, scratch):
    for rows in BATCHES:
        _land(spark, rows, f"{scratch}/in")
        jobs.sales_files_to_silver(spark, f"{scratch}/in", f"{scratch}/silver", f"{scratch}/bad", f"{scratch}/ckpt")
    # A restart with nothing new must not add rows.
    jobs.sales_files_to_silver(spark, f"{scratch}/in", f"{scratch}/silver", f"{scratch}/bad", f"{scratch}/ckpt")
    every = spark.createDataFrame([r for b in BATCHES for r in b], RAW)
    expected = layers.silver_sales(every).collect()
    got = spark.read.parquet(f"{scratch}/silver").select("client_id", "purchase_date", "product_name", "price")
    assert sorted(map(str, got.collect())) == sorted(map(str, expected))
    assert spark.read.parquet(f"{scratch}/bad").count() == 2


def test_daily_revenue_stream_upserts_groups(spark, scratch):
    for rows in BATCHES:
        _land(spark, rows, f"{scratch}/in")
        jobs.daily_product_revenue(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
    got = {(r.purchase_date, r.product_name): (r.units, r.revenue, r.buyers)
           for r in jobs.read_daily_product_revenue(spark, f"{scratch}/out").collect()}
    assert got == {(dt.date(2022, 9, 1), "TV"): (3, 12, 3), (dt.date(2022, 9, 2), "Phone"): (2, 6, 1),
                   (dt.date(2022, 9, 5), "tv"): (1, 1, 1)}


def test_daily_revenue_stream_writes_one_file_for_a_small_day(spark, scratch):
    # Made-up buyers, enough for every task of the stream to hold some.
    for first in (0, 200):
        _land(spark, [(str(first + n), "2022-09-01", "TV", "2", "sales/2022-09-01/a.csv") for n in range(200)], f"{scratch}/in")
        jobs.daily_product_revenue(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
    rows = jobs.read_daily_product_revenue(spark, f"{scratch}/out").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2022, 9, 1), "TV", 400, 800, 400)]
    assert len(glob.glob(f"{scratch}/out_by_buyer/data/**/*.parquet", recursive=True)) == 2


def test_hourly_payments_and_open_rentals(spark, scratch):
    pay = "payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, amount decimal(5,2), payment_date timestamp"
    t0 = dt.datetime(2023, 1, 1, 10, 5)
    spark.createDataFrame([(1, 1, 1, 1, Decimal("2.50"), t0), (2, 1, 1, 2, Decimal("-1.00"), t0 + dt.timedelta(minutes=50))], pay) \
        .write.mode("append").parquet(f"{scratch}/pay")
    jobs.hourly_payment_revenue(spark, f"{scratch}/pay", f"{scratch}/hours", f"{scratch}/ck1")
    spark.createDataFrame([(3, 2, 1, 3, Decimal("4.00"), t0 + dt.timedelta(minutes=1))], pay).write.mode("append").parquet(f"{scratch}/pay")
    jobs.hourly_payment_revenue(spark, f"{scratch}/pay", f"{scratch}/hours", f"{scratch}/ck1")
    hours = {r.hour_start: (r.payments, float(r.revenue)) for r in jobs.read_hourly_payment_revenue(spark, f"{scratch}/hours").collect()}
    assert hours == {dt.datetime(2023, 1, 1, 10): (3, 5.5)}
    # A payment that arrives after nine later days still counts.
    for day in (9, 0):
        spark.createDataFrame([(4 + day, 2, 1, 3, Decimal("1.00"), t0 + dt.timedelta(days=day))], pay).write.mode("append").parquet(f"{scratch}/pay")
        jobs.hourly_payment_revenue(spark, f"{scratch}/pay", f"{scratch}/hours", f"{scratch}/ck1")
    hours = {r.hour_start: (r.payments, float(r.revenue)) for r in jobs.read_hourly_payment_revenue(spark, f"{scratch}/hours").collect()}
    assert hours == {dt.datetime(2023, 1, 1, 10): (4, 6.5), dt.datetime(2023, 1, 10, 10): (1, 1.0)}

    rent = "rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, return_date timestamp, " \
           "staff_id int, last_update timestamp"
    inventory = spark.createDataFrame([(1, 10, 1), (2, 11, 2)], "inventory_id bigint, film_id bigint, store_id int")
    spark.createDataFrame([(1, t0, 1, 1, None, 1, t0), (2, t0, 1, 2, t0, 1, t0)], rent).write.parquet(f"{scratch}/rent")
    jobs.open_rentals_by_store(spark, f"{scratch}/rent", inventory, f"{scratch}/open", f"{scratch}/ck2")
    spark.createDataFrame([(3, t0, 2, 1, None, 1, t0), (4, t0, 9, 1, None, 1, t0)], rent).write.mode("append").parquet(f"{scratch}/rent")
    jobs.open_rentals_by_store(spark, f"{scratch}/rent", inventory, f"{scratch}/open", f"{scratch}/ck2")
    got = {r.store_id: (r.open_rentals, r.rentals) for r in jobs.read_open_rentals(spark, f"{scratch}/open").collect()}
    assert got == {1: (1, 2), 2: (1, 1)}


def test_customer_dump_upserts_are_idempotent(spark, scratch):
    dump = "Id string, FirstName string, LastName string, Email string, RegistrationDate string, State string, src_file string"
    d1 = [("1", "A", "B", "old@x", "2022-08-01", "S", "customers/2022-08-1/p.csv"),
          ("2", "C", "D", "c@x", "2022-08-01", "S", "customers/2022-08-1/p.csv")]
    d2 = [("1", "A", "B", "new@x", "2022-08-01", "T", "customers/2022-08-2/p.csv")]
    for rows in (d1, d2, d1):
        spark.createDataFrame(rows, dump).write.mode("append").parquet(f"{scratch}/in")
        jobs.customer_dumps_upsert(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck")
    table = {r.client_id: (r.email, str(r.last_seen)) for r in jobs.read_customer_table(spark, f"{scratch}/table").collect()}
    assert table == {1: ("new@x", "2022-08-02"), 2: ("c@x", "2022-08-01")}


def test_api_staging_drops_a_day_that_fails_later(spark, scratch):
    from tessera.streaming.api_staging import read_streamed_staging, stage_api_pages_stream
    schema = "source_id bigint, sale_date string, page int, status int, body string, fetched_at timestamp"
    t0 = dt.datetime(2022, 8, 2)
    # Made-up responses: day 1 lands page 1, then page 2 arrives as a server error.
    rec = '[{"client": "A", "purchase_date": "2022-08-01", "product": "TV", "price": 3}]'
    first = [(1, "2022-08-01", 1, 200, rec, t0), (1, "2022-08-02", 1, 200, rec, t0),
             (1, "2022-08-02", 2, 404, "{}", t0)]
    spark.createDataFrame(first, schema).write.mode("append").parquet(f"{scratch}/in")
    stage_api_pages_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    assert sorted(r.sale_date for r in read_streamed_staging(spark, f"{scratch}/out").collect()) == \
        ["2022-08-01", "2022-08-02"]
    later = [(1, "2022-08-01", 2, 500, "error", t0 + dt.timedelta(minutes=1)),
             (1, "2022-08-02", 1, 200, rec, t0 + dt.timedelta(minutes=2))]
    spark.createDataFrame(later, schema).write.mode("append").parquet(f"{scratch}/in")
    stage_api_pages_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    staged = read_streamed_staging(spark, f"{scratch}/out").collect()
    assert [(r.sale_date, r.page, r.pos) for r in staged] == [("2022-08-02", 1, 0)]


def test_sales_stream_reads_csv_deliveries(spark, scratch):
    import os
    os.makedirs(f"{scratch}/sales/2022-09-01")
    # Made-up delivery file with an empty price field.
    with open(f"{scratch}/sales/2022-09-01/part-1.csv", "w") as f:
        f.write("CustomerId,PurchaseDate,Product,Price\n7,2022-09-01,TV,$5\n8,2022/9/1,Phone,\n")
    jobs.sales_files_to_silver(spark, f"{scratch}/sales", f"{scratch}/silver", f"{scratch}/bad",
                               f"{scratch}/ckpt", fmt="csv")
    silver = sorted((r.client_id, r.price) for r in spark.read.parquet(f"{scratch}/silver").collect())
    assert silver == [(7, 5), (8, None)]
    bad = spark.read.parquet(f"{scratch}/bad").collect()
    assert [(r.Price, r.src_file.endswith("2022-09-01/part-1.csv")) for r in bad] == [("", True)]
