"""Sources and sinks: round trips through real files in a fresh folder."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.cleaning import require
from tessera.plans.retail.layers import SALES_COLUMNS
from tessera.sinks import files as sinks

STAGED = "source_id bigint, sale_date string, page int, pos int, client string, purchase_date date, " \
         "product string, price int"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_avro_round_trip_keeps_dates_and_ints(spark, scratch):
    rows = [(1, "2022-08-01", 1, 0, "Ann", dt.date(2022, 8, 1), "TV", 500),
            (1, "2022-08-02", 1, 3, "Bo", dt.date(2022, 7, 30), "Phone", 2 ** 31 - 1)]
    df = spark.createDataFrame(rows, STAGED)
    sinks.write_staged_avro(df, f"{scratch}/staged")
    back = sinks.read_staged_avro(spark, f"{scratch}/staged")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_avro_rejects_a_null_in_a_required_field(spark, scratch):
    df = spark.createDataFrame([(1, "2022-08-01", 1, 0, None, dt.date(2022, 8, 1), "TV", 5)], STAGED)
    with pytest.raises(Exception):
        sinks.write_staged_avro(df, f"{scratch}/staged")


def test_staging_replaces_only_the_days_written(spark, scratch):
    day1 = spark.createDataFrame([(1, "2022-08-01", 1, 0, "A", dt.date(2022, 8, 1), "TV", 1),
                                  (1, "2022-08-01", 1, 1, "B", dt.date(2022, 8, 1), "TV", 2)], STAGED)
    day2 = spark.createDataFrame([(1, "2022-08-02", 1, 0, "C", dt.date(2022, 8, 2), "TV", 3)], STAGED)
    sinks.write_staged_avro(day1.unionByName(day2), f"{scratch}/staged")
    rerun = spark.createDataFrame([(1, "2022-08-01", 1, 0, "Z", dt.date(2022, 8, 1), "TV", 9)], STAGED)
    sinks.write_staged_avro(rerun, f"{scratch}/staged")
    back = {(r.sale_date, r.pos): r.client for r in sinks.read_staged_avro(spark, f"{scratch}/staged").collect()}
    assert back == {("2022-08-01", 0): "Z", ("2022-08-02", 0): "C"}


def test_staged_files_do_not_grow_with_the_days(spark, scratch):
    rows = [(source, f"2022-08-{day:02}", 1, 0, "A", dt.date(2022, 8, day), "TV", source) for source in (1, 2) for day in range(1, 21)]
    sinks.write_staged_avro(spark.createDataFrame(rows, STAGED).coalesce(1), f"{scratch}/staged")
    assert sum(name.endswith(".avro") for _, _, names in os.walk(scratch) for name in names) == 1
    assert sorted(map(tuple, sinks.read_staged_avro(spark, f"{scratch}/staged").collect())) == sorted(rows)


def test_each_page_is_a_json_file(spark, scratch):
    rows = [(1, "2022-08-01", 1, '["é"]'), (1, "2022-08-01", 2, "[1,\n2]"), (None, "1/8: 50%", 1, "[]")]
    pages = spark.createDataFrame(rows, "source_id bigint, sale_date string, page int, body string")
    sinks.write_landed_pages(pages, f"file://{scratch}/landing", "run-1")
    assert sum(name.endswith(".json") for _, _, names in os.walk(f"{scratch}/landing/data") for name in names) == 3
    assert set(map(tuple, sinks.read_landed_pages(spark, f"file://{scratch}/landing").collect())) == set(rows)


def test_replace_table_keeps_the_old_version_when_validation_fails(spark, scratch):
    good = spark.createDataFrame([("a",), ("b",)], "v string")
    sinks.replace_table(spark, good, "testdb.values", scratch)
    bad = spark.createDataFrame([("c",), (None,)], "v string").select(require("v", "v is required").alias("v"))
    with pytest.raises(Exception):
        sinks.replace_table(spark, bad, "testdb.values", scratch)
    assert sorted(r.v for r in spark.table("testdb.values").collect()) == ["a", "b"]


def test_partitioned_table_keeps_null_dates(spark, scratch):
    df = spark.createDataFrame([(1, dt.date(2022, 9, 1)), (2, None), (3, dt.date(2022, 9, 1))],
                               "id long, purchase_date date")
    sinks.write_partitioned(df, f"{scratch}/sales", "purchase_date")
    back = spark.read.parquet(f"{scratch}/sales")
    assert sorted((r.id, r.purchase_date) for r in back.collect()) == \
        [(1, dt.date(2022, 9, 1)), (2, None), (3, dt.date(2022, 9, 1))]
    assert back.where(F.col("purchase_date") == "2022-09-01").count() == 2


def test_a_replaced_table_is_there_at_any_time(spark, scratch):
    first = spark.createDataFrame([(1, None), (2, "b")], "id long, part string")
    sinks.replace_table(spark, first, "testdb.parts", scratch, partition_by="part")
    reader = spark.table("testdb.parts")
    table = sinks.replace_table(spark, first.where("id = 2"), "testdb.parts", scratch)
    # A reader that began before the replacement still finds the rows of then.
    assert sorted(r.id for r in reader.collect()) == [1, 2] and [tuple(r) for r in table.collect()] == [(2, "b")]
