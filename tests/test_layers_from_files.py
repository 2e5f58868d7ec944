"""The layered run gives the same answer from raw files as from the tables."""

import csv
import os

import pytest

from tessera.catalog import Tables
from tessera.plans.retail import jobs, reports, run_layers


def _write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        w = csv.writer(f, lineterminator="\n")
        w.writerow(header)
        w.writerows(["" if v is None else v for v in r] for r in rows)


def _by_file(df, cols):
    files = {}
    for r in df.collect():
        files.setdefault(r.src_file, []).append([r[c] for c in cols])
    return files


def test_layers_from_files_match_those_from_tables(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root, spread_facts=False)
    sales_cols = ["CustomerId", "PurchaseDate", "Product", "Price"]
    for src, rows in _by_file(t.raw_sales, sales_cols).items():
        _write_csv(f"{scratch}/{src}", sales_cols, rows)
    dump_cols = ["Id", "FirstName", "LastName", "Email", "RegistrationDate", "State"]
    for src, rows in _by_file(t.customer_dumps, dump_cols).items():
        _write_csv(f"{scratch}/{src}", dump_cols, rows)
    t.user_profiles.toPandas().to_json(f"{scratch}/profiles.jsonl", orient="records", lines=True)
    from_files = run_layers.run_retail_layers_from_files(
        spark, f"{scratch}/sales", f"{scratch}/customers", f"{scratch}/profiles.jsonl", f"{scratch}/warehouse")
    expected = jobs.sales_by_state_and_age(spark, root).collect()
    assert sorted(map(repr, from_files.collect())) == sorted(map(repr, expected))
    silver, gold = spark.table("silver.sales"), spark.table("gold.user_profiles_enriched")
    assert silver.count() == t.raw_sales.count()
    assert reports.top_state_for_product(silver, gold).collect() == jobs.top_state_tv_buyers(spark, root).collect()


def test_fields_survive_and_a_missing_one_fails_the_read(spark, scratch):
    # Made-up lines with quotes, commas, line breaks, outer spaces and empty fields.
    sales = [["7", "2022-09-01", ' a "TV", new\r\nor\nold ', "$5"], ["", "", "", ""]]
    _write_csv(f"{scratch}/sales/2022-09-01/a.csv", ["CustomerId", "PurchaseDate", "Product", "Price"], sales)
    people = [["7", "Ann", "", " a@x ", None, "Ohio"], [None, "Bo", "", "", "", ""]]
    for label in ("2022-08-9", "2022-08-10", "tmp"):
        _write_csv(f"{scratch}/customers/{label}/a.csv", ["Id", "FirstName", "LastName", "Email", "RegistrationDate", "State"],
                   people if label == "2022-08-10" else people * 2)
    with open(f"{scratch}/profiles.jsonl", "w") as file:
        file.write('{"state": "Ohio", "birth_date": "1990-01-01", "full_name": "Ann Lee", "phone_number": null, "email": "a@x"}\n')
    run_layers.register_bronze_files(spark, f"{scratch}/sales", f"{scratch}/customers", f"{scratch}/profiles.jsonl")
    assert sorted(map(list, spark.table("bronze.sales").collect())) == sorted(sales)
    assert sorted(map(tuple, spark.table("bronze.customers").collect())) == [
        ("", "Bo", None, None, None, None), ("7", "Ann", None, " a@x ", None, "Ohio")]
    with pytest.raises(Exception, match="phone_number is required"):
        spark.table("bronze.user_profiles").collect()


def test_a_null_in_a_required_field_fails_whoever_reads_it(spark, scratch, data_dir):
    rows = spark.createDataFrame([(None, "2022-09-01", "TV", "5", "sales/2022-09-01/a.csv")],
                                 "CustomerId string, PurchaseDate string, Product string, Price string, src_file string")
    rows.write.parquet(f"{scratch}/raw_sales")
    root = f"{data_dir}/sf0.001"
    run_layers.register_bronze(spark, f"{scratch}/raw_sales", f"{root}/customer_dumps.parquet", f"{root}/user_profiles.parquet")
    assert [r.Product for r in spark.table("bronze.sales").select("Product").collect()] == ["TV"]
    with pytest.raises(Exception, match="CustomerId is required"):
        spark.table("bronze.sales").collect()
