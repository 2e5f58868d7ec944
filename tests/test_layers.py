"""Layer rules on small made-up customers, profiles and dumps."""

import datetime as dt

import pytest

from tessera.catalog import Tables
from tessera.plans.retail import jobs as retail, layers, reports, snapshots

CUSTOMER_COLS = "client_id bigint, first_name string, last_name string, email string, " \
                "registration_date date, state string"
PROFILE_COLS = "state string, birth_date date, full_name string, phone_number string, email string"
DUMP_COLS = "Id string, FirstName string, LastName string, Email string, RegistrationDate string, " \
            "State string, src_file string"


def _customers(spark):
    # Made-up customers and profiles covering each enrichment case.
    reg = dt.date(2022, 8, 1)
    customers = spark.createDataFrame([
        (1, "Ada", "Stone", "ada@x", reg, "Ohio"),
        (2, None, "Reed", "kit@x", reg, None),
        (3, "Lou", "Park", "lou@x", reg, "Maine"),
        (4, None, None, "sol@x", reg, None),
        (5, None, None, "jo@x", reg, None),
        (6, "Two", "Rows", "dup@x", reg, "Iowa"),
        (7, "No", "Email", None, reg, " "),
    ], CUSTOMER_COLS)
    born = dt.date(1990, 1, 1)
    profiles = spark.createDataFrame([
        ("Utah", born, "Addie Stone", "p1", "ada@x"),
        ("Iowa", born, "Kit Reed", "p2", "kit@x"),
        ("Texas", born, "Sol", "p3", "sol@x"),
        ("Idaho", born, "Jo Ann Lake", "p4", "jo@x"),
        ("Ohio", born, "Dup One", "p5", "dup@x"),
        ("Utah", born, "Dup Two", "p6", "dup@x"),
    ], PROFILE_COLS)
    return customers, profiles


def _by_id(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.client_id, []).append((r.first_name, r.last_name, r.state))
    return out


def test_gold_as_coded(spark):
    gold = _by_id(layers.gold_profiles_as_coded(*_customers(spark)))
    assert gold[1] == [("Ada", "Stone", "Utah")]
    assert gold[2] == [(None, "Reed", "Iowa")]
    assert gold[3] == [(None, None, None)]
    assert gold[4] == [(None, None, "Texas")]
    assert gold[5] == [(None, None, "Idaho")]
    assert len(gold[6]) == 2


def test_gold_enriched(spark):
    gold = _by_id(layers.gold_profiles_enriched(*_customers(spark)))
    assert gold[1] == [("Ada", "Stone", "Ohio")]
    assert gold[2] == [("Kit", "Reed", "Iowa")]
    assert gold[3] == [("Lou", "Park", "Maine")]
    assert gold[4] == [("Sol", None, "Texas")]
    assert gold[5] == [("Jo", "Ann", "Idaho")]
    assert len(gold[6]) == 2
    assert gold[7] == [("No", "Email", None)]


def _dumps(spark, labels):
    rows = []
    for label in labels:
        rows.append(("1", "A", "B", f"a{label}@x", "2022-08-01", "S", f"customers/{label}/part.csv"))
    return spark.createDataFrame(rows, DUMP_COLS)


def test_newest_dump_is_a_date_not_text(spark):
    dumps = _dumps(spark, ["2022-08-9", "2022-08-10", "tmp"])
    assert layers.newest_dump_folders(dumps) == ["customers/2022-08-10/"]
    snap = layers.latest_customer_snapshot(dumps).collect()
    assert [r.Email for r in snap] == ["a2022-08-10@x"]


def test_no_dated_dump_is_an_error(spark):
    with pytest.raises(ValueError):
        layers.newest_dump_folders(_dumps(spark, ["tmp", "backup"]))


def test_silver_customers_dedupe_keeps_real_differences(spark):
    rows = [("1", "A", "B", "a@x", "2022-08-01", "S", "customers/2022-08-01/p.csv"),
            ("1", "A", "B", "a@x", "2022/8/1", "S", "customers/2022-08-01/p.csv"),
            ("1", "A", "B", "other@x", "2022-08-01", "S", "customers/2022-08-01/p.csv"),
            (" 02", None, None, None, "bad", None, "customers/2022-08-01/p.csv")]
    dumps = spark.createDataFrame(rows, DUMP_COLS)
    silver = layers.silver_customers(layers.bronze_customers(dumps)).collect()
    assert sorted((r.client_id, r.email) for r in silver if r.client_id == 1) == [(1, "a@x"), (1, "other@x")]
    assert [r.registration_date for r in silver if r.client_id == 2] == [None]


def test_silver_sales_keeps_repeats_and_nulls(spark):
    rows = [("7", "2022-09-01", "TV", "$5", "sales/2022-09-01/a.csv")] * 2 + \
           [("x", "01.09.2022", "tv", "USD", "sales/2022-09-01/a.csv")]
    raw = spark.createDataFrame(rows, "CustomerId string, PurchaseDate string, Product string, "
                                      "Price string, src_file string")
    out = layers.silver_sales(layers.bronze_sales(raw)).collect()
    assert len(out) == 3
    assert sorted((r.client_id, r.price) for r in out if r.client_id) == [(7, 5), (7, 5)]
    assert [(r.client_id, r.purchase_date, r.product_name, r.price) for r in out if not r.client_id] == \
        [(None, None, "tv", None)]


def test_profile_with_bad_birth_date_fails(spark):
    bad = spark.createDataFrame([("Ohio", "1990-02-30", "A B", "1", "a@x")],
                                "state string, birth_date string, full_name string, phone_number string, email string")
    with pytest.raises(Exception, match="birth_date is not a date"):
        layers.silver_user_profiles(layers.bronze_profiles(bad)).collect()


def test_merge_and_history_follow_dump_dates(spark):
    rows = [("1", "A", "B", "old@x", "2022-08-01", "S", "customers/2022-08-9/p.csv"),
            ("1", "A", "B", "new@x", "2022-08-01", "S", "customers/2022-08-10/p.csv"),
            ("1", "A", "B", "zzz@x", None, "S", "customers/2022-08-10/p.csv"),
            ("2", "C", "D", "c@x", "2022-08-01", "S", "customers/2022-08-9/p.csv"),
            ("1", "A", "B", "tmp@x", "2022-08-01", "S", "customers/tmp/p.csv")]
    dumps = spark.createDataFrame(rows, DUMP_COLS)
    merged = {r.client_id: r for r in snapshots.merge_customer_dumps(dumps).collect()}
    assert merged[1].email == "new@x" and str(merged[1].last_seen) == "2022-08-10"
    assert merged[2].email == "c@x" and str(merged[2].last_seen) == "2022-08-09"
    history = snapshots.customer_change_history(dumps).collect()
    two = [r for r in history if r.client_id == 2]
    assert len(two) == 1 and str(two[0].valid_to) == "2022-08-10" and not two[0].is_current
    one_current = sorted(r.email for r in history if r.client_id == 1 and r.is_current)
    assert one_current == ["new@x", "zzz@x"]


def test_spellings_of_one_day_form_one_dump(spark):
    snap = layers.latest_customer_snapshot(_dumps(spark, ["2022-08-8", "2022-08-9", "2022-08-09"])).collect()
    assert sorted(r.Email for r in snap) == ["a2022-08-09@x", "a2022-08-9@x"]


def test_newest_dump_is_pushed_into_the_scan(spark, data_dir):
    snap = layers.latest_customer_snapshot(Tables(spark, f"{data_dir}/sf0.001").customer_dumps)
    assert "StringStartsWith(src_file" in snap._jdf.queryExecution().executedPlan().toString()


def test_a_value_that_moves_between_columns_is_a_change(spark):
    rows = [("1", None, "Lee", "a@x", "2022-08-01", "S", "customers/2022-08-9/p.csv"),
            ("1", "Lee", None, "a@x", "2022-08-01", "S", "customers/2022-08-10/p.csv")]
    history = snapshots.customer_change_history(spark.createDataFrame(rows, DUMP_COLS)).collect()
    assert sorted((r.first_name or "", r.last_name or "", r.is_current) for r in history) == [("", "Lee", False), ("Lee", "", True)]


def test_state_mismatches_ignore_outer_spaces(spark):
    customers = spark.createDataFrame([(1, None, None, "a@x", None, "Ohio "), (2, None, None, "b@x", None, "Ohio"),
                                       (3, None, None, "c@x", None, " Utah")], CUSTOMER_COLS)
    profiles = spark.createDataFrame([("Utah", None, "A", "1", e) for e in ("a@x", "b@x", "c@x")], PROFILE_COLS)
    assert [tuple(r) for r in reports.state_mismatches(customers, profiles).collect()] == [("Ohio", "Utah", 2, 2)]


def test_jobs_leave_their_tables_behind(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job, table in ((retail.silver_sales, "silver.sales"), (retail.silver_customers, "silver.customers"),
                       (retail.silver_user_profiles, "silver.user_profiles"), (retail.gold_profiles_as_coded, "gold.user_profiles"),
                       (retail.gold_profiles_enriched, "gold.user_profiles_enriched"),
                       (retail.quarantine_raw_sales, "quarantine.raw_sales"),
                       (retail.customer_change_history, "silver.customer_history"),
                       (retail.register_bronze_tables, "bronze.sales")):
        rows = job(spark, root).count()
        assert rows > 0 and spark.table(table).count() == rows
    nulls = spark.table("silver.sales_null_counts").first()
    sales = spark.table("silver.sales")
    assert nulls.row_count == sales.count() and nulls.null_price == sales.where("price is null").count() > 0
    newest = layers.latest_customer_snapshot(Tables(spark, root).customer_dumps).count()
    assert spark.table("bronze.customers").count() == newest and spark.table("bronze.user_profiles").count() > 0
