"""Redelivered sales folders replace their own rows and nothing else."""

import datetime as dt
import os

from tessera.plans.retail import deliveries

RAW = "CustomerId string, PurchaseDate string, Product string, Price string, src_file string"


def day(number, month=9):
    return dt.date(2022, month, number)


def versions(root):
    """How many versions each purchase date has."""
    found = {}
    for version in os.listdir(f"{root}/sales/data"):
        if version.startswith("version="):
            for partition in os.listdir(f"{root}/sales/data/{version}"):
                found[partition.split("=")[1]] = found.get(partition.split("=")[1], 0) + 1
    return found


def load(spark, root, *rows):
    lines = [(client, date, "TV", "5", f"sales/{folder}/a.csv") for client, date, folder in rows]
    table = deliveries.load_deliveries(spark, spark.createDataFrame(lines, RAW), root)
    return sorted(((r.client_id, r.purchase_date) for r in table.collect()), key=repr)


def test_a_redelivery_rewrites_only_the_dates_it_touches(spark, scratch):
    # Made-up sales: a late row, repeated rows, a date that can't be read, and a folder beside them.
    first = [("1", "2022-08-31", "2022-09-01"), ("2", "2022-09-01", "2022-09-01"), ("2", "2022-09-01", "2022-09-01"),
             ("3", "?", "2022-09-01"), ("4", "2022-09-01", "2022-09-02"), ("5", "?", "2022-09-02"), ("6", "2022-09-02", "2022-09-02")]
    assert len(load(spark, scratch, *first)) == 7
    again = [("2", "2022-09-01", "2022-09-01"), ("7", "2022-09-03", "2022-09-01")]
    expected = [(2, day(1)), (4, day(1)), (5, None), (6, day(2)), (7, day(3))]
    assert load(spark, scratch, *again) == sorted(expected, key=repr)
    assert versions(scratch)["2022-09-02"] == 1 and versions(scratch)["2022-09-01"] == 2
    assert load(spark, scratch, *again) == sorted(expected, key=repr)


def test_a_stopped_load_is_repaired_by_the_next(spark, scratch, monkeypatch):
    load(spark, scratch, ("1", "2022-09-01", "2022-09-01"), ("2", "2022-09-01", "2022-09-02"))
    write, calls = deliveries.versioned.write_version, []

    def stopping(rows, root, *more, **options):
        calls.append(root)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return write(rows, root, *more, **options)

    monkeypatch.setattr(deliveries.versioned, "write_version", stopping)
    try:
        load(spark, scratch, ("9", "2022-09-05", "2022-09-01"))
    except RuntimeError:
        pass
    # The next delivery of the folder has neither of the earlier dates.
    assert load(spark, scratch, ("3", "2022-09-07", "2022-09-01")) == [(2, day(1)), (3, day(7))]
