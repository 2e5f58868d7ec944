"""Counts of raw sales lines, one of which fills most of the table (all made up for the test)."""

import re

from tessera.plans.retail import quality
from test_plans import plan

LINE = "CustomerId string, PurchaseDate string, Product string, Price string, src_file string"
FILE = "sales/2022-09-02/a.csv"


def _lines(spark):
    return spark.createDataFrame([("1", "2022-09-01", "TV", "5", FILE)] * 500 + [("2", "2022-09-02", "TV", "5", FILE)] * 2
                                 + [("x", "2022-09-02", "TV", "5", FILE), ("2", "2022-09-02", "tv", "5", FILE)], LINE)


def test_repeated_lines(spark):
    assert sorted((r.CustomerId, r.copies) for r in quality.repeated_sales_rows(_lines(spark)).collect()) == [("1", 500), ("2", 2)]
    assert [tuple(r) for r in quality.sales_quality_by_folder(_lines(spark)).collect()] == [("2022-09-02", 504, 1, 0, 0, 500, 500)]


def test_lines_are_dealt_to_parts_before_they_are_counted(spark):
    lines = _lines(spark)
    for report in (quality.repeated_sales_rows(lines), quality.sales_quality_by_folder(lines)):
        # The plan is written from the result down to the input.
        assert re.findall(r"Exchange|HashAggregate", plan(report).split("(1)")[0])[-1] == "Exchange"
