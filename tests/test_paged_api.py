"""The paged API source and the day extraction rules, on small made-up pages."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tessera.sources.paged_api import PagedSalesApi

# Made-up API answers: (source, day) -> list of (status, body) for pages 1, 2, ...
PAGES = {
    (1, "2022-08-01"): [(200, json.dumps([{"client": "Ann", "purchase_date": "2022-08-01",
                                           "product": "TV", "price": 500}] * 2)),
                        (200, json.dumps([{"client": "Bo", "purchase_date": "2022-08-01",
                                           "product": "Phone", "price": "300"}])),
                        (404, '{"message": "no such page"}')],
    (1, "2022-08-02"): [(200, "[]")],
    (1, "2022-08-03"): [(404, '{"message": "no such page"}')],
    (2, "2022-08-01"): [(200, json.dumps([{"client": "Cy", "purchase_date": "2022-08-01",
                                           "product": "TV", "price": 1}])),
                        (500, "server error")],
    # An API that answers every page with status 200 and an error object.
    (3, "2022-08-01"): [(200, '{"error": "busy"}')] * 50,
}


class FilePages(PagedSalesApi):
    @classmethod
    def name(cls):
        return "file_pages"

    @staticmethod
    def fetch_page(options, source_id, sale_date, page):
        if options.get("token", "secret") != "secret":
            return 401, "unknown token"
        answers = PAGES.get((source_id, sale_date), [])
        if page <= len(answers):
            return answers[page - 1]
        return 404, '{"message": "no such page"}'


def _responses(spark):
    spark.dataSource.register(FilePages)
    return (spark.read.format("file_pages")
            .option("sources", "1,2").option("dates", "2022-08-01,2022-08-02,2022-08-03").load())


def test_reader_fetches_until_the_day_ends(spark):
    rows = {(r.source_id, r.sale_date): r for r in _responses(spark)
            .groupBy("source_id", "sale_date").agg(F.max("page").alias("last"),
                                                     F.max_by("status", "page").alias("status")).collect()}
    assert rows[(1, "2022-08-01")].last == 3 and rows[(1, "2022-08-01")].status == 404
    assert rows[(1, "2022-08-02")].last == 1
    assert rows[(2, "2022-08-01")].status == 500
    assert rows[(2, "2022-08-03")].last == 1
