"""Baskets and recipients on made-up sales, with one client that holds most of them."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from tessera.plans.retail import baskets, recipients

SALES = "client_id long, purchase_date date, product_name string, price long"
GOLD = "client_id long, email string, first_name string, last_name string"
D1, D2 = dt.date(2022, 9, 1), dt.date(2022, 9, 2)


@pytest.mark.parametrize("tile", [3, 200])
def test_products_bought_together(spark, tile):
    # Client 1 fills one very large basket with repeated rows; two products differ in case and spaces only.
    large = [f"p{i}" for i in range(40)]
    rows = [(1, D1, name, 1) for name in large * 3] + [(2, D1, " TV", 1), (2, D1, "tv", 1), (2, D1, "P1", 1), (2, D2, "tv", 1),
            (3, D1, "p1", 1), (3, D1, "", 1), (None, D1, "tv", 1), (None, D1, "p1", 1), (4, None, "tv", 1), (4, None, "p1", 1)]
    found = {(r.product_a, r.product_b): (r.baskets, r.lift)
             for r in baskets.products_bought_together(spark.createDataFrame(rows, SALES), tile).collect()}
    sets = [set(large), {"tv", "p1"}, {"tv"}, {"p1", ""}]
    holding = Counter(product for basket in sets for product in basket)
    together = Counter(pair for basket in sets for pair in combinations(sorted(basket), 2))
    assert set(found) == set(together)
    for (a, b), n in together.items():
        assert found[a, b] == (n, pytest.approx(n * len(sets) / holding[a] / holding[b]))


def test_baskets_read_the_sales_once(spark, scratch):
    spark.createDataFrame([(1, D1, "tv", 1), (1, D1, "phone", 1)], SALES).write.parquet(f"{scratch}/sales")
    sales = spark.read.parquet(f"{scratch}/sales")
    pairs = baskets.products_bought_together(sales)
    assert [r.baskets for r in pairs.collect()] == [1]
    assert pairs.inputFiles() and not set(pairs.inputFiles()) & set(sales.inputFiles())


def test_notification_recipients(spark):
    gold = [(1, "A@x ", None, "Lee"), (2, "a@x", "Ann", "Lee"), (2, "b@x", " ", None), (2, "a@X", "Ann", "Lee"), (3, "a@x", "Al", "Lee"),
            (None, "a@x", "Abe", "Lee"), (4, "c@x", "Cy", "Low"), (5, None, "Di", "May"), (5, "  ", "Di", "May"), (6, "f@x", "Flo", "Nye")]
    sales = [(1, D1, "TV", 1)] * 500 + [(2, D2, "TV", 1), (2, D1, "TV", 1), (6, None, "TV", 1), (5, D1, "TV", 1), (None, D1, "TV", 1)]
    found = recipients.notification_recipients(spark.createDataFrame(sales, SALES), spark.createDataFrame(gold, GOLD))
    assert sorted(map(tuple, found.collect())) == [("a@x", "Ann", "Lee", 3, 502, D2), ("b@x", " ", None, 1, 2, D2),
                                                   ("f@x", "Flo", "Nye", 1, 1, None)]
