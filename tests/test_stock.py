"""Contradicted returns and stock gaps on made-up rentals, with one very busy copy."""

import datetime as dt
import random

from tessera.plans.rentals import stock

RENTAL = "rental_id long, inventory_id long, customer_id long, rental_date timestamp, return_date timestamp"
START = dt.datetime(2023, 1, 30)


def test_contradicted_returns(spark):
    draw = random.Random(4)
    rows = []
    for rental_id in range(600):
        # Copy 1 is rented most of the time; rentals may start together, and months may pass without one.
        copy = 1 if draw.random() < 0.8 else draw.randrange(2, 30)
        begin = START + dt.timedelta(hours=draw.choice([draw.randrange(400), draw.randrange(4000, 4400)]))
        end = None if draw.random() < 0.2 else begin + dt.timedelta(hours=draw.randrange(5))
        rows.append((rental_id, copy, 7, begin, end))
    expected, following = [], {}
    for row in sorted(rows, key=lambda row: (row[3], row[0]), reverse=True):
        after = following.get(row[1])
        if after and (row[4] is None or row[4] > after[3]):
            expected.append((*row, after[0], after[3]))
        following[row[1]] = row
    found = stock.contradicted_returns(spark.createDataFrame(rows, RENTAL)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected)) and len(expected) > 100


def test_stock_gaps_by_store(spark):
    film = spark.createDataFrame([(1, "Busy"), (2, "Busy"), (3, "Quiet"), (4, "No copy")], "film_id long, title string")
    # Film 9 isn't in the film table, but its store 5 counts as a store.
    copies = [(10, 1, 1), (11, 1, 2), (12, 1, 2), (20, 2, 3), (21, 2, 1), (30, 3, 1), (90, 9, 5)]
    inventory = spark.createDataFrame(copies, "inventory_id long, film_id long, store_id int")
    rentals = [10] * 300 + [11] * 2 + [21] * 200 + [30] + [90] * 900 + [77]
    rental = spark.createDataFrame([(i, copy) for i, copy in enumerate(rentals)], "rental_id long, inventory_id long")
    found = stock.stock_gaps_by_store(film, inventory, rental).collect()
    assert sorted(map(tuple, found)) == [(2, 2, "Busy", 200, 2, 1, 1), (3, 1, "Busy", 302, 3, 2, 2),
                                         (5, 1, "Busy", 302, 3, 2, 2), (5, 2, "Busy", 200, 2, 1, 1)]
