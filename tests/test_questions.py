"""The questions that the tables exist for, on small made-up rows with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tessera.plans.rentals import analytics
from tessera.plans.retail import reports


@pytest.fixture(scope="module")
def t(spark):
    """Three films: 1 (Ann, Bob; Children) with two copies, 2 (Ann; Children and Drama), 3 (Cy; Drama) without a copy."""
    tables = {
        "film": ([(1, "One"), (2, "Two"), (3, "Three")], "film_id long, title string"),
        "category": ([(3, "Children"), (7, "Drama"), (8, "Empty")], "category_id long, name string"),
        "film_category": ([(1, 3), (2, 3), (2, 7), (3, 7), (99, 7)], "film_id long, category_id long"),
        "actor": ([(1, "ANN", "LEE"), (2, "BOB", "RAY"), (3, "CY", "POE"), (4, "ANN", "LEE")],
                  "actor_id long, first_name string, last_name string"),
        "film_actor": ([(1, 1), (2, 1), (1, 2), (3, 3)], "actor_id long, film_id long"),
        "inventory": ([(10, 1), (11, 1), (20, 2)], "inventory_id long, film_id long"),
        "rental": ([(100, 10), (101, 11), (102, 20), (103, 20), (104, 20)], "rental_id long, inventory_id long"),
        # Rental 100 is paid twice, 101 not at all; a payment without a rental belongs to no film.
        "payment": ([(1, 100, Decimal("2.50")), (2, 100, Decimal("1.00")), (3, 102, Decimal("4.00")), (4, 103, Decimal("0.99")),
                     (5, None, Decimal("50.00"))], "payment_id long, rental_id long, amount decimal(5,2)"),
    }
    return {name: spark.createDataFrame(*table) for name, table in tables.items()}


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_films_per_category(t):
    assert rows(analytics.films_per_category(t["film"], t["film_category"], t["category"])) == [(3, "Children", 2), (7, "Drama", 2)]


def test_top_actors(t):
    bridge = t["actor"], t["film_actor"], t["film"], t["inventory"], t["rental"]
    assert rows(analytics.top_actors_by_rentals(*bridge)) == [(1, "ANN LEE", 5), (2, "BOB RAY", 2)]
    assert rows(analytics.top_actors_by_revenue(*bridge, t["payment"])) == [(1, "ANN", "LEE", Decimal("8.49")), (2, "BOB", "RAY", Decimal("3.50"))]


def test_top_category_by_revenue(t):
    found = analytics.top_category_by_revenue(t["film"], t["film_category"], t["category"], t["inventory"], t["rental"], t["payment"])
    assert rows(found) == [(3, "Children", Decimal("8.49"))]


def test_films_without_inventory(t):
    assert rows(analytics.films_without_inventory(t["film"], t["inventory"])) == [("Three",)]


def test_top_actors_in_category(t):
    found = analytics.top_actors_in_category(t["actor"], t["film_actor"], t["film"], t["film_category"], t["category"])
    assert rows(found) == [(1, "ANN LEE", 2), (2, "BOB RAY", 1)]


def test_states_and_ages_of_buyers(spark):
    gold = spark.createDataFrame([(1, "Ohio", dt.date(2002, 9, 5)), (2, "Utah", dt.date(1991, 9, 6)), (3, None, dt.date(1995, 1, 1)), (4, "Iowa", None)],
                                 "client_id long, state string, birth_date date")
    days = [(1, 4), (1, 5), (1, 11), (2, 5), (2, 6), (3, 1), (3, 2), (4, 1), (9, 1)]
    sales = spark.createDataFrame([(client, dt.date(2022, 9, day), "TV", 10) for client, day in days]
                                  + [(1, dt.date(2022, 9, 6), "Phone", None), (1, dt.date(2022, 8, 31), "TV", 10)],
                                  "client_id long, purchase_date date, product_name string, price long")
    # Client 1 turns 20 on the 5th and client 2 turns 31 on the 6th, so each buys one TV in range; the tie goes to Ohio.
    assert rows(reports.top_state_for_product(sales, gold)) == [("Ohio", 1)]
    assert sorted(rows(reports.sales_by_state_and_age(sales, gold)), key=repr) == sorted(
        [("Ohio", 19, 2, 20), ("Ohio", 20, 3, 20), ("Utah", 30, 1, 10), ("Utah", 31, 1, 10), (None, 27, 2, 20), ("Iowa", None, 1, 10)], key=repr)
