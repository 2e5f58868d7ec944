"""Learning jobs: held-out accuracy on made-up rows, recommendation rules,
and a forecast back-test on the rental tables."""

import datetime as dt
import random
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from tessera.catalog import Tables
from tessera.plans.learning import buyer_age, forecast, recommend


def test_age_model_learns_a_planted_signal(spark):
    # Made-up buyers: each age band prefers its own product, with noise.
    rng = random.Random(1)
    bands = [20, 30, 40, 50, 60]
    products = {20: "Game console", 30: "Phone", 40: "Laptop", 50: "TV", 60: "Fridge"}
    sales, gold = [], []
    for client in range(1, 601):
        band = bands[client % 5]
        gold.append((client, dt.date(2022 - band - 5, 1, 1)))
        for _ in range(6):
            product = products[band] if rng.random() < 0.7 else rng.choice(list(products.values()))
            sales.append((client, dt.date(2022, 9, rng.randrange(1, 28)), product, rng.randrange(100, 900)))
    sales_df = spark.createDataFrame(sales, "client_id long, purchase_date date, product_name string, price long")
    gold_df = spark.createDataFrame(gold, "client_id long, birth_date date")
    feats, cols = buyer_age.client_features(sales_df)
    labelled = buyer_age.labelled_clients(feats, gold_df)
    train = labelled.where(F.col("client_id") % 4 != 0)
    test = labelled.where(F.col("client_id") % 4 == 0)
    model = buyer_age.train_age_model(train, cols)
    scored = buyer_age.predict_age_bands(model, test).join(test.select("client_id", "age_band"), "client_id")
    accuracy = scored.select(F.avg((F.col("predicted_age_band") == F.col("age_band")).cast("double"))).first()[0]
    assert accuracy > 0.8
    # One class for each band up to the largest, not for each year.
    assert model.stages[-1].numClasses == 7


def test_recommendations_are_unseen_and_complete(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    counts = recommend.rental_counts(t.rental, t.inventory, t.film)
    recs = recommend.recommend_films(t.rental, t.inventory, t.film)
    assert recs.join(counts, ["customer_id", "film_id"]).count() == 0
    films = counts.select("film_id").distinct().count()
    per_customer = recs.groupBy("customer_id").agg(F.count("*").alias("n"), F.countDistinct("film_id").alias("d"))
    seen = counts.groupBy("customer_id").agg(F.count("*").alias("seen"))
    check = seen.join(per_customer, "customer_id", "left").collect()
    assert all((r.n or 0) == min(10, films - r.seen) and r.n == r.d for r in check)


def test_forecast_backtest_is_close_to_history_mean(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.1")
    daily = forecast.daily_category_rentals(t.rental, t.inventory, t.film_category).cache()
    last = daily.agg(F.max("day")).first()[0]
    history = daily.where(F.col("day") <= F.date_sub(F.lit(last), 28))
    actual = daily.where(F.col("day") > F.date_sub(F.lit(last), 28))
    fc = forecast.seasonal_forecast(history, 28)
    joined = fc.join(actual, (fc.category_id == actual.category_id) & (fc.forecast_date == actual.day))
    assert joined.count() == actual.count()
    mae = joined.select(F.avg(F.abs(F.col("forecast_rentals") - F.col("rentals")))).first()[0]
    mean = history.groupBy("category_id").agg(F.avg("rentals").alias("m"))
    base = actual.join(mean, "category_id").select(F.avg(F.abs(F.col("m") - F.col("rentals")))).first()[0]
    zero = actual.select(F.avg("rentals")).first()[0]
    assert mae <= 1.05 * base and mae < zero


def test_recommendations_take_any_ids(spark):
    # Made-up rentals with ids beyond 32 bits.
    big = 2**40
    film = spark.createDataFrame([(big + f,) for f in range(6)], "film_id long")
    inventory = spark.createDataFrame([(f, big + f) for f in range(6)], "inventory_id long, film_id long")
    rental = spark.createDataFrame([(big + c, (c + k) % 6) for c in range(8) for k in range(3)], "customer_id long, inventory_id long")
    recs = recommend.recommend_films(rental, inventory, film).collect()
    assert {r.customer_id for r in recs} == {big + c for c in range(8)} and all(r.film_id >= big for r in recs)
    assert len(recs) == 8 * 3


def test_every_product_is_a_feature(spark):
    # Made-up sales of 30 products, one for each client.
    sales = spark.createDataFrame([(i, dt.date(2022, 9, 1), f"product {i}", 1) for i in range(30)],
                                  "client_id long, purchase_date date, product_name string, price long")
    features, names = buyer_age.client_features(sales)
    mixes = [sum(r[n] for n in names if n.startswith("mix_")) for r in features.collect()]
    assert len(mixes) == 30 and all(m == 1 for m in mixes)


def test_only_films_that_can_win_are_scored(spark, monkeypatch):
    # Made-up factors: films get ever shorter, customer 0 has seen all long ones, customer 1 likes none.
    rng = np.random.default_rng(5)
    films = (rng.normal(size=(60, 4)) * 0.8 ** np.arange(60)[:, None]).astype("float32")
    customers = rng.normal(size=(50, 4)).astype("float32")
    films[:, 0] = abs(films[:, 0])
    customers[1] = (-1, 0, 0, 0)
    seen = {c: set(range(40)) if c == 0 else {(c * 7 + n) % 60 for n in range(c % 5 + 1)} for c in range(50)}
    factors = [spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(rows)], "id int, features array<float>")
               for rows in (customers, films)]
    counts = spark.createDataFrame([(c, f, 1) for c in seen for f in seen[c]], "customer_id int, film_id int, rentals long")
    scored = []
    best_in_bands = recommend._best_in_bands

    def counted(pairs, *rest):
        scored.append(pairs.count())
        return best_in_bands(pairs, *rest)

    monkeypatch.setattr(recommend, "_best_in_bands", counted)
    monkeypatch.setattr(recommend, "BLOCK_CUSTOMERS", 7)
    model = SimpleNamespace(userFactors=factors[0], itemFactors=factors[1])
    found = {(r.customer_id, r.rank): r.film_id for r in recommend.recommend_unseen(model, counts, 3, band_films=6).collect()}
    scores = customers @ films.T
    expected = {(c, rank): film for c in seen for rank, film in
                enumerate(sorted(set(range(60)) - seen[c], key=lambda f: -scores[c, f])[:3], 1)}
    assert found == expected
    # Ten bands: one for all customers, then less than half of the rest.
    assert scored[0] == 50 and 0 < scored[1] < 50 * 9 / 2
