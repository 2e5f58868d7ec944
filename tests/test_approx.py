"""Approximate views against exact answers computed from the same tables."""

import math
from collections import Counter

from pyspark.sql import functions as F
from tessera.plans.rentals import analytics, jobs as rentals
from tessera.plans.retail import approx, jobs as retail


def test_price_quantiles_have_ranks_near_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sales = retail.silver_sales(spark, root).where(F.col("price").isNotNull())
    prices = {}
    for r in sales.select("product_name", "price").collect():
        prices.setdefault(r.product_name, []).append(r.price)
    for r in approx.approx_price_quantiles_by_product(sales).collect():
        values = sorted(prices[r.product_name])
        n = len(values)
        assert r.n == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_clients_are_exactly_the_heavy_ones(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sales = retail.silver_sales(spark, root).where(F.col("client_id").isNotNull())
    total = sales.count()
    counts = {r.client_id: r["count"] for r in sales.groupBy("client_id").count().collect()}
    got = {r.client_id: r for r in approx.approx_heavy_clients(sales).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[c] >= 0.005 * total for c in got)
    assert all(abs(got[c].sales - counts[c]) <= 0.001 * total for c in got)


def test_sample_is_stratified_and_repeatable(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    sizes = {r.product_name: r["count"] for r in retail.silver_sales(spark, root).groupBy("product_name").count().collect()}
    first = retail.sample_sales_by_product(spark, root).collect()
    picked = Counter(r.product_name for r in first)
    for product, n in sizes.items():
        if n >= 100:
            assert picked.get(product, 0) >= 1
        if n >= 100_000:
            assert 0.005 * n <= picked[product] <= 0.015 * n
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    again = retail.sample_sales_by_product(spark, root).collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))


def test_sample_picks_rows_where_they_are_read(spark):
    # Made-up sales: one product's rows have draws above the share, so its smallest draw is picked.
    rows = [(i, None, "TV", i, (i + 50) / 1000) for i in range(100)] + [(i, None, "Phone", i, i / 100) for i in range(100)]
    sales = spark.createDataFrame(rows, "client_id long, purchase_date date, product_name string, price long, draw double")
    sample = approx.sample_sales_by_product(sales)
    assert sorted((r.product_name, r.client_id) for r in sample.collect()) == [("Phone", 0), ("TV", 0)]
    # The row count of each product is never joined to all of its rows.
    assert "SortMergeJoin" not in sample._jdf.queryExecution().executedPlan().toString()


def test_each_film_has_one_sketch(spark):
    rental = spark.range(0, 400, 1, 8).selectExpr("id % 20 as inventory_id", "id as customer_id")
    inventory = spark.range(20).selectExpr("id as inventory_id", "id % 5 as film_id")
    found = analytics.approx_distinct_renters_by_film(rental, inventory)
    assert {r.film_id: r.rentals for r in found.collect()} == {film: 80 for film in range(5)}
    # The only shuffle by film comes before the sketches are made.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(film_id" in plan and "REPARTITION_BY_NUM" in plan
    assert not any("hashpartitioning(film_id" in line and "ENSURE_REQUIREMENTS" in line for line in plan.splitlines())
