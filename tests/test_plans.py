"""Physical plans have the shape the jobs are designed for."""

import contextlib
import io

import pytest

from tessera.catalog import Tables
from tessera.plans.rentals import jobs as rentals
from tessera.plans.retail import jobs as retail
from tessera.plans.retail import snapshots
from tessera.sinks import versioned


def history(spark, root):
    return snapshots.customer_change_history(Tables(spark, root).customer_dumps)


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_product_filter_reaches_the_scan(spark, data_dir):
    p = plan(retail.top_state_tv_buyers(spark, f"{data_dir}/sf0.01"))
    assert "EqualTo(Product,TV)" in p
    sales_scan = [ln for ln in p.splitlines() if "ReadSchema" in ln and "Product" in ln][0]
    assert "src_file" not in sales_scan and "Price" not in sales_scan


def test_sales_are_reduced_before_the_gold_join(spark, data_dir):
    p = plan(retail.sales_by_state_and_age(spark, f"{data_dir}/sf0.01"))
    assert "partial_count" in p and "partial_sum(price" in p


def test_anti_joins_and_top_k(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert "LeftAnti" in plan(rentals.films_without_inventory(spark, root))
    assert "LeftAnti" in plan(rentals.rentals_without_payment(spark, root))
    assert "TakeOrderedAndProject" in plan(rentals.top_actors_by_rentals(spark, root))


@pytest.mark.parametrize("job", [retail.top_state_tv_buyers, retail.sales_by_state_and_age,
                                 retail.sales_quality_by_folder, history,
                                 rentals.top_actors_by_revenue, rentals.top_films_per_category])
def test_no_python_in_the_hot_path(spark, data_dir, job):
    p = plan(job(spark, f"{data_dir}/sf0.01"))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "WholeStageCodegen" in p or "Codegen" in p or "HashAggregate" in p


def test_costar_pruning_matches_the_full_count(spark):
    import random
    from tessera.plans.rentals import analytics
    rng = random.Random(9)
    # Made-up casts: a few busy actors, many rare ones, and one film with a huge cast.
    rows = [(a, f) for f in range(300) for a in rng.sample(range(1, 40), 4)]
    rows += [(a, 999) for a in range(100, 400)]
    fa = spark.createDataFrame(rows, "actor_id long, film_id long")
    actors = spark.createDataFrame([(a, "F", "L") for a in range(1, 400)], "actor_id long, first_name string, last_name string")
    for seed in (3, 50, 1000):
        got = [tuple(r) for r in analytics.top_costar_pairs(fa, actors, 10, seed_actors=seed).collect()]
        full = sorted(((a, b, n) for (a, b), n in _brute_pairs(rows).items()), key=lambda t: (-t[2], t[0], t[1]))[:10]
        assert sorted((g[0], g[1], g[4]) for g in got) == sorted(full)


def _brute_pairs(rows):
    films = {}
    for a, f in set(rows):
        films.setdefault(f, set()).add(a)
    counts = {}
    for cast in films.values():
        for a in cast:
            for b in cast:
                if a < b:
                    counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def test_only_live_versions_are_read(spark, scratch):
    for n in range(10):
        versioned.write_version(spark.createDataFrame([(1, n)], "day int, n int"), scratch, ["day"])
    newest = versioned.read_newest(spark, scratch, "n int, day int", ["day"])
    assert [row.n for row in newest.collect()] == [9]
    assert len(newest.inputFiles()) <= 1 + 10  # one version's file, and the index
    folders = {path.split("version=")[1].split("/")[0] for path in newest.inputFiles() if "version=" in path}
    assert len(folders) == 1
