"""Divergence of sources against its reference SQL, however the cube is cut."""

import os

import duckdb
import pytest

from compare import diff
from tessera.llm import jobs, source_divergence

SQL = os.path.join(os.path.dirname(source_divergence.__file__), "source_divergence.sql")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("sources, terms", [(64, 4096), (1, 50)])
def test_job_matches_sql(spark, data_dir, monkeypatch, folder, sources, terms):
    monkeypatch.setattr(source_divergence, "SOURCE_BLOCK", sources)
    monkeypatch.setattr(source_divergence, "TERM_BLOCK", terms)
    database = duckdb.connect()
    database.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/{folder}/documents.parquet')")
    with open(SQL, encoding="utf-8") as sql:
        assert diff(jobs.source_divergences(spark, f"{data_dir}/{folder}"), database, sql.read()) is None


def test_shares_of_two_sources(spark):
    # Made-up documents: two sources of one language, and a language without kept terms.
    rows = [("Sun rain", "en", "a")] * 2 + [("SUN, sun!", "en", "b"), (None, "en", "c"), ("été", None, "a"), ("", None, "b")]
    found = source_divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"), 2, 1)
    # a: sun 2, rain 2; b: sun 2; c: nothing; all together: sun 4, rain 2.
    a, b, c = {"sun": 500000001, "rain": 500000001}, {"sun": 666666667, "rain": 333333334}, {"sun": 500000001, "rain": 500000001}

    def apart(x, y):
        return sum((x[term] - y[term])**2 // (x[term] + y[term]) for term in x)

    typical = {"sun": 600000001, "rain": 400000001}
    special = (a["rain"] - typical["rain"])**2 // (a["rain"] + typical["rain"])
    expected = [("en", "a", "pair", "b", apart(a, b), 1), ("en", "a", "pair", "c", 0, 2),
                ("en", "b", "pair", "a", apart(a, b), 1), ("en", "b", "pair", "c", apart(b, c), 2),
                ("en", "c", "pair", "b", apart(b, c), 1), ("en", "c", "pair", "a", 0, 2),
                ("en", "a", "term", "rain", special, 1),
                ("en", "b", "term", "sun", (b["sun"] - typical["sun"])**2 // (b["sun"] + typical["sun"]), 1),
                ("", "a", "pair", "b", 0, 1), ("", "b", "pair", "a", 0, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_terms_across_slices(monkeypatch):
    monkeypatch.setattr(source_divergence, "_SLICE_BYTES", 7)
    text = "Über uns: " + "long" * 3000 + " END 12x"
    assert [term for part in source_divergence._terms(text.encode()) for term in part] == [
        "Über".encode(), b"uns", b"long" * 3000, b"end", b"x"]


def test_extra_columns_and_no_rows(odd, nothing):
    assert source_divergence.source_divergence(odd).count() > 0
    assert source_divergence.source_divergence(nothing).count() == 0
