"""Duplicates, rules, shards and benchmark items against plain computations."""

import random
import re
import time

import numpy as np
import pyarrow as pa

from made_up import DOCUMENT, rows, words
from tessera.llm.decontamination import ItemIndex, _search, _words, benchmark_matches, without_benchmark_items
from tessera.llm.hashing import shingles, text_bytes
from tessera.llm.near_duplicates import near_duplicates, without_near_duplicates
from tessera.llm.quality_rules import judge_documents, without_rejected
from tessera.llm.sharding import assign_shards


def shingle_set(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def test_groups_equal_those_of_all_pairs(spark, odd, nothing, odd_rows):
    draw, family = random.Random(8), words(5, 150)
    copies = [[f"new{draw.randrange(40)}" if draw.random() < 0.015 else w for w in family] for _ in range(60)]
    # Cut at different places, texts are like their neighbours only and share no new shingle.
    copies += [words(6, 180)[:length] for length in range(80, 180, 2)]
    made = odd_rows + rows(*((100 + i, " ".join(copy)) for i, copy in enumerate(copies)))
    named = [(row[0], shingle_set(row[1], 3)) for row in made if row[0] is not None]
    group = {doc_id: doc_id for doc_id, _ in named}
    for a, first in named:
        for b, second in named:
            if a < b and first and 100 * len(first & second) >= 85 * len(first | second):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates(spark.createDataFrame(made, DOCUMENT), 3, 85).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in found} == group and len(found) == len(named)
    assert all(r.n_shingles == len(dict(named)[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)
    kept = [r.doc_id for r in without_near_duplicates(odd).select("doc_id").collect()]
    assert sorted(i for i in kept if i is not None) == [1, 2, 3, 4, 5, 6, 8, 9, 10] and kept.count(None) == 2
    assert near_duplicates(nothing).count() == 0


def test_rule_measures(spark, odd, nothing):
    loop = "one two three four five six seven eight nine ten "
    made = rows((1, loop * 3, None, "a"), (2, " ".join(words(2, 40)) + " #*\nline\nline\n\n\n", None, "a"), (3, None, None, None))
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(made, DOCUMENT)).collect()}
    assert (found[1].n_words, found[1].n_repeat_words, found[1].base_failed, found[1].kept) == (30, 30, True, False)
    assert (found[2].n_words, found[2].n_symbols, found[2].n_dup_lines, found[2].n_repeat_words) == (43, 2, 1, 0)
    assert found[2].kept and not found[3].kept and found[3].n_words == 0
    assert judge_documents(odd).count() == 13 and judge_documents(nothing).count() == 0
    # Nearly all documents of the host of document 6 fail, so it goes with them.
    assert {r.doc_id for r in without_rejected(odd).collect()} == {7}


def test_a_host_that_fails_throughout_is_rejected(spark):
    # Made-up hosts: one has 199 poor documents of 200, the others are good.
    good = " ".join(words(3, 50))
    made = rows(*((i, good if i == 0 else "too short", None, "poor") for i in range(200)),
                *((1000 + i, good, None, f"good{i % 9}") for i in range(200)))
    kept = {r.doc_id for r in judge_documents(spark.createDataFrame(made, DOCUMENT)).where("kept").collect()}
    assert kept == {1000 + i for i in range(200)}


def test_texts_garbled_by_symbols_fail(spark):
    # Made-up garbled texts: a symbol after every word.  One host has little else.
    clean = " ".join(words(4, 60))
    garbled = " | ".join(words(4, 60))
    made = rows((1, clean + " costs $5 & more", None, "a"), (2, garbled, None, "a"), (3, garbled, None, None), (4, clean, None, "a"),
                *((100 + i, garbled if i else clean, None, "garbled") for i in range(200)),
                *((1000 + i, clean, None, f"good{i % 9}") for i in range(90)))
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(made, DOCUMENT)).collect()}
    assert not any(r.base_failed for r in found.values())
    assert {doc_id for doc_id, r in found.items() if r.kept} == {1, 4, *range(1000, 1090)}
    assert found[100].host_failure_rate > 0.8


def test_a_new_shard_takes_rows_only_into_itself(spark, odd, nothing):
    documents = spark.range(20_000).selectExpr("id as doc_id", "string(id) as text", "'x' as shard")
    found = assign_shards(documents, [1, 1, 2], [1, 1, 2, 1]).toPandas()
    share = found.groupby("shard").size() / len(found)
    assert abs(share - [0.25, 0.25, 0.5]).max() < 0.02
    moved = found[found["shard"] != found["grown_shard"]]
    assert set(moved["grown_shard"]) == {3} and abs(len(moved) / len(found) - 0.2) < 0.02
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert assign_shards(odd, [1, 1]).count() == 13 and assign_shards(nothing, [1, 1]).count() == 0


def test_items_are_found_inside_documents_of_any_length(spark, odd, nothing):
    draw, texts, expected = random.Random(6), {}, set()
    items = {i: words(50 + i, 12 + 9 * i, 10**9) for i in range(12)}
    for doc_id in range(60):
        text, item = words(500 + doc_id, draw.choice([0, 30, 4000])), doc_id % 12
        at, part = draw.randrange(len(text) + 1), items[item] if doc_id % 3 else items[item][:len(items[item]) // 2]
        texts[doc_id] = " ".join(text[:at] + part + text[at:]).upper()
        if doc_id % 3:
            expected.add((doc_id, item))
    benchmark = spark.createDataFrame([(i, ", ".join(w)) for i, w in items.items()] + [(98, None), (99, " ")], "item_id long, text string")
    documents = spark.createDataFrame(rows(*texts.items()), DOCUMENT)
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(documents, benchmark).collect()} == expected
    assert {r.doc_id for r in without_benchmark_items(documents, benchmark).collect()} == set(texts) - {d for d, _ in expected}
    assert benchmark_matches(odd, benchmark).count() == benchmark_matches(nothing, benchmark).count() == 0
    assert without_benchmark_items(odd, benchmark.limit(0)).count() == 13


def test_filters_judge_each_row_by_its_own_text(spark):
    # Made-up rows of which some have no doc_id or share one.
    clean, other, item = " ".join(words(21, 60)), " ".join(words(22, 60)), " ".join(words(23, 30))
    documents = spark.createDataFrame(rows((None, clean), (None, clean), (5, clean), (5, other), (5, "too short"), (None, "too short"),
                                           (None, item + " " + other), (6, item + " " + other)), DOCUMENT)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")

    def left(frame):
        assert frame.columns == documents.columns
        return sorted(((r.doc_id or 0, r.text) for r in frame.collect()))

    whole = left(documents)
    assert left(without_rejected(documents)) == [row for row in whole if row[1] != "too short"]
    assert left(without_benchmark_items(documents, benchmark)) == [row for row in whole if item not in row[1]]
    assert left(without_near_duplicates(documents)) == sorted([(5, clean), (5, other), (5, "too short"), (6, item + " " + other)])


def plain_matches(texts, items, size=5, percent=80):
    """All (document, item) pairs by the share of the item's shingles that the document has."""
    def found(text, length):
        own = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return own, {tuple(own[i:i + length]) for i in range(len(own) - length + 1)}
    matches = set()
    for item, text in items.items():
        length = min(size, len(found(text, 1)[0]))
        wanted = found(text, length)[1] if length else set()
        matches |= {(doc_id, item) for doc_id, document in texts.items()
                    if wanted and 100 * len(wanted & found(document, length)[1]) >= percent * len(wanted)}
    return matches


def test_matches_equal_those_of_all_pairs(spark):
    # Made-up items: many share an opening, some have fewer words than a shingle, one is a single word.
    draw, opening = random.Random(3), words(1, 30)
    items = {i: " ".join(opening + words(100 + i, draw.randrange(1, 25), 10**9)) for i in range(60)}
    items |= {100: "Quick brown fox", 101: "jumps", 102: "over the lazy sleeping dog", 103: "w1 w2"}
    texts = {doc_id: " ".join(words(900 + doc_id, 60, 30)) for doc_id in range(40)}
    texts |= {100 + i: f"x {items[i]} y" for i in range(0, 60, 7)} | {200: " ".join(opening), 201: "a quick, BROWN fox", 202: "jumps!", 203: "quick brown"}
    texts |= {204: "over the lazy sleeping dog", 205: "over the lazy sleeping cat", 206: "fox quick brown"}
    found = benchmark_matches(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                              spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    expected = plain_matches(texts, items)
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert {(201, 100), (202, 101), (204, 102)} <= expected


def test_items_with_one_opening_cost_no_more_than_others():
    def seconds(opening):
        texts = [" ".join(opening + words(i, 20, 10**9)) for i in range(5000)]
        sets = [np.unique(shingles(*_words(*text_bytes(pa.array([text]))), 5)[0]) for text in texts]
        batch = pa.RecordBatch.from_pydict({"doc_id": list(range(20)), "text": [" ".join(words(7, 30) + words(9, 50))] * 20})
        search = _search({5: ItemIndex(list(range(5000)), sets)}, 5, 80)
        begin = time.perf_counter()
        assert sum(found.num_rows for found in search([batch])) == 0
        return time.perf_counter() - begin
    assert seconds(words(7, 30)) < 0.5 + 10 * seconds([])
