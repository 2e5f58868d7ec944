"""Fingerprint groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from made_up import words
from tessera.llm import fingerprints, jobs
from tessera.llm.bit_planes import BitPlanes, close_groups, joined


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    pieces = [" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(piece.encode(), 42) for piece in pieces]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius=3):
    """The first position of each group, over all pairs."""
    labels = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and labels[i] != labels[j]:
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def family(seed, count, most):
    """Made-up fingerprints that differ from a few origins in up to ``most`` bits."""
    draw = random.Random(seed)
    origins = [draw.getrandbits(64) for _ in range(count // 8)]
    values = [0, 2**64 - 1]
    for _ in range(count - 2):
        value = draw.choice(origins)
        for _ in range(draw.randint(0, most)):
            value ^= 1 << draw.randrange(64)
        values.append(value)
    return values


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_close_pairs(radius):
    values = family(radius, 133, 6)
    found = set()
    for first, second in BitPlanes(np.array(values, np.uint64)).close_pairs(radius):
        found |= {(min(pair), max(pair)) for pair in zip(first.tolist(), second.tolist())}
    assert found == {(i, j) for j in range(133) for i in range(j + 1) if (values[i] ^ values[j]).bit_count() <= radius}
    assert close_groups(np.array(values, np.uint64), radius).tolist() == plain_groups(values, radius)


@pytest.mark.parametrize("count", [100, 3000, 10**8, 10**10, 10**12])
def test_tables_meet_all_close_fingerprints(count):
    draw, masks = random.Random(count), fingerprints.table_masks(count, 3)
    for _ in range(2000):
        difference = sum(1 << bit for bit in draw.sample(range(64), 3))
        assert any(difference & mask == 0 for mask in masks)
    assert count / 2**min(mask.bit_count() for mask in masks) <= fingerprints.GROUP


@pytest.mark.parametrize("group, tile", [(1024, 32768), (4, 8)])
def test_links_across_tables_and_tiles(spark, monkeypatch, group, tile):
    monkeypatch.setattr(fingerprints, "GROUP", group)
    monkeypatch.setattr(fingerprints, "TILE", tile)
    values = sorted(set(family(5, 200, 5)))
    rows = spark.createDataFrame([(value - 2**64 if value >> 63 else value,) for value in values], "fingerprint long")
    labels = np.arange(len(values))
    place = {value: i for i, value in enumerate(values)}
    for link in fingerprints._links(rows, 3).collect():
        first, second = (place[value % 2**64] for value in link)
        labels = joined(labels, np.array([first]), np.array([second]))
    assert labels.tolist() == plain_groups(values)


def check(found, documents):
    documents = sorted(documents, key=lambda row: (row[0] is None, row[0] or 0))
    values = [plain_fingerprint(row[1]) for row in documents]
    expected = [(row[0], f"{value:016x}", documents[label][0])
                for row, value, label in zip(documents, values, plain_groups(values))]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


def hexadecimal(row):
    return row["doc_id"], f"{row['fingerprint'] % 2**64:016x}", row["component_id"]


def test_odd_texts(spark, odd_rows):
    found = fingerprints.fingerprint_groups(spark.createDataFrame([row[:2] for row in odd_rows], "doc_id long, text string"))
    check([hexadecimal(row) for row in found.collect()], odd_rows)


def test_slices_of_long_texts(monkeypatch):
    text = "  ".join(words(3, 3000)).upper()
    monkeypatch.setattr(fingerprints, "_SLICE_BYTES", 100)
    assert fingerprints.fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_extra_columns_and_no_rows(odd, nothing):
    assert fingerprints.fingerprint_groups(odd).count() == odd.count()
    assert fingerprints.fingerprint_groups(nothing).count() == 0


def test_job(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    check([tuple(row) for row in jobs.fingerprint_groups(spark, f"{data_dir}/sf0.001").collect()], documents)
