"""Fill-in-the-middle texts against a plain version that works on code points."""

import hashlib
import re

import numpy as np
import pytest

from tessera.llm import jobs
from tessera.llm.fill_in_middle import WideCharacters, fill_in_middle, restored_text


def plain(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_of_wide_characters():
    # Made-up text with characters of one to four bytes.
    text = "aé漢😀b" * 5
    index = WideCharacters(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    cuts = np.array([len(text[:i].encode()) for i in characters])
    assert (index.to_bytes(characters) == cuts).all()
    assert (index.to_characters(cuts) == characters).all()


def test_odd_texts(spark, odd_rows):
    # Made-up texts: markers inside, half markers beside cuts, and wide characters.
    texts = ["<P>", "a <M> b", "<<S", "P><S", "<", "é", "漢字 kana かな\n", "😀" * 50, "ab1cd", "x" * 5000]
    rows = [row[:2] for row in odd_rows] + [(1000 + 10 * i + j, text) for i, text in enumerate(texts) for j in range(10)]
    found = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    found = found.withColumn("restored", restored_text(found["output"], found["form"])).collect()
    assert sorted(map(repr, (tuple(row)[:6] for row in found))) == sorted(repr(plain(*row)) for row in rows)
    assert sorted(repr((row["doc_id"], row["restored"])) for row in found) == sorted(repr((row[0], row[1] or "")) for row in rows)
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}


def test_extra_columns_and_no_rows(odd, nothing):
    assert fill_in_middle(odd).count() == odd.count()
    assert fill_in_middle(nothing).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job(spark, data_dir, folder):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    documents = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = [(*plain(*row)[:5], sha(plain(*row)[5]), sha(row["text"] or "")) for row in documents]
    found = [tuple(row) for row in jobs.middle_filling_texts(spark, f"{data_dir}/{folder}").collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
