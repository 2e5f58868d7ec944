"""What the corpus jobs return: their folds, thresholds and checksums against plain computations."""

import re
import struct
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.mark.parametrize("job, held, folds", [(jobs.document_toxicity, 2, 4), (jobs.document_quality, 0, 5)])
def test_scores(spark, root, texts, job, held, folds):
    found = job(spark, root).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert all(r.held_out == (fold(r.doc_id, folds) == held) for r in found)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found)


def test_languages(spark, root, texts):
    found = jobs.document_languages(spark, root).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert all(r.held_out == (fold(r.doc_id, 3) == 1) for r in found)


def test_sequences(spark, root, texts):
    encoder, pieces, places = Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json")), {}, {}
    for r in jobs.packed_sequences(spark, root).collect():
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = encoder.encode(text, add_special_tokens=False).ids + [2]
        start = 0
        for n, (piece, begin, length, checksum) in enumerate(sorted(pieces[doc_id])):
            own = ids[start:start + length]
            assert (piece, begin, checksum) == (n, start, zlib.crc32(struct.pack(f"<{length}I", *own)))
            start += length
        assert start == len(ids)
    for parts in places.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= jobs.SEQUENCE_TOKENS


def test_shards_and_tokens(spark, root, texts):
    encoder = Tokenizer.from_file(jobs.tokenizer_path("word_bpe_49k.json"))
    for r in jobs.document_shards(spark, root).collect():
        content = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law) == (len(content) + 16, zlib.crc32(content), "key")
        assert 0 <= r.shard < jobs.SHARDS and r.grown_shard in (r.shard, jobs.SHARDS)
    for r in jobs.document_tokens(spark, root).collect():
        count = len(encoder.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), count, count > 2048)


def plain_rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_rules(spark, root, texts):
    short = {doc_id for doc_id, text in texts.items() if len(text) < 20_000}
    found = [r for r in jobs.document_rules(spark, root).collect() if r.doc_id in short]
    assert len(found) == len(short)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_rules(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_pipeline(spark, root, texts):
    documents = spark.read.parquet(f"{root}/documents.parquet")
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, root)
        assert kept.columns == documents.columns, name
        kept = spark.createDataFrame(kept.collect(), documents.schema)
        assert 0 < kept.count() <= before.count(), name
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.collect()} < set(texts)
