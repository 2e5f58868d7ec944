"""Token counts and packing against the tokenizer on whole texts."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tessera.llm.packing import pack_documents, plan_sequences
from tessera.llm.token_counts import token_counts


def test_counts_equal_those_of_whole_texts(odd, nothing, odd_rows, tokenizer_folder):
    path = f"{tokenizer_folder}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    expected = sorted((str(row[0]), len((row[1] or "").encode()), len(whole.encode(row[1] or "", add_special_tokens=False)))
                      for row in odd_rows)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in token_counts(odd, path).collect()) == expected
    assert token_counts(nothing, path).count() == 0


def test_packed_pieces_hold_every_token_once(odd, nothing, odd_rows, tokenizer_folder):
    path = f"{tokenizer_folder}/byte_bpe_50k.json"
    whole = Tokenizer.from_file(path)
    found, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(odd, path, 256).collect():
        ids = np.frombuffer(r.token_ids, "<u4")
        assert len(ids) == r.length <= 256 and (r.piece == 0 or r.length == 256)
        found[r.doc_id, r.start].append(ids.tolist())
        sequences[r.sequence_id].append((r.offset, r.length))
    texts = defaultdict(list)
    for row in odd_rows:
        texts[row[0]].append(whole.encode(row[1] or "", add_special_tokens=False).ids + [2])
    for doc_id, copies in texts.items():
        starts = sorted(start for i, start in found if i == doc_id)
        if doc_id is not None:
            assert all([t for s in starts for t in found[doc_id, s][k]] == ids for k, ids in enumerate(copies))
    assert sum(len(ids) for copies in texts.values() for ids in copies) == sum(n for s in sequences.values() for _, n in s)
    for places in sequences.values():
        places.sort()
        assert all(offset == sum(n for _, n in places[:k]) for k, (offset, _) in enumerate(places))
    assert pack_documents(nothing, path).count() == 0


def test_planned_sequences_use_each_piece_once_and_fill_well():
    draw = random.Random(4)
    counts = {draw.randrange(1, 1025): draw.randrange(1, 50) for _ in range(300)}
    used, sequences = defaultdict(int), 0
    for filling, times in plan_sequences(counts, 1024):
        assert sum(filling) <= 1024
        sequences += times
        for length in filling:
            used[length] += times
    assert dict(used) == counts
    # No two pieces of more than half a sequence share one.
    least = max(sum(length * n for length, n in counts.items()) / 1024, sum(n for length, n in counts.items() if length > 512))
    assert sequences <= 1.02 * least + 1


def test_two_pieces_replace_the_smallest_that_leaves_a_gap():
    # 60 takes 30 first and leaves 10 empty; 21 and 19 fill all of it.
    assert next(plan_sequences({60: 1, 30: 1, 21: 1, 19: 1}, 100)) == ([60, 21, 19], 1)
