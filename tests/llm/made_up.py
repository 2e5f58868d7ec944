"""Made-up documents for the tests of this folder."""

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, label string, length string, kept string"


def rows(*documents):
    return [(*document, *[None] * (9 - len(document))) for document in documents]


def words(seed, count, vocabulary=3000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]
