"""Token counts of whole texts without their token ids.

A document's words are few compared with its length, and a task's words few
compared with its documents.  So pieces are counted once for each distinct
pre-token, joined to the pre-token frequencies of each document, and summed.
The join stays inside the task that reads the documents: no text, word or count
is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import text_bytes, text_groups
from tessera.llm.tokenization import chunk_pieces, chunk_starts, column, read_definition


def token_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_path`` names a tokenizer's JSON file.  Counts are those of the
    tokenizer on the whole text, without added special tokens, truncation or
    padding.  A null text counts as empty and has no tokens.  Repeated rows and
    rows without a doc_id are counted like any other.
    """
    definition = read_definition(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = chunk_pieces(definition, with_ids=False)
        for batch in batches:
            content, places = text_bytes(column(batch, "text"))
            totals = np.zeros(len(batch), np.int64)
            for low, high in text_groups(places):
                part, own = content[places[low]:places[high]], places[low:high + 1] - places[low]
                starts = chunk_starts(part, own)
                rows = pieces.find(part, starts)
                totals[low:high] = np.diff(np.append(0, np.cumsum(pieces.counts[rows]))[np.searchsorted(starts, own)])
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), pa.array(np.diff(places)), pa.array(totals)], ["doc_id", "n_bytes", "n_tokens"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long"))
