"""Packing documents into training sequences of a fixed number of tokens.

Each document becomes its token ids and an end mark.  Only a document longer
than a sequence is cut.  Sequences are planned from the number of pieces of
each length, a table that has as many rows as a sequence has tokens however
large the corpus is.  Filling starts with the longest piece and goes on with
the longest that still fits.  When a gap remains, two unpacked pieces replace
the sequence's smallest if they fill the enlarged gap more tightly.  A filling
is repeated for as long as its lengths last.  Then the pieces of each length
are numbered and take the places that the plan has for their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import text_bytes, text_groups
from tessera.llm.storage import numbered, written
from tessera.llm.tokenization import chunk_pieces, chunk_starts, column, read_definition, spread_ids

# Texts that a worker tokenizes at once, in bytes.
GROUP_BYTES = 1 << 21


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, most_tokens: int, end_id: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` of each piece.

    ``token_ids`` holds little-endian unsigned 32-bit ids.  All pieces of a long
    document but the first have ``most_tokens``.  A null text counts as empty:
    one piece, which holds the end mark only.
    """
    definition = read_definition(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_pieces(definition, with_ids=True)
        for batch in batches:
            content, places = text_bytes(column(batch, "text"))
            doc_ids = column(batch, "doc_id")
            for low, high in text_groups(places, GROUP_BYTES):
                part, own = content[places[low]:places[high]], places[low:high + 1] - places[low]
                starts = chunk_starts(part, own)
                rows = table.find(part, starts)
                ids = spread_ids(table, rows)
                firsts = np.append(0, np.cumsum(table.counts[rows]))[np.searchsorted(starts, own)]
                yield from cut(doc_ids.slice(low, high - low), np.insert(ids, firsts[1:], np.uint32(end_id)),
                               firsts + np.arange(high - low + 1))

    def cut(doc_ids: pa.Array, ids: np.ndarray, firsts: np.ndarray) -> Iterator[pa.RecordBatch]:
        totals = np.diff(firsts)
        counts = -(-totals // most_tokens)
        owner = np.repeat(np.arange(len(totals)), counts)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        head = totals - (counts - 1) * most_tokens
        start = np.where(piece > 0, head[owner] + (piece - 1) * most_tokens, 0)
        length = np.where(piece > 0, most_tokens, head[owner])
        ends = 4 * np.append(0, np.cumsum(length))
        data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(owner), [
            None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(ids.astype("<u4")))])
        rows = pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
             data.cast(pa.binary()) if ends[-1] < 2**31 else data],
            ["doc_id", "piece", "start", "length", "token_ids"])
        yield from (rows.slice(at, 4096) for at in range(0, len(rows), 4096))

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, piece int, start long, length long, token_ids binary"))


def best_pair(free: np.ndarray, room: int, above: int) -> tuple[int, int] | None:
    """Two lengths that together fill ``room`` best, if they fill more than ``above``."""
    lengths = np.flatnonzero(free[:room])
    if not len(lengths):
        return None
    # The longest partner of each length, itself only where two are free.
    partner = np.searchsorted(lengths, room - lengths, "right") - 1
    partner = np.where((partner >= 0) & (lengths[partner] == lengths) & (free[lengths] < 2), partner - 1, partner)
    total = np.where(partner >= 0, lengths + lengths[partner], 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(lengths[partner[best]])) if total[best] > above else None


def plan_sequences(counts: dict[int, int], most_tokens: int) -> Iterator[tuple[list[int], int]]:
    """Fillings (lengths, longest first) and how many sequences each is used for.

    ``counts`` has the number of pieces of each length."""
    free = np.zeros(most_tokens + 1, np.int64)
    for length, count in counts.items():
        free[length] = count
    while free.any():
        filling, room = [], most_tokens
        while room and len(fitting := np.flatnonzero(free[:room + 1])):
            filling.append(int(fitting[-1]))
            free[filling[-1]] -= 1
            room -= filling[-1]
        if room and len(filling) > 1 and (pair := best_pair(free, room + filling[-1], filling[-1])):
            free[filling.pop()] += 1
            filling += pair
            free[list(pair)] -= 1 if pair[0] != pair[1] else 2
        used = Counter(filling)
        times = 1 + min(int(free[length]) // n for length, n in used.items())
        for length, n in used.items():
            free[length] -= n * (times - 1)
        yield sorted(filling, reverse=True), times


def sequence_places(pieces: DataFrame, most_tokens: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece``
    and a ``length`` of 1 to ``most_tokens``.  Any further columns stay."""
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan, taken, sequence = [], Counter(), 0
    for filling, times in plan_sequences(counts, most_tokens):
        offset = 0
        for length, n in Counter(filling).items():
            plan.append((length, taken[length], taken[length] + n * times, n, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    # The plan has a few rows for each of at most ``most_tokens`` lengths.
    planned = pieces.sparkSession.createDataFrame(
        plan, "length long, low long, high long, n long, sequence long, first_offset long")
    order = ["doc_id", "piece", *(["ids_crc32"] if "ids_crc32" in pieces.columns else [])]
    ranked = numbered(pieces, "length", order, "rank")
    return (ranked.join(F.broadcast(planned), "length").where("rank >= low and rank < high")
            .withColumn("sequence_id", F.expr("sequence + (rank - low) div n"))
            .withColumn("offset", F.expr("first_offset + length * ((rank - low) % n)"))
            .drop("low", "high", "n", "sequence", "first_offset", "rank"))


def pack_documents(documents: DataFrame, tokenizer_path: str, most_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most ``most_tokens`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (the document's
    tokens before it), ``length``, ``token_ids``, ``sequence_id`` and ``offset``.
    Repeated rows are packed as often as they occur.  Without documents there
    are no rows.
    """
    pieces = written(tokenized_pieces(documents, tokenizer_path, most_tokens, end_id), "token-pieces")
    return sequence_places(pieces, most_tokens)
