"""Tokenizing a corpus one distinct chunk at a time.

A chunk is a run of white space with the word behind it.  No tokenizer used
here merges across the start of such a run, so a text's pieces are those of its
chunks.  Texts repeat their words, so a worker tokenizes each distinct chunk
once and looks the others up, which is several times faster than whole texts.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from tessera.llm.hashing import WHITE_SPACE, tile_hashes

# Distinct chunks that a worker remembers, and how many it tokenizes at once.
REMEMBERED = 1_000_000
AT_ONCE = 20_000


def chunk_starts(content: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The byte where each chunk starts.  Every byte belongs to one chunk, and
    none spans two texts (``places`` as by ``text_bytes``)."""
    first = np.zeros(len(content), dtype=bool)
    space = WHITE_SPACE[content]
    first[1:] = space[1:] & ~space[:-1]
    # White space beyond ASCII belongs to the run, so no chunk may start behind it.
    at = np.flatnonzero(first)
    at = at[content[at - 1] >= 0x80]
    last, second, third = content[at - 1], content[at - 2], content[np.maximum(at - 3, 0)]
    wide = (second == 0xC2) & ((last == 0x85) | (last == 0xA0))
    wide |= (third >= 0xE1) & (third <= 0xE3) & ((second == 0x9A) | (second == 0x80) | (second == 0x81))
    first[at[wide]] = False
    first[places[:-1][places[:-1] < places[1:]]] = True
    return np.flatnonzero(first)


class ChunkPieces:
    """Pieces of distinct chunks, remembered across the batches of a worker."""

    def __init__(self, definition: str, with_ids: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.with_ids = with_ids
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        counts, ids = [], []
        for low in range(0, len(texts), AT_ONCE):
            for found in self.tokenizer.encode_batch_fast(texts[low:low + AT_ONCE], add_special_tokens=False):
                counts.append(len(found))
                if self.with_ids:
                    ids.append(np.array(found.ids, np.uint32))
        counts = np.array(counts, np.int64)
        starts = np.cumsum(counts) - counts + len(self.ids)
        order = np.argsort(merged := np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes = merged[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        if self.with_ids:
            self.starts = np.concatenate([self.starts, starts])[order]
            self.ids = np.concatenate([self.ids, *ids])

    def find(self, content: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each chunk, its row in ``counts`` and ``starts``."""
        distinct, first, chunk = np.unique(tile_hashes(content, starts), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            ends = np.append(starts[1:], len(content))
            low, high, raw = starts[first[new]].tolist(), ends[first[new]].tolist(), content.tobytes()
            self.learn(distinct[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(low, high)])
            at = np.searchsorted(self.hashes, distinct)
        return at[chunk]


_workers: dict[tuple[int, bool], ChunkPieces] = {}


def chunk_pieces(definition: str, with_ids: bool) -> ChunkPieces:
    """This worker's table for the tokenizer that ``definition``, a JSON text, describes."""
    key = (hash(definition), with_ids)
    if key not in _workers:
        _workers[key] = ChunkPieces(definition, with_ids)
    return _workers[key]


def spread_ids(pieces: ChunkPieces, rows: np.ndarray) -> np.ndarray:
    """The ids of all chunks in reading order."""
    counts = pieces.counts[rows]
    ends = np.cumsum(counts)
    if not len(ends):
        return np.zeros(0, np.uint32)
    return pieces.ids[np.repeat(pieces.starts[rows] - ends + counts, counts) + np.arange(ends[-1])]


def read_definition(path: str) -> str:
    """The tokenizer's JSON text, read where the job is planned; tasks receive the text, not the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))
