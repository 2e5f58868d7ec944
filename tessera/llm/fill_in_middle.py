"""Training texts in which a model fills in the middle.

A text is cut into prefix, middle and suffix, and the parts change places, each
behind a marker.  Cuts are drawn from a hash of the document's id, so every run
gives the same texts.  They are counted in code points, as readers of the result
count, while texts are cut as UTF-8 bytes.  The two differ only behind characters
of more than one byte, so an index of those is enough to convert all cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import text_bytes, text_groups
from tessera.llm.tokenization import column

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKERS = [marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE)]
_LETTERS = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
# Bytes beyond the first of a character, by its first byte.
_EXCESS = np.array([(i >= 0xC0) + (i >= 0xE0) + (i >= 0xF0) for i in range(256)])


class WideCharacters:
    """Converts cuts between bytes and code points.

    Only characters of more than one byte are recorded: where they start, and
    how many excess bytes there are up to each.  Between them the distance of a
    code point from its byte stays the same."""

    def __init__(self, content: np.ndarray):
        self.bytes = np.flatnonzero(content >= 0xC0)
        self.excess = np.append(0, np.cumsum(_EXCESS[content[self.bytes]]))
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, cuts: np.ndarray) -> np.ndarray:
        return cuts - self.excess[np.searchsorted(self.bytes, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        return cuts + self.excess[np.searchsorted(self.characters, cuts)]


def _unit_starts(content: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The byte where each unit starts, and the end.  A run of letters from A to
    Z is one unit; any other character is one by itself."""
    letters = _LETTERS[content]
    first = (content & 0xC0) != 0x80
    first[1:] &= ~(letters[1:] & letters[:-1])
    first[places[:-1][places[:-1] < places[1:]]] = True
    return np.append(np.flatnonzero(first), len(content))


def _cuts(content: np.ndarray, places: np.ndarray, wide: WideCharacters, draws: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Units of each text, and the code points of its prefix and middle."""
    starts = _unit_starts(content, places)
    firsts = np.searchsorted(starts[:-1], places)
    units = np.diff(firsts)
    drawn = [firsts[:-1] + draw % (units + 1) for draw in draws]
    cuts = [wide.to_characters(starts[cut]) for cut in (np.minimum(*drawn), np.maximum(*drawn))]
    return units, cuts[0] - wide.to_characters(places[:-1]), cuts[1] - cuts[0]


def _rearranged(text: bytes, form: str, low: int, high: int) -> bytes:
    prefix, suffix, middle = _MARKERS
    if form == "psm":
        return b"".join([prefix, text[:low], suffix, text[high:], middle, text[low:high]])
    return b"".join([suffix, text[high:], prefix, text[:low], middle, text[low:high]])


def _transform(percent: int, suffix_first_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, places = text_bytes(column(batch, "text"))
            draws = [column(batch, f"draw_{i}").to_numpy() for i in range(4)]
            forms = np.where(draws[2] % 100 >= percent, "plain", np.where(draws[3] % 100 < suffix_first_percent, "spm", "psm"))
            for low, high in text_groups(places):
                part, own = content[places[low]:places[high]], places[low:high + 1] - places[low]
                wide = WideCharacters(part)
                units, prefixes, middles = _cuts(part, own, wide, [draw[low:high] for draw in draws[:2]])
                begins = wide.to_characters(own[:-1]) + prefixes
                begins, ends = wide.to_bytes(begins) - own[:-1], wide.to_bytes(begins + middles) - own[:-1]
                raw, group_forms, outputs = part.tobytes(), forms[low:high].tolist(), []
                for row in range(high - low):
                    text = raw[own[row]:own[row + 1]]
                    if not text or any(marker in text for marker in _MARKERS):
                        group_forms[row] = "plain"
                    plain = group_forms[row] == "plain"
                    outputs.append(text if plain else _rearranged(text, group_forms[row], int(begins[row]), int(ends[row])))
                plain = np.array(group_forms) == "plain"
                yield pa.RecordBatch.from_arrays(
                    [column(batch, "doc_id").slice(low, high - low), pa.array(units, pa.int64()), pa.array(group_forms, pa.string()),
                     pa.array(prefixes, pa.int64(), mask=plain), pa.array(middles, pa.int64(), mask=plain),
                     pa.array(outputs, pa.binary())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def fill_in_middle(documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange about ``percent`` of the texts for fill-in-the-middle training.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n`` (units, see below), ``form``,
    ``prefix_chars`` and ``middle_chars`` (code points) and the text ``output``:

    * ``psm``: prefix, suffix, middle, each behind its marker;
    * ``spm``: suffix, prefix, middle, for ``suffix_first_percent`` of the rest;
    * ``plain``: the text as it was, with null lengths.

    Cuts fall between units: runs of letters from A to Z, or other characters.  A
    null text counts as empty.  Empty texts and texts that hold a marker stay
    plain, so ``restored_text`` always gives back the exact text.  Repeated rows
    are cut alike, and so are rows without a doc_id of equal texts.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]
    return (documents.select(F.col("doc_id").cast("long"), "text", *draws)
            .mapInArrow(_transform(percent, suffix_first_percent),
                        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
            .withColumn("output", F.col("output").cast("string")))


def restored_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    def part(begin: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, begin, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX)))
            .otherwise(output))
