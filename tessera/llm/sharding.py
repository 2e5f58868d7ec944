"""Sharding by rendezvous hashing.

Every shard bids for every record with a hash of the record's key and the
shard's number; the highest bid wins.  A new shard only adds a bid, so it takes
the records that it wins and no other record moves.  Bids are weighted so that
a shard receives records in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import numbered, written


def winning_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard, from 0, that wins ``key``.

    With ``u`` uniform in (0, 1), ``-w / ln(u)`` is largest for a shard in
    proportion to its weight ``w``.  A null key is hashed like any other."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    bids = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11).cast("double") + 0.5) / F.lit(float(2**53))
        bids.append(F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("bid"), F.lit(shard).alias("shard")))
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def assign_shards(documents: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """Shard and place of every document.

    ``documents`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, … without gaps within the shard) and
    ``grown_shard``, the shard under the weights ``grown`` (null without them).
    A null text counts as empty.  Repeated rows share a shard, each with a slot
    of its own; rows without a doc_id share one shard.
    """
    content = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id", (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        winning_shard(F.col("doc_id"), weights).alias("shard"),
        (winning_shard(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    placed = written(placed, "shards")
    return numbered(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
