"""Top-k operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", spread_col: str | None = None,
                    buckets: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` (which must be
    a total order, so ties are broken), numbered from 1 in ``rank_col``.

    A plain window over each group would send a whole group to one task.
    Instead rows are first ranked within (group, bucket), where the bucket is
    a hash of ``spread_col``; only the k best of each bucket survive, and the
    final ranking runs over at most ``k * buckets`` rows per group.
    """
    if spread_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets))
        local = Window.partitionBy(*group_cols, bucket).orderBy(*order)
        df = df.withColumn("_local_rank", F.row_number().over(local)).where(
            F.col("_local_rank") <= k).drop("_local_rank")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
