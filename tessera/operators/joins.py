"""Join helpers that keep large joins shuffle-friendly and skew-safe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup side (a key and a few narrow columns) is
# broadcast, keeping it to a few megabytes.  Past it, the join stays a
# shuffle join, and AQE may still turn it into a broadcast at runtime.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows``
    rows.  The check reads at most ``max_rows + 1`` rows; a larger side is
    returned unchanged and joined by shuffle."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
