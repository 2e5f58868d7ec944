"""What comes next in long sequences of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(events: DataFrame, key: str, order: list[str], period: Column, name: str = "next") -> DataFrame:
    """Each event with the event after it of the same ``key`` as the struct ``name``,
    which holds the ``order`` columns and is null for the last event.

    ``order`` must be a total order, and ``period`` must not fall as it rises, such
    as the month of an event's time.  A window over a whole key would sort a very
    busy one in a single task.  So events are sorted by period, and the last of each
    period looks up the first of the next period that has any."""
    events = events.withColumn("_period", period)
    own = F.struct(*order)
    firsts = events.groupBy(key, "_period").agg(F.min(own).alias("_first"))
    following = firsts.select(key, "_period", F.lead("_first").over(Window.partitionBy(key).orderBy("_period")).alias("_later"))
    within = Window.partitionBy(key, "_period").orderBy(*order)
    return (events.withColumn("_next", F.lead(own).over(within)).join(following.where("_later is not null"), [key, "_period"], "left")
            .withColumn(name, F.coalesce("_next", "_later")).drop("_period", "_next", "_later"))
