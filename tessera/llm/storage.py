"""Intermediate tables, row numbers and bounded samples for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.config import run_folder


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` into the shared checkpoint folder and read it back, so it
    is computed once and survives the loss of executors."""
    spark = frame.sparkSession
    folder = run_folder(spark, purpose)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def joined_names(rows: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns that ``names`` holds for each ``key``.

    ``names`` has one row per key and in ``n`` how many rows carry it.  A key may
    hold a large part of all rows, so those with at least one row in 10,000, at
    most 10,000 keys, are broadcast and only the others are shuffled."""
    names = written(names, "names")
    total = names.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(names.where(F.col("n") * 10_000 >= total).drop("n"))
    others = rows.join(frequent.select(key), key, "left_anti").join(names.drop("n"), key)
    return rows.join(frequent, key).unionByName(others)


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 in the column ``name``.

    Every group is cut into as many runs as a shuffle has partitions, by a hash
    of the ``order`` columns, so all tasks share the largest group.  Earlier runs
    shift later ones.  Only rows that agree in all ``order`` columns share a run
    by necessity."""
    runs = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_run", F.pmod(F.xxhash64(F.lit("run"), *order), F.lit(runs)))
    counts = rows.groupBy(group, "_run").agg(F.count(F.lit(1)).alias("_n"))
    shifts = counts.selectExpr(group, "_run", f"sum(_n) over (partition by {group} order by _run) - _n as _shift")
    placed = rows.selectExpr(
        "*", f"row_number() over (partition by {group}, _run order by {', '.join(order)}) - 1 as _place")
    return (placed.join(shifts, [group, "_run"]).withColumn(name, F.col("_place") + F.col("_shift"))
            .drop("_run", "_place", "_shift"))


def draw(*columns: Column | str) -> Column:
    """A number from 0 up to 1 that depends on nothing but ``columns``.  It has 53
    bits, so even one row in billions can be drawn at its own rate."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / F.lit(float(2**53))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of about ``most`` labelled documents.

    The sample is drawn by a hash of doc_id, so it is the same in every run.  It
    has at most twice ``most`` ids, which bounds what is broadcast.  Rows without
    a label or text are left out; of several labels for one id the larger counts.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    drawn = known.where(draw("doc_id") < F.lit(most / max(1, known.count()))).limit(2 * most)
    return (documents.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(drawn), "doc_id"))
