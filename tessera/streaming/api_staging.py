"""Stage API responses as they arrive.

Responses stream in (in fetch order).  Each micro-batch

1. appends its responses to a response log with a folder per day (a replayed
   micro-batch adds the same responses again, and repeated responses count once);
2. recomputes only the (source, day) pairs it touched, from the log's
   folders of those days, with the same extraction and staging rules as
   the batch jobs;
3. writes the landed pages, staged and quarantined records of those days
   as a new version of each touched day — a day that now fails, or lands
   nothing, gets a version with no staged rows.

Readers take, for each day, the rows of its newest version.  So after all
responses have arrived the staged table equals the batch staging, however
the stream was stopped and restarted, and a day that fails later keeps no
staged rows from before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.joins import broadcast_if_small
from tessera.plans.ingest import api_pages
from tessera.sinks import files
from tessera.streaming.jobs import _start, read_new_files

RESPONSE_SCHEMA = ("source_id bigint, sale_date string, page int, status int, body string, "
                   "fetched_at timestamp")
MAX_DAYS_PER_BATCH = 200_000


def _stage_batch(batch: DataFrame, root: str) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        if batch.limit(1).count() == 0:
            return
        batch.hint("rebalance", "sale_date").write.mode("append").partitionBy("sale_date").parquet(f"{root}/log")
        dates = [row.sale_date for row in batch.select("sale_date").distinct().collect()]
        days = broadcast_if_small(batch.select(*api_pages.DAY).distinct(), MAX_DAYS_PER_BATCH)
        responses = (spark.read.schema(RESPONSE_SCHEMA).parquet(f"{root}/log")
                     .where(F.col("sale_date").isin(dates)).join(days, api_pages.DAY, "left_semi"))
        outcomes = api_pages.day_outcomes(responses).persist()
        pages = api_pages.landed_pages(responses, outcomes).persist()
        version = files.new_run_id()
        answered = outcomes.where(~F.col("failed")).select(*api_pages.DAY)
        files.write_landed_pages(pages, f"{root}/landing", version, days=answered)
        typed = api_pages.typed_records(pages.select(*api_pages.PAGE, "body")).persist()
        files.write_staged_avro(typed.where(F.col("reasons") == "").select(*api_pages.STAGED_COLUMNS),
                                f"{root}/staging", days, version)
        files.write_quarantine(typed.where(F.col("reasons") != "")
                               .select("page", "pos", "record", "reasons", *api_pages.DAY),
                               f"{root}/quarantine", days, version)
        for df in (typed, pages, outcomes):
            df.unpersist()
    finally:
        batch.unpersist()


def stage_api_pages_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                           wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Stage arriving API responses into ``root`` (``staging``, ``quarantine``
    and ``landing``, kept from a response ``log``)."""
    responses = read_new_files(spark, source, RESPONSE_SCHEMA)
    writer = responses.writeStream.outputMode("append").foreachBatch(
        lambda batch, _id: _stage_batch(batch, root))
    return _start(writer, checkpoint, wait, trigger)


def read_streamed_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staged sales: the newest version of every day."""
    return files.read_staged_avro(spark, f"{root}/staging")
