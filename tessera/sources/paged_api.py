"""Paged sales API as a distributed Spark source.

Days are dealt to input partitions, so they are fetched in parallel by
executor-side Python workers; the pages of one day are fetched in order,
because the number of pages is only known when the API says so.  The reader
yields every response, including the one that ends the day, and the
extraction rules in :mod:`tessera.plans.ingest.api_pages` decide what lands.

Usage::

    spark.dataSource.register(PagedSalesApi)
    responses = (spark.read.format("paged_sales_api")
                 .option("url", "https://api.example/sales")
                 .option("token", token)
                 .option("days", "1:2022-08-01,1:2022-08-02,2:2022-08-01")
                 .load())

``fetch_page`` is the only network call; subclasses replace it (tests read
pages from files).
"""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = ("source_id bigint, sale_date string, page int, status int, body string, "
                   "fetched_at timestamp")


class DaysPartition(InputPartition):
    """The (source, day) pairs that one task requests, one after the other."""

    def __init__(self, days: list[tuple[int, str]]):
        super().__init__(days)
        self.days = days


class PagedSalesApi(DataSource):
    """Options: ``url``; ``token``, sent with every request; ``days``, a comma list
    of ``source:date``, or ``sources`` and ``dates``, comma lists of which all pairs
    are requested; ``partitions``, how many days are read at once at most (default
    64); and ``timeout`` seconds per request (default 30)."""

    @classmethod
    def name(cls) -> str:
        return "paged_sales_api"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedSalesReader(dict(self.options), type(self).fetch_page)

    @staticmethod
    def fetch_page(options: dict, source_id: int, sale_date: str, page: int) -> tuple[int, str]:
        """One GET request; returns (HTTP status, body text)."""
        query = urllib.parse.urlencode({"date": sale_date, "page": page, "source": source_id})
        request = urllib.request.Request(f"{options['url']}?{query}",
                                         headers={"Authorization": options.get("token", "")})
        timeout = float(options.get("timeout", 30))
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", errors="replace")


def _ends_day(status: int, body: str) -> bool:
    """Only a page of records has a page behind it.  An error object, which some
    APIs send with status 200, must not be asked for page after page."""
    if status != 200:
        return True
    try:
        records = json.loads(body)
    except ValueError:
        return True
    return not isinstance(records, list) or not records


class PagedSalesReader(DataSourceReader):
    def __init__(self, options: dict, fetch_page):
        self.options = options
        self.fetch_page = fetch_page
        self.days = [(int(source), day) for source, day in (pair.split(":", 1) for pair in self._list("days"))]
        self.days += [(int(source), day) for source in self._list("sources") for day in self._list("dates")]
        if not self.days:
            raise ValueError("paged_sales_api needs the option 'days', or 'sources' and 'dates'")

    def _list(self, option: str) -> list[str]:
        return [part.strip() for part in self.options.get(option, "").split(",") if part.strip()]

    def partitions(self):
        count = min(len(self.days), int(self.options.get("partitions", 64)))
        return [DaysPartition(self.days[start::count]) for start in range(count)]

    def read(self, partition: DaysPartition):
        for source_id, sale_date in partition.days:
            page, ended = 1, False
            while not ended:
                status, body = self.fetch_page(self.options, source_id, sale_date, page)
                yield source_id, sale_date, page, status, body, datetime.now(timezone.utc).replace(tzinfo=None)
                page, ended = page + 1, _ends_day(status, body)
