"""A paged HTTP API as a Spark data source: one input partition per range of pages.

``spark.read.format("paged_api")`` fetches pages on executors, each page once, with retries
and backoff on transient failures (429, 500, 502, 503, 504 and connection errors).  The
number of pages is planned on the driver: given directly (``pages``), from a count probe
(``countUrl`` returning ``{"count": n}``), or from the ``pages`` field of the first page
(page-number APIs that return ``[{"page": 1, "pages": N, ...}, [records]]``).  A count probe
only plans the tasks: the last one reads on until a short page, so records added meanwhile are
read too.  Without any of these one task reads all pages until a short one.

Rows have the page-table shape used by staging: ``page_no, page_offset, page_size,
http_status, fetched_at, body``; a page that still fails after its retries keeps its last
status (0 for a connection error), so the caller's stop rule decides what happens next.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RETRYABLE = (429, 500, 502, 503, 504)
SCHEMA = "page_no int, page_offset bigint, page_size int, http_status int, fetched_at timestamp, body string"


def http_fetch(url: str, timeout: float) -> tuple[int, str]:
    """(status, body) of a GET; certificates are verified; file:// URLs are read as 200."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", None) or 200, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (urllib.error.URLError, TimeoutError, OSError) as err:
        return 0, str(err)


def fetch_with_retry(
    fetch: Callable[[str], tuple[int, str]],
    url: str,
    retries: int = 3,
    backoff: float = 0.5,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[int, str]:
    """Fetch, retrying transient failures up to ``retries`` times with exponential backoff."""
    status, body = fetch(url)
    attempt = 0
    while (status in RETRYABLE or status == 0) and attempt < retries:
        sleep(backoff * (2**attempt))
        attempt += 1
        status, body = fetch(url)
    return status, body


class PageRange(InputPartition):
    """Pages ``start`` to ``end`` - 1; with ``reads_on`` also those behind, up to a short page."""

    def __init__(self, start: int, end: int, reads_on: bool = False):
        self.start, self.end, self.reads_on = start, end, reads_on


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        # Spark hands options over with lower-cased keys; accept either spelling.
        options = {k.lower(): v for k, v in options.items()}
        self.url = options["url"]
        self.page_size = int(options.get("pagesize", "500"))
        self.first_page = int(options.get("firstpage", "1"))
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoff", "0.5"))
        self.timeout = float(options.get("timeout", "60"))
        self.pacing = float(options.get("pacing", "0"))
        self.per_partition = int(options.get("pagesperpartition", "8"))
        self.pages = int(options["pages"]) if "pages" in options else None
        self.count_url = options.get("counturl")

    def _url(self, index: int) -> str:
        page = self.first_page + index
        return self.url.format(page=page, offset=index * self.page_size, size=self.page_size)

    def _fetch(self, url: str) -> tuple[int, str]:
        return fetch_with_retry(lambda u: http_fetch(u, self.timeout), url, self.retries, self.backoff)

    def _planned_pages(self) -> int | None:
        if self.pages is not None:
            return self.pages
        if self.count_url:
            status, body = self._fetch(self.count_url)
            if status == 200:
                count = json.loads(body).get("count")
                if isinstance(count, int):
                    return -(-count // self.page_size)
            return None
        status, body = self._fetch(self._url(0))
        if status != 200:
            return None
        try:
            head = json.loads(body)
        except ValueError:
            return None
        head = head[0] if isinstance(head, list) and head else head
        pages = head.get("pages") if isinstance(head, dict) else None
        return int(pages) if isinstance(pages, (int, str)) and str(pages).isdigit() else None

    def partitions(self):
        n = self._planned_pages() or 0
        ranges = [PageRange(i, min(i + self.per_partition, n)) for i in range(0, n, self.per_partition)]
        # A record count may be out of date, and without any count nothing is planned.
        if self.pages is None and (self.count_url or not ranges):
            ranges = ranges or [PageRange(0, 0)]
            ranges[-1].reads_on = True
        return ranges or [PageRange(0, 0)]

    def _row(self, index: int) -> tuple:
        status, body = self._fetch(self._url(index))
        if self.pacing:
            time.sleep(self.pacing)
        now = dt.datetime.now(dt.timezone.utc)
        return (self.first_page + index, index * self.page_size, self.page_size, status, now, body)

    def read(self, partition: PageRange) -> Iterator[tuple]:
        index, more = partition.start, partition.reads_on
        while index < partition.end or more:
            row = self._row(index)
            yield row
            more = partition.reads_on and row[3] == 200 and _record_count(row[5]) >= self.page_size
            index += 1


def _record_count(body: str) -> int:
    """Records on a page: JSON features, page-number records or XML features."""
    if body.lstrip().startswith("<"):
        from stratum.sources.pages import parse_xml

        return len(parse_xml(body) or [])
    try:
        doc = json.loads(body)
    except ValueError:
        return 0
    if isinstance(doc, dict):
        return len(doc.get("features") or [])
    if isinstance(doc, list) and len(doc) == 2 and isinstance(doc[1], list):
        return len(doc[1])
    return 0


class PagedApiSource(DataSource):
    """Register with ``spark.dataSource.register(PagedApiSource)``."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(dict(self.options))
