"""Paged HTTP API as a Spark data source.

Each of ``streams`` input partitions fetches the pages at offsets
``(p + k * streams) * page_size`` for k = 0, 1, ... and stops at its first
empty or short page; since the service sorts by id, no page past the first
empty one holds data, so the union is every page once. Pages are fetched on
executors, never collected on the driver. A failed request raises, which
fails the task and, after Spark's retries, the run.

Options: ``url`` (endpoint), ``headers`` (JSON object), ``page_size``
(default 50), ``streams`` (default 4), ``sort_field``, ``sort_direction``,
``from`` and ``to`` (request window, sent as given), ``fetched_at``
('yyyy-MM-dd HH:mm:ss', the run's request time).
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "fetched_at timestamp_ntz, page_offset int, body string"
WINDOW_SCHEMA = "fetched_at timestamp_ntz, window_from timestamp_ntz, page_offset int, body string"


def http_fetch(options: dict, offset: int, limit: int) -> list:
    """GET one page; the response is a JSON array of objects."""
    import urllib.parse
    import urllib.request

    params = {"limit": limit, "offset": offset}
    for opt, name in (("sort_field", "sort_field"), ("sort_direction", "sort_direction"), ("from", "from"),
                      ("to", "to")):
        if options.get(opt):
            params[name] = options[opt]
    url = options["url"] + ("&" if "?" in options["url"] else "?") + urllib.parse.urlencode(params)
    request = urllib.request.Request(url, headers=json.loads(options.get("headers") or "{}"))
    with urllib.request.urlopen(request, timeout=float(options.get("timeout", 60))) as response:
        if response.status >= 400:
            raise RuntimeError(f"request failed with status {response.status}: {url}")
        return json.loads(response.read().decode("utf-8"))


class _Reader(DataSourceReader):
    def __init__(self, options: dict, fetch: Callable[[dict, int, int], list]):
        self.options = options
        self.fetch = fetch
        self.page_size = int(options.get("page_size", 50))
        self.streams = max(1, int(options.get("streams", 4)))
        stamp = options.get("fetched_at")
        self.fetched_at = (_dt.datetime.fromisoformat(stamp) if stamp
                           else _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0))

    def partitions(self):
        return [InputPartition(i) for i in range(self.streams)]

    def read(self, partition) -> Iterator[tuple]:
        k = 0
        while True:
            offset = (partition.value + k * self.streams) * self.page_size
            page = self.fetch(self.options, offset, self.page_size)
            for obj in page:
                yield (self.fetched_at, offset, json.dumps(obj, ensure_ascii=False, sort_keys=True))
            if len(page) < self.page_size:
                return
            k += 1


class _WindowReader(_Reader):
    """One partition per requested window, each read page by page until a page is empty."""

    def partitions(self):
        return [InputPartition(window) for window in json.loads(self.options["windows"])]

    def read(self, partition) -> Iterator[tuple]:
        options, start = dict(self.options), None
        if partition.value is not None:
            options["from"], options["to"] = partition.value
            start = _dt.datetime.fromisoformat(partition.value[0])
        offset = 0
        while page := self.fetch(options, offset, self.page_size):
            for obj in page:
                yield (self.fetched_at, start, offset, json.dumps(obj, ensure_ascii=False, sort_keys=True))
            offset += self.page_size


def make_source(fetch: Callable[[dict, int, int], list] = http_fetch, name: str = "paged_api",
                columns: str = SCHEMA, reader_type: type = _Reader) -> type:
    """A data source class named ``name`` that fetches pages with ``fetch``."""

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return columns

        def reader(self, schema) -> DataSourceReader:
            return reader_type(dict(self.options), fetch)

    return PagedApi


def read_paged_api(spark: SparkSession, url: str, fetch: Callable[[dict, int, int], list] = http_fetch,
                   **options) -> DataFrame:
    """Read every page of an endpoint: one row per returned object."""
    source = make_source(fetch)
    spark.dataSource.register(source)
    reader = spark.read.format(source.name()).option("url", url)
    for key, value in options.items():
        reader = reader.option(key, value if isinstance(value, str) else json.dumps(value))
    return reader.load()


def read_api_windows(spark: SparkSession, url: str, windows: Sequence[tuple[str, str]] | None = None,
                     fetch: Callable[[dict, int, int], list] = http_fetch, **options) -> DataFrame:
    """Read every page of each window of an endpoint, or of the whole endpoint without ``windows``.

    Each window is requested by its own task, so many weeks are fetched side by side and a failed
    one alone is asked for again. A window without objects gives no rows. Adds ``window_from``.
    """
    source = make_source(fetch, "paged_api_windows", WINDOW_SCHEMA, _WindowReader)
    spark.dataSource.register(source)
    asked = [None] if windows is None else [list(w) for w in windows]
    reader = spark.read.format(source.name()).option("url", url).option("windows", json.dumps(asked))
    for key, value in options.items():
        reader = reader.option(key, value if isinstance(value, str) else json.dumps(value))
    return reader.load()


def weeks(first: _dt.date, last: _dt.date) -> list[tuple[str, str]]:
    """Request windows of all weeks, Monday to Monday at 00:00, from that of ``first`` to that of ``last``."""
    monday = first - _dt.timedelta(days=first.weekday())
    return [weekly_window(monday + _dt.timedelta(days=7 * k + 7)) for k in range((last - monday).days // 7 + 1)]


def weekly_window(run_date: _dt.date) -> tuple[str, str]:
    """Half-open request window of a weekly run: [run_date - 7 days, run_date) at 00:00."""
    start = _dt.datetime.combine(run_date - _dt.timedelta(days=7), _dt.time())
    end = _dt.datetime.combine(run_date, _dt.time())
    return start.strftime("%Y-%m-%d %H:%M:%S"), end.strftime("%Y-%m-%d %H:%M:%S")


def read_windowed_api(spark: SparkSession, url: str, run_date: _dt.date,
                      fetch: Callable[[dict, int, int], list] = http_fetch, **options) -> DataFrame:
    """The paged read restricted to the week before ``run_date``."""
    start, end = weekly_window(run_date)
    return read_paged_api(spark, url, fetch, **{"from": start, "to": end, **options})
