"""The paged service followed week by week, as a streaming source.

Progress is the Monday up to which all weeks are read. A micro-batch asks for the weeks that have ended
since, each in its own task and page by page. Its progress is saved once the batch is
done, so a restart goes on with the first week that is not.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from dishflow.sources.paged_api import WINDOW_SCHEMA, http_fetch, weeks

WEEK = _dt.timedelta(days=7)


def _monday(day: _dt.date) -> _dt.date:
    return day - _dt.timedelta(days=day.weekday())


class WeekStreamReader(DataSourceStreamReader):
    """Offsets are ``{"until": <Monday>}``: all weeks before that day are read."""

    def __init__(self, options: dict, fetch: Callable[[dict, int, int], list]):
        self.options = options
        self.fetch = fetch
        self.page_size = int(options.get("page_size", 50))

    def initialOffset(self) -> dict:
        return {"until": _monday(_dt.date.fromisoformat(self.options["first"])).isoformat()}

    def latestOffset(self) -> dict:
        """The week of ``last`` is the last to be read; without it, the last week that has ended."""
        last = self.options.get("last")
        until = _monday(_dt.date.fromisoformat(last)) + WEEK if last else _monday(_dt.datetime.now(_dt.timezone.utc).date())
        return {"until": max(until.isoformat(), self.initialOffset()["until"])}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        first, until = (_dt.date.fromisoformat(offset["until"]) for offset in (start, end))
        return [InputPartition(window) for window in weeks(first, until - WEEK)] if first < until else []

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        """One row per object, and one without a body for the empty page that ends the week."""
        window_from, window_to = partition.value
        options, start = {**self.options, "from": window_from, "to": window_to}, _dt.datetime.fromisoformat(window_from)
        fetched_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        offset = 0
        while page := self.fetch(options, offset, self.page_size):
            for found in page:
                yield fetched_at, start, offset, json.dumps(found, ensure_ascii=False, sort_keys=True)
            offset += self.page_size
        yield fetched_at, start, offset, None


def stream_api_weeks(spark: SparkSession, url: str, first: _dt.date, last: _dt.date | None = None,
                     fetch: Callable[[dict, int, int], list] = http_fetch, **options: str) -> DataFrame:
    """Stream the objects of an endpoint, week by week from that of ``first``.

    Without ``last`` the stream goes on with every week that ends. Other options are those of ``http_fetch``.
    A failed request fails its micro-batch.
    """
    class WeeklyApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api_weeks"

        def schema(self) -> str:
            return WINDOW_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return WeekStreamReader(dict(self.options), fetch)

    spark.dataSource.register(WeeklyApi)
    given = {"url": url, "first": first.isoformat(), **({"last": last.isoformat()} if last else {}), **options}
    return spark.readStream.format(WeeklyApi.name()).options(**given).load()
