"""The timing API as a Spark data source, with filters pushed into the request.

``spark.read.format("timing_api").option("endpoint", "race_control").load().where(...)`` turns
equality filters into ``k=v`` parameters and a range on the ``date`` column into ``date>=a`` and
``date<b``, so the API sends only matching rows. A date range is split into monthly requests, one
input partition each, so a wide range is read in parallel and no single answer holds it all.
Filters the API cannot apply are handed back to Spark, which applies them after the read.

The source needs ``spark.sql.python.filterPushdown.enabled`` (set by :func:`register`).
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paddock.plans.schemas import RECORD_FIELDS
from paddock.sources.rest import HttpFetcher

DEFAULT_BASE = "https://timing-api.example.test/v1/"
#: Columns the API filters by equality.
EQUALITY_PARAMS = ("category", "session_key", "meeting_key", "driver_number", "year", "flag", "scope")
DATE_COLUMN = "date"


class RequestPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


def _whole_second(value: str) -> dt.datetime | None:
    """A date bound as the API takes it; None for one with a fraction or an offset, which Spark applies itself."""
    try:
        bound = dt.datetime.fromisoformat(str(value))
    except ValueError:
        return None
    return None if bound.microsecond or bound.tzinfo else bound


def _month_windows(lo: dt.datetime, hi: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    out, start = [], lo
    while start < hi:
        nxt = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
        end = min(nxt, hi)
        out.append((start, end))
        start = end
    return out


def make_source(fetcher=None, base: str = DEFAULT_BASE) -> type[DataSource]:
    """A data source class bound to ``fetcher`` (default: :class:`HttpFetcher`) and ``base``."""
    bound_fetcher = fetcher or HttpFetcher()

    class TimingApiReader(DataSourceReader):
        def __init__(self, options: dict, schema: StructType):
            self.options = options
            self.schema = schema
            self.endpoint = options["endpoint"]
            self.params: list[tuple[str, str]] = []
            self.lo: dt.datetime | None = None
            self.hi: dt.datetime | None = None

        def pushFilters(self, filters):
            for f in filters:
                col = f.attribute[0] if len(f.attribute) == 1 else None
                bound = _whole_second(f.value) if col == DATE_COLUMN and isinstance(f, (GreaterThanOrEqual, LessThan)) else None
                if isinstance(f, EqualTo) and col in EQUALITY_PARAMS:
                    self.params.append((col, str(f.value)))
                elif bound and isinstance(f, GreaterThanOrEqual) and self.lo is None:
                    self.lo = bound
                elif bound and isinstance(f, LessThan) and self.hi is None:
                    self.hi = bound
                else:
                    yield f

        def _url(self, extra: list[tuple[str, str]]) -> str:
            pairs = [f"{k}={quote(v, safe=':-')}" for k, v in self.params]
            pairs += [f"{k}{v}" for k, v in extra]
            return base + self.endpoint + ("?" + "&".join(pairs) if pairs else "")

        def partitions(self):
            if self.lo is not None and self.hi is not None:
                lo, hi = self.lo, self.hi
                return [
                    RequestPartition(self._url([("date>=", a.isoformat()), ("date<", b.isoformat())]))
                    for a, b in _month_windows(lo, hi)
                ] or [RequestPartition(self._url([("date>=", lo.isoformat()), ("date<", hi.isoformat())]))]
            extra = []
            if self.lo is not None:
                extra.append(("date>=", self.lo.isoformat()))
            if self.hi is not None:
                extra.append(("date<", self.hi.isoformat()))
            return [RequestPartition(self._url(extra))]

        def read(self, partition: RequestPartition) -> Iterator[pa.RecordBatch]:
            status, body = bound_fetcher.fetch_many([partition.url])[0]
            if status != 200 or body is None:
                raise RuntimeError(f"{partition.url} answered {status}")
            records = json.loads(body)
            if not isinstance(records, list):
                raise RuntimeError(f"{partition.url} did not answer a JSON array")
            arrow_schema = to_arrow_schema(self.schema)
            names = [f.name for f in self.schema.fields]
            rows = [{n: r.get(n) for n in names} for r in records]
            yield from pa.Table.from_pylist(rows, schema=arrow_schema).to_batches()

    class TimingApiStream(DataSourceStreamReader):
        """Each trigger asks for the dates from ``from`` to ``until`` again, a month at a time.

        The API may publish a record long after its date, so a date can't be the position up to which all was read.
        The position is the time of asking. Answers repeat what came before: the reader of the stream adds what it lacks.
        """

        def __init__(self, options: dict, schema: StructType):
            self.reader = TimingApiReader(options, schema)
            self.reader.lo, self.reader.hi = (dt.datetime.fromisoformat(options[name]) for name in ("from", "until"))

        def initialOffset(self) -> dict:
            return {"asked_at": 0}

        def latestOffset(self) -> dict:
            return {"asked_at": int(time.time() * 1000)}

        def partitions(self, start: dict, end: dict):
            return self.reader.partitions()

        def read(self, partition: RequestPartition) -> Iterator[pa.RecordBatch]:
            return self.reader.read(partition)

    class TimingApiSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "timing_api"

        def schema(self) -> str:
            return self.options.get("schema") or RECORD_FIELDS[self.options["endpoint"]]

        def reader(self, schema: StructType) -> DataSourceReader:
            return TimingApiReader(self.options, schema)

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return TimingApiStream(self.options, schema)

    return TimingApiSource


def register(spark: SparkSession, fetcher=None, base: str = DEFAULT_BASE) -> None:
    """Register the ``timing_api`` format for this session, bound to ``fetcher``."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["paddock"])
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(make_source(fetcher, base))
