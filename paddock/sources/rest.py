"""REST ingestion that runs on the executors.

A request table (``request_seq``, ``url``) is spread over partitions and each task fetches its
own requests, so the number of partitions caps the number of concurrent connections. Answers
come back as a response table (``request_seq``, ``url``, ``status``, ``body``) that should be
stored once before it is parsed: fetching inside a lazy plan would fetch again on every action
or task retry.

A fetcher is any picklable object with ``fetch_many(urls) -> list[(status, body)]``. The default,
:class:`HttpFetcher`, does plain HTTP GETs with a timeout, bounded retries with backoff, and a
pause between requests to respect rate limits. A request that never gets an answer yields
``(None, None)`` rather than failing the task.

One answer may hold more records than fit in memory. :func:`fetch_in_parts` therefore stores long arrays as several
rows. A fetcher that also has ``fetch_to(url, file) -> status`` never holds such an answer whole.
"""

from __future__ import annotations

import http.client
import json
import re
import shutil
import sys
import tempfile
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.urls import build_url

RESPONSE_SCHEMA = "request_seq BIGINT, url STRING, status BIGINT, body STRING, fetched_at TIMESTAMP"
_RETRY_STATUS = {429, 500, 502, 503, 504}


class HttpFetcher:
    """HTTP GET with a per-request timeout, bounded retries and a minimum pause between calls.

    Retries follow 429 and 5xx answers and connection failures, waiting ``backoff * 2**n``
    seconds, or what the server asks for in ``Retry-After`` (at most ``max_wait``).
    """

    def __init__(self, timeout: float = 30.0, retries: int = 3, backoff: float = 1.0, pause: float = 0.0,
                 max_wait: float = 60.0, headers: dict | None = None):
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff
        self.pause = pause
        self.max_wait = max_wait
        self.headers = headers or {"Accept": "application/json"}

    def _wait(self, attempt: int, retry_after: str | None) -> float:
        if retry_after and retry_after.strip().isdigit():
            return min(float(retry_after), self.max_wait)
        return min(self.backoff * 2 ** attempt, self.max_wait)

    def fetch(self, url: str, receive=lambda resp: resp.read().decode("utf-8")) -> tuple[int | None, str | None]:
        status, body = None, None
        for attempt in range(self.retries + 1):
            retry_after = None
            try:
                req = urllib.request.Request(url, headers=self.headers)
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    return resp.status, receive(resp)
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", errors="replace")
                if err.code not in _RETRY_STATUS:
                    return status, body
                retry_after = err.headers.get("Retry-After") if err.headers else None
            except (OSError, http.client.HTTPException):  # no connection, or an answer cut short
                status, body = None, None
            if attempt < self.retries:
                time.sleep(self._wait(attempt, retry_after))
        return status, body

    def fetch_to(self, url: str, file: BinaryIO) -> int | None:
        """Writes the answer's body to ``file`` as it comes in and returns the status."""
        def receive(resp):
            file.seek(0)
            file.truncate()
            shutil.copyfileobj(resp, file)
            if resp.length:  # reading bit by bit doesn't report an answer cut short
                raise http.client.IncompleteRead(b"", resp.length)

        status, error = self.fetch(url, receive)
        if error is not None or status is None:
            file.seek(0)
            file.truncate()
            file.write((error or "").encode("utf-8"))
        if self.pause:
            time.sleep(self.pause)
        return status

    def fetch_many(self, urls: Sequence[str]) -> list[tuple[int | None, str | None]]:
        out = []
        for url in urls:
            out.append(self.fetch(url))
            if self.pause:
                time.sleep(self.pause)
        return out


def _ship_with_tasks() -> None:
    """Send paddock's own code to Python workers with the task, so executors need no install."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["paddock"])


#: Connections at a time unless told otherwise, whatever the size of the cluster.
CONNECTIONS = 8
#: Answers a task holds before it hands them on.
ANSWERS_AT_ONCE = 8


def fetch_responses(requests: DataFrame, fetcher=None, partitions: int | None = None,
                    keep: str | None = None) -> DataFrame:
    """One response row per request, fetched on the executors, with the time it was fetched.

    ``requests`` needs ``request_seq`` and ``url``. ``partitions`` bounds concurrency and, with the
    fetcher's pause, the total rate. ``keep`` names a text column carried along. Each request lands in exactly one partition, so the output does not
    depend on the partition count.
    """
    fetcher = fetcher or HttpFetcher()
    _ship_with_tasks()
    kept = [keep] if keep else []

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (batch.iloc[at:at + ANSWERS_AT_ONCE] for batch in batches for at in range(0, len(batch), ANSWERS_AT_ONCE))
        for pdf in parts:
            answers = fetcher.fetch_many(pdf["url"].tolist())
            yield pd.DataFrame({
                "request_seq": pdf["request_seq"].astype("int64"),
                "url": pdf["url"],
                "status": pd.Series([a[0] for a in answers], index=pdf.index, dtype="Int64"),
                "body": pd.Series([a[1] for a in answers], index=pdf.index, dtype=object),
                "fetched_at": pd.Timestamp.now(tz="UTC"),
                **{c: pdf[c] for c in kept},
            }, index=pdf.index)

    reqs = requests.select("request_seq", "url", *kept).repartition(partitions or CONNECTIONS, "request_seq")
    return reqs.mapInPandas(run, ", ".join([RESPONSE_SCHEMA, *(f"{c} STRING" for c in kept)]))


#: Bytes of a long answer that are kept in one row.
PART_BYTES = 1 << 17
#: Bytes of answers a task holds before it hands them on.
HELD_BYTES = 1 << 22
#: How answers are stored. Parquet readers take up to 4,096 rows of a row group at once, too many for long texts.
ANSWER_LAYOUT = {"parquet.block.row.count.limit": "256"}
_SEPARATOR = re.compile(r"[ \t\r\n]*([\[,\]])[ \t\r\n]*")


def _refuse(constant: str):
    raise ValueError(f"{constant} is no JSON")


def array_parts(file: BinaryIO, size: int) -> list[tuple[int, int, int]] | None:
    """Where to cut a JSON array between records: begin, end and the number of earlier records of each part.

    None if the file holds anything but one array with records. Bytes are read as Latin-1, which leaves JSON's own
    characters as they are and makes places in the text places in the file.
    """
    decode = json.JSONDecoder(parse_constant=_refuse).raw_decode
    text, at, offset = "", 0, 0
    parts, records, begin, first = [], 0, None, 0
    file.seek(0)
    while True:
        found = _SEPARATOR.match(text, at)
        if found and found[1] == "]" and records:
            rest = text[found.end():]
            while not rest.strip(" \t\r\n") and (rest := file.read(size).decode("latin-1")):
                pass
            if rest:
                return None
            return parts if begin is None else [*parts, (begin, offset + at, first)]
        end = None
        if found and found[1] == ("," if records else "["):
            try:
                end = decode(text, found.end())[1]
            except (ValueError, RecursionError):
                pass
        if end is None or not _SEPARATOR.match(text, end):  # the record may go on in what isn't read yet
            more = file.read(size)
            if not more:
                return None
            text, at, offset = text[at:] + more.decode("latin-1"), 0, offset + at
            continue
        if begin is None:
            begin, first = offset + found.end(), records
        at, records = end, records + 1
        if offset + at - begin >= size:
            parts.append((begin, offset + at, first))
            begin = None


def answer_in_parts(fetcher, url: str, size: int) -> Iterator[tuple[int | None, str | None, int]]:
    """Status, body and number of earlier records for each part of an answer; only long arrays have several."""
    with tempfile.SpooledTemporaryFile(max_size=2 * size) as file:
        if hasattr(fetcher, "fetch_to"):
            status = fetcher.fetch_to(url, file)
            if status is None:
                yield None, None, 0
                return
        else:
            status, body = fetcher.fetch_many([url])[0]
            if body is None or len(body) <= size:
                yield status, body, 0
                return
            file.write(body.encode("utf-8"))
        file.seek(0, 2)
        parts = array_parts(file, size) if file.tell() > size else None
        if parts is None:
            file.seek(0)
            yield status, file.read().decode("utf-8"), 0
            return
        for begin, end, first in parts:
            file.seek(begin)
            yield status, f"[{file.read(end - begin).decode('utf-8')}]", first


def fetch_in_parts(requests: DataFrame, fetcher=None, partitions: int | None = None, keep: str | None = None,
                   size: int = PART_BYTES) -> DataFrame:
    """Like :func:`fetch_responses`, but a long array of records becomes several rows, each with an array of its own.

    ``first_record`` tells how many records of the answer come before the row. Every request is still sent once. Tasks
    send theirs in the order of the URLs, so the API is asked for neighbouring records together.
    """
    fetcher = fetcher or HttpFetcher()
    _ship_with_tasks()
    kept = [keep] if keep else []
    columns = ["request_seq", "url", "status", "body", "fetched_at", *kept, "first_record"]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"status": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for batch in batches:
            for seq, url, *more in batch.itertuples(index=False, name=None):
                now = None
                for status, body, first in answer_in_parts(fetcher, url, size):
                    now = now or pd.Timestamp.now(tz="UTC")
                    rows.append((seq, url, status, body, now, *more, first))
                    held += len(body or "")
                    if held >= HELD_BYTES or len(rows) >= 1000:
                        yield frame(rows)
                        rows, held = [], 0
        if rows:
            yield frame(rows)

    reqs = requests.select("request_seq", "url", *kept).repartition(partitions or CONNECTIONS, "request_seq")
    schema = ", ".join([RESPONSE_SCHEMA, *(f"{c} STRING" for c in kept), "first_record BIGINT"])
    return reqs.sortWithinPartitions("url").mapInPandas(run, schema)


def fanout_requests(parents: DataFrame, base: str, endpoint: str, params: Sequence[str]) -> DataFrame:
    """One request per distinct parent parameter row: ``request_seq`` and ``url``.

    The sequence number is a hash of the URL, so it is the same on every run and task retry.
    """
    distinct = parents.select(*params).distinct()
    url = build_url(base, endpoint, list(params))
    return distinct.select(F.xxhash64(url).alias("request_seq"), url.alias("url"))
