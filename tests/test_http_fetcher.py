"""The HTTP fetcher retries 429/5xx within bounds, honours Retry-After and never raises."""

from __future__ import annotations

import io
import urllib.error
from email.message import Message

from paddock.sources import rest


class FakeResponse(io.BytesIO):
    status = 200

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def _http_error(code, retry_after=None):
    headers = Message()
    if retry_after is not None:
        headers["Retry-After"] = retry_after
    return urllib.error.HTTPError("http://api.test/x", code, "err", headers, io.BytesIO(b'{"detail": "x"}'))


def _script(monkeypatch, answers):
    """Replace the network with a list of made-up answers, returned in order."""
    calls, sleeps = [], []

    def fake_urlopen(req, timeout):
        calls.append(req.full_url)
        answer = answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return FakeResponse(answer)

    monkeypatch.setattr(rest.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(rest.time, "sleep", sleeps.append)
    return calls, sleeps


def test_rate_limited_then_ok(monkeypatch):
    calls, sleeps = _script(monkeypatch, [_http_error(429, "7"), b"[]"])
    assert rest.HttpFetcher(retries=3).fetch("http://api.test/x") == (200, "[]")
    assert len(calls) == 2 and sleeps == [7.0]


def test_gives_up_after_bounded_retries(monkeypatch):
    calls, sleeps = _script(monkeypatch, [_http_error(503) for _ in range(3)])
    status, body = rest.HttpFetcher(retries=2, backoff=0.5).fetch("http://api.test/x")
    assert status == 503 and "detail" in body
    assert len(calls) == 3 and sleeps == [0.5, 1.0]


def test_not_found_is_not_retried_and_dead_hosts_give_no_answer(monkeypatch):
    calls, _ = _script(monkeypatch, [_http_error(404)])
    assert rest.HttpFetcher().fetch("http://api.test/x")[0] == 404 and len(calls) == 1
    calls, _ = _script(monkeypatch, [urllib.error.URLError("down")] * 2)
    assert rest.HttpFetcher(retries=1).fetch("http://api.test/x") == (None, None)
