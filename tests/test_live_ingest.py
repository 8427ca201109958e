"""Season loading straight from an API, against a small made-up API held in memory."""

from __future__ import annotations

import json
import sys
from urllib.parse import parse_qsl, urlsplit

from pyspark import cloudpickle

from paddock.plans.live import live_ingest
from paddock.workspace import Workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Everything below is invented for the test.
MEETINGS = [{"meeting_key": 1, "meeting_name": "Alpha GP", "country_name": "Nowhere", "date_start":
             "2024-03-01T12:00:00+02:00", "circuit_short_name": "Alpha", "location": "Alpha", "year": 2024}]
SESSIONS = [
    {"session_key": 10, "meeting_key": 1, "session_name": "Race", "session_type": "Race",
     "date_start": "2024-03-03T15:00:00+02:00", "date_end": "2024-03-03T17:00:00+02:00", "year": 2024},
    {"session_key": 11, "meeting_key": 1, "session_name": "Qualifying", "session_type": "Qualifying",
     "date_start": "2024-03-02T15:00:00+02:00", "date_end": None, "year": 2024},
]
DRIVERS = [{"session_key": 10, "meeting_key": 1, "driver_number": 7, "team_name": "Team A"},
           {"session_key": 11, "meeting_key": 1, "driver_number": None, "team_name": "Team B"}]
LAPS = [{"session_key": 10, "driver_number": 7, "lap_number": n, "lap_duration": 90.5 + n, "st_speed": 300}
        for n in (1, 2, 2)]
RACE_CONTROL = [{"session_key": 10, "date": "2024-03-03T15:10:00.123+02:00", "category": "Flag", "message": "GREEN"},
                {"session_key": 10, "date": "2024-04-01T00:00:00+00:00", "category": "Other", "message": "x"}]
WEATHER = [{"session_key": 11, "date": "2024-03-02T15:00:00+02:00", "humidity": 40.0, "wind_direction": 90}]
TABLES = {"meetings": MEETINGS, "sessions": SESSIONS, "drivers": DRIVERS, "laps": LAPS,
          "race_control": RACE_CONTROL, "weather": WEATHER}


class MemoryApi:
    """Answers like the timing API from the lists above; weather of session 10 fails with 503."""

    def fetch_many(self, urls):
        return [self._answer(u) for u in urls]

    def _answer(self, url):
        parts = urlsplit(url)
        endpoint = parts.path.rsplit("/", 1)[-1]
        if endpoint == "weather" and "session_key=10" in parts.query:
            return 503, '{"detail": "unavailable"}'
        rows = TABLES[endpoint]
        for pair in parts.query.split("&"):
            if ">=" in pair:
                lo = pair.split(">=", 1)[1]
                rows = [r for r in rows if r["date"][:19] >= lo[:19]]
            elif "<" in pair:
                hi = pair.split("<", 1)[1]
                rows = [r for r in rows if r["date"][:19] < hi[:19]]
            elif "=" in pair:
                k, v = next(iter(parse_qsl(pair)))
                rows = [r for r in rows if str(r.get(k)) == v]
        return 200, json.dumps(rows)


def test_live_ingest_loads_every_table_parents_first(spark):
    ws = Workspace(spark, "live_test")
    counts = {r["table_name"]: r["row_count"] for r in live_ingest(spark, [2024], MemoryApi(), "https://api.test/",
                                                                  ws).collect()}
    assert counts == {"meetings": 1, "sessions": 2, "drivers": 1, "race_control": 2, "laps": 2, "weather": 1}
    failed = spark.table(ws.table("failed_responses")).collect()
    assert [(r["endpoint"], r["status"], r["reason"]) for r in failed] == [("weather", 503, "http_status")]
    months = spark.table(ws.table("responses")).where("endpoint = 'race_control'").count()
    assert months == 12
    start = spark.table(ws.table("meetings")).first()["start_date"]
    assert str(start) == "2024-03-01 12:00:00"


class LongSession(MemoryApi):
    """Session 10 has so many laps that their answer is stored in parts; each lap comes twice, first with its right time."""

    def _answer(self, url):
        if "laps" in url and "session_key=10" in url:
            laps = [{"session_key": 10, "driver_number": 7, "lap_number": n, "lap_duration": d} for d in (90.0, 1.0) for n in range(3000)]
            return 200, json.dumps(laps)
        return super()._answer(url)


def test_first_laps_win_across_the_parts_of_an_answer(spark):
    ws = Workspace(spark, "live_long")
    live_ingest(spark, [2024], LongSession(), "https://api.test/", ws)
    assert spark.table(ws.table("responses")).where("url LIKE '%laps?session_key=10'").count() > 1
    laps = spark.table(ws.table("laps"))
    assert laps.count() == 3000 and laps.where("lap_duration = 90").count() == 3000
