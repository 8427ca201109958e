"""Laps fetched driver by driver from a small made-up API that lists drivers incompletely and fails at times."""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle

from paddock.plans.driver_laps import fetch_laps
from paddock.workspace import Workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Session 1 is long, and driver 8 isn't listed; in session 2 the requests for driver 7 fail; nobody drove in session 3.
LAPS = [(1, driver, lap) for driver in (7, 8) for lap in range(1, 26)] + [(1, 7, 3)] * 2 + [(2, 7, 1), (2, 9, 900), (4, 7, 1)]


class LapApi:
    def answer(self, url):
        asked = dict(re.findall(r"(session_key=|driver_number=|lap_number>=|lap_number<)(\d+)", url))
        rows = [r for r in LAPS if r[0] == int(asked["session_key="])]
        if "count=true" in url:
            return 200, json.dumps([{"session_key": int(asked["session_key="]), "row_count": len(rows)}])
        if asked["session_key="] == "2" and asked.get("driver_number=") == "7":
            return 503, "busy"
        rows = [r for r in rows if int(asked.get("driver_number=", r[1])) == r[1]
                and int(asked.get("lap_number>=", r[2])) <= r[2] < int(asked.get("lap_number<", r[2] + 1))]
        return 200, json.dumps([dict(zip(("session_key", "driver_number", "lap_number"), r)) for r in rows])

    def fetch_many(self, urls):
        return [self.answer(url) for url in urls]


def test_missing_drivers_and_failed_requests_are_made_up_for(spark):
    sessions = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "session_key long")
    drivers = spark.createDataFrame([(1, 7), (1, 7), (1, None), (2, 7), (2, 9), (3, 7), (5, 7)], "session_key long, driver_number long")
    ws = Workspace(spark, "driver_laps")
    laps = fetch_laps(ws, sessions, drivers, LapApi(), "https://api.test/", at_once=10)
    found = sorted(tuple(r) for r in laps.select("session_key", "driver_number", "lap_number").collect())
    assert found == sorted(r for r in LAPS if r[0] != 4)
    report = {r.session_key: (r.row_count, r.driver_rows, r.other_rows, r.complete) for r in spark.table(ws.table("lap_report")).collect()}
    assert report == {1: (52, 27, 25, True), 2: (2, 1, 1, True), 3: (0, 0, 0, True)}
    urls = [r.url for r in spark.table(ws.table("lap_responses")).collect() + spark.table(ws.table("more_lap_responses")).collect()]
    assert all("driver_number=" in url or "lap_number>=" in url for url in urls)
    assert sum("session_key=1&driver_number=7" in url for url in urls) == 6 and not any("session_key=3" in url for url in urls)
