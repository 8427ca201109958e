"""Race-control messages followed as a stream from a small made-up API that publishes some of them late."""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle

from paddock.sources import rest_datasource
from paddock.streaming.loads import follow_race_control
from paddock.workspace import Workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Messages:
    """Answers with the dated messages of a month that it was made with."""

    def __init__(self, *messages):
        self.messages = messages

    def fetch_many(self, urls):
        found = []
        for url in urls:
            since, until = re.findall(r"date(?:>=|<)([^&]+)", url)
            found.append((200, json.dumps([{"session_key": 1, "date": date, "message": text, "category": "Other"}
                                           for date, text in self.messages if since <= date < until])))
        return found


def test_late_and_repeated_messages_are_stored_once_each(spark):
    early = [("2024-02-03T10:00:00", "b"), ("2024-02-03T10:00:00", "b"), ("2024-03-01T00:00:00", "c")]
    late = [("2024-01-05T09:00:00", "a"), ("2024-03-01T00:00:00", "d"), ("2024-02-03T10:00:00", "b")]
    ws = Workspace(spark, "follow")
    for published in (early, early, early + late, early + late):
        rest_datasource.register(spark, Messages(*published))
        stored = follow_race_control(ws, "2024-01-01", "2024-04-01")
        assert sorted(r.message for r in stored.collect()) == sorted(text for _, text in published)
