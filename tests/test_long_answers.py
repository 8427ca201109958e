"""Answers of any length are stored in rows of bounded size, without losing, changing or reordering a record."""

from __future__ import annotations

import glob
import io
import json
import sys

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from paddock.operators import responses
from paddock.operators.loads import replace_table
from paddock.plans.schemas import record_schema
from paddock.sources import rest
from paddock.workspace import Workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Laps and texts are made up for the test.
LAPS = [{"session_key": 1, "driver_number": 7, "lap_number": n, "date_start": 'é ], "[{\\'} for n in range(3000)]


class LongAnswers:
    def fetch_many(self, urls):
        return [(200, json.dumps(LAPS, ensure_ascii=False) if url.endswith("long") else "[]") for url in urls]


def test_long_answers_are_stored_in_parts(spark):
    ws = Workspace(spark, "long_answers")
    requests = spark.createDataFrame([(n, "long" if n == 0 else f"u{n}", "laps") for n in range(600)],
                                     "request_seq long, url string, endpoint string")
    fetched = rest.fetch_in_parts(requests, LongAnswers(), 1, keep="endpoint")
    stored = replace_table(ws, "answers", fetched, rest.ANSWER_LAYOUT)
    assert stored.where("url = 'long'").count() > 1 and stored.count() < 610
    assert max(len(r.body) for r in stored.collect()) < 2 * rest.PART_BYTES
    laps = responses.typed_records(stored, "laps", record_schema("laps")).orderBy("pos").collect()
    assert [(r.pos, r.lap_number, r.date_start) for r in laps] == [(n, n, lap["date_start"]) for n, lap in enumerate(LAPS)]
    stored.write.insertInto(ws.table("answers"))
    files = glob.glob(f"{ws.dir.removeprefix('file:')}/tables/answers/*/*.parquet")
    groups = [meta.row_group(g).num_rows for meta in map(pq.read_metadata, files) for g in range(meta.num_row_groups)]
    assert len(files) > 1 and max(groups) <= 256


@pytest.mark.parametrize("text", ['[{"a": 1}, {"a": 2}', '[{"a": 1}] [2]', '{"a": [1, 2]}', '[1, NaN]', '[1 2]', "[]", "[1,]", ""])
def test_only_whole_arrays_are_cut(text):
    assert rest.array_parts(io.BytesIO(text.encode()), 4) is None


@pytest.mark.parametrize("size", [1, 3, 8, 1000])
def test_parts_hold_every_record_once(size):
    records = [12345, "é]", {"a": [1, {"b": ","}]}, None, [], -1.5e3]
    text = json.dumps(records, ensure_ascii=False, indent=1).encode() + b" \n"
    parts = rest.array_parts(io.BytesIO(text), size)
    found = [json.loads(b"[" + text[begin:end] + b"]") for begin, end, _ in parts]
    assert sum(found, []) == records
    assert [first for *_, first in parts] == [sum(map(len, found[:n])) for n in range(len(found))]
