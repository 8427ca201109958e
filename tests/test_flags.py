"""Laps under flags against a comparison of every lap with every flag period."""

from __future__ import annotations

import pytest

from paddock.plans import flags
from tests.conftest import data_dir, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flagged_laps_equal_a_comparison_of_all_pairs(spark, folder):
    path = data_dir(folder)
    got = spark_rows(flags.laps_under_flags(spark, path))
    assert got == duck_rows(duck(path), flags.FLAGGED_LAPS_SQL)
    assert {row[-1] for row in got} >= {"CLEAR", None}


def test_the_worst_flag_anywhere_counts_until_its_place_is_clear(spark, tmp_path):
    # Made-up messages: yellow in sector 1 until minute 5, red on the whole track at minute 2, never cleared in session 2.
    at = lambda minute: f"2024-05-01T12:{minute:02d}:00+02:00"
    messages = [(1, "Flag", "YELLOW", "Sector", 1, at(0)), (1, "Flag", "RED", None, None, at(2)), (1, "Flag", "GREEN", "Track", None, at(3)),
                (1, "Flag", "CLEAR", "Sector", 1, at(5)), (1, "Flag", "RED", "Driver", None, at(7)), (2, "Flag", "DOUBLE YELLOW", "Sector", 2, at(0)),
                (2, "Flag", "YELLOW", "Sector", 2, at(0))]
    kind = "session_key long, category string, flag string, scope string, sector long, date string"
    spark.createDataFrame(messages, kind).write.parquet(f"{tmp_path}/race_control.parquet")
    laps = [(1, 1, 0, 60.0), (1, 2, 1, 60.001), (1, 3, 3, 60.0), (1, 4, 5, 90.0), (1, 5, 7, 0.0), (2, 6, 59, 90000.0), (3, 7, 0, 60.0), (1, 8, 0, None)]
    spark.createDataFrame([(s, 7, n, at(m), d) for s, n, m, d in laps], "session_key long, driver_number long, lap_number long, "
                          "date_start string, lap_duration double").write.parquet(f"{tmp_path}/laps.parquet")
    found = {r.lap_number: r.worst_flag for r in flags.laps_under_flags(spark, str(tmp_path)).collect()}
    assert found == {1: "YELLOW", 2: "RED", 3: "YELLOW", 4: "CLEAR", 5: "CLEAR", 6: "DOUBLE YELLOW", 7: "CLEAR", 8: None}
