"""Fetching the laps of sessions driver by driver, in requests of bounded size, with proof that none is missing.

The API first tells how many laps each session has. From that count the requests are planned: one per driver, and
several with ranges of lap numbers where a session is long. The list of drivers may be incomplete and requests may
fail, so the fetched laps are counted against the session's own figure. Sessions that come up short are
asked again by ranges of lap numbers alone, which finds the laps of whoever is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paddock.operators import responses
from paddock.operators.loads import replace_table
from paddock.plans.live import fetch_and_store
from paddock.plans.schemas import record_schema
from paddock.sources.rest_datasource import DEFAULT_BASE
from paddock.workspace import Workspace

#: Laps in one answer.
LAPS_AT_ONCE = 5_000
#: Drivers of a session for which none is listed.
USUAL_DRIVERS = 20

COUNTS = StructType([StructField("session_key", LongType()), StructField("row_count", LongType())])


def lap_requests(wanted: DataFrame, base: str, width: Column) -> DataFrame:
    """Requests for the laps of each session, or session and driver, in ranges of ``width`` lap numbers.

    ``laps`` is about how many lap numbers a session has. The last range has no end, so a wrong guess loses none.
    """
    ranges = F.greatest(F.ceil(F.col("laps") / width), F.lit(1))
    pages = wanted.withColumn("width", width).withColumn("ranges", ranges).withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.col("ranges") - 1)))
    pairs = [F.concat(F.lit(f"{c}="), F.col(c)) for c in ("session_key", "driver_number") if c in wanted.columns]
    begin = F.when((F.col("n") > 0) | F.lit(len(pairs) == 1), F.concat(F.lit("lap_number>="), (F.col("n") * F.col("width")).cast("bigint")))
    end = F.when(F.col("n") < F.col("ranges") - 1,
                 F.concat(F.lit("lap_number<"), ((F.col("n") + 1) * F.col("width")).cast("bigint")))
    return requests(pages, F.concat(F.lit(f"{base}laps?"), F.concat_ws("&", *pairs, begin, end)))


def requests(rows: DataFrame, url: Column) -> DataFrame:
    return rows.select(F.xxhash64(url).alias("request_seq"), url.alias("url"), F.lit("laps").alias("endpoint"))


def fetch_laps(ws: Workspace, sessions: DataFrame, drivers: DataFrame, fetcher=None, base: str = DEFAULT_BASE,
               at_once: int = LAPS_AT_ONCE, partitions: int | None = None) -> DataFrame:
    """The laps of every session in ``sessions`` as the API has them, repeated ones included.

    ``drivers`` lists who took part, perhaps not completely. The table ``lap_report`` then holds, per session, the
    API's own count, the laps fetched driver by driver, those fetched in the second pass, and whether they add
    up. Answers are kept in ``lap_responses`` and ``more_lap_responses``.
    """
    known = sessions.where("session_key IS NOT NULL").select("session_key").distinct()
    asked = requests(known, F.concat(F.lit(f"{base}laps?session_key="), "session_key", F.lit("&count=true")))
    counts = responses.typed_records(fetch_and_store(ws, "lap_counts", asked, fetcher, partitions), "laps", COUNTS)
    listed = drivers.where("driver_number IS NOT NULL").select("session_key", "driver_number").distinct()
    crews = listed.groupBy("session_key").agg(F.count("*").alias("n_drivers"))
    plan = known.join(counts, "session_key", "left").join(crews, "session_key", "left").select(
        "session_key", "row_count", F.coalesce("n_drivers", F.lit(USUAL_DRIVERS)).alias("n_drivers"))
    plan = replace_table(ws, "lap_plan", plan.withColumn("laps", F.coalesce("row_count", F.lit(0)) / F.col("n_drivers")))

    wanted = plan.where("row_count IS NULL OR row_count > 0").join(listed, "session_key")
    answers = fetch_and_store(ws, "lap_responses", lap_requests(wanted, base, F.lit(at_once)), fetcher, partitions)
    keys = ["session_key", "driver_number"]
    failed = replace_table(ws, "failed_lap_requests", responses.gate(answers).where("NOT accepted").select(
        *[responses.param_value("url", key).cast("bigint").alias(key) for key in keys]))
    by_driver = replace_table(ws, "laps_by_driver", lap_rows(answers).join(failed, keys, "left_anti"))

    totals = lambda laps, name: laps.groupBy("session_key").agg(F.count("*").alias(name))
    checked = plan.join(totals(by_driver, "driver_rows"), "session_key", "left").na.fill(0, ["driver_rows"])
    short = checked.where("row_count IS NULL OR row_count <> driver_rows")
    width = F.greatest(F.floor(at_once / F.col("n_drivers")), F.lit(1))
    answers = fetch_and_store(ws, "more_lap_responses", lap_requests(short.select(*plan.columns), base, width), fetcher, partitions)
    whole = listed.join(failed, keys, "left_anti")  # drivers of whom all laps are there
    by_range = replace_table(ws, "laps_by_range", lap_rows(answers).join(whole, keys, "left_anti"))

    report = checked.join(totals(by_range, "other_rows"), "session_key", "left").na.fill(0, ["other_rows"])
    replace_table(ws, "lap_report", report.select(
        "session_key", "row_count", "driver_rows", "other_rows",
        F.col("row_count").eqNullSafe(F.col("driver_rows") + F.col("other_rows")).alias("complete")))
    return by_driver.unionByName(by_range).select(*record_schema("laps").names)


def lap_rows(answers: DataFrame) -> DataFrame:
    laps = record_schema("laps")
    return responses.typed_records(answers, "laps", laps, objects_only=True).select(*laps.names)
