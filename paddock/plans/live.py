"""Loading seasons straight from the timing API.

The requests are a Spark plan of their own: one ``meetings`` and one ``sessions`` request per
season; then, from the loaded sessions, one ``drivers``, ``laps`` and ``weather`` request per
session; and ``race_control`` paged by calendar month over each season, so no answer holds a whole
season. Requests are fetched on the executors (bounded concurrency, timeouts, retries and pauses
come from the fetcher), the answers are stored once, long ones in parts, each endpoint's records are parsed once into
a stored table, and each table is loaded from those with its load mode, parents first. Nothing is collected to the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import responses
from paddock.operators.loads import append_rows, replace_table, table_exists
from paddock.plans import ingest
from paddock.plans.load_all import row_counts
from paddock.plans.schemas import SPECS, record_schema
from paddock.sources import rest
from paddock.sources.rest_datasource import DEFAULT_BASE
from paddock.workspace import Workspace

CHILD_ENDPOINTS = ("drivers", "laps", "weather")
LOADED_TABLES = ("meetings", "sessions", "drivers", "race_control", "laps", "weather")


def season_requests(seasons: DataFrame, base: str, endpoint: str) -> DataFrame:
    """``endpoint?year=Y`` for every season in ``seasons`` (column ``year``)."""
    return rest.fanout_requests(seasons, base, endpoint, ["year"]).withColumn("endpoint", F.lit(endpoint))


def monthly_requests(seasons: DataFrame, base: str, endpoint: str) -> DataFrame:
    """``endpoint?date>=first-of-month&date<first-of-next-month`` for every month of every season."""
    months = seasons.select(
        F.explode(
            F.sequence(
                F.make_date("year", F.lit(1), F.lit(1)),
                F.make_date("year", F.lit(12), F.lit(1)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month")
    ).distinct()
    stamp = "yyyy-MM-dd'T'HH:mm:ss"
    url = F.concat(
        F.lit(base + endpoint + "?date>="),
        F.date_format(F.col("month").cast("timestamp_ntz"), stamp),
        F.lit("&date<"),
        F.date_format(F.add_months("month", 1).cast("timestamp_ntz"), stamp),
    )
    return months.select(F.xxhash64(url).alias("request_seq"), url.alias("url"), F.lit(endpoint).alias("endpoint"))


def fetch_and_store(ws: Workspace, name: str, requests: DataFrame, fetcher, partitions: int | None) -> DataFrame:
    """Fetch ``requests`` on the executors, append the answers to ``name`` and return those of this call."""
    call = uuid.uuid4().hex
    fetched = rest.fetch_in_parts(requests, fetcher, partitions, keep="endpoint").withColumn("fetch_call", F.lit(call))
    if table_exists(ws.spark, ws.table(name)):
        stored = append_rows(ws, name, fetched)
    else:
        stored = replace_table(ws, name, fetched, rest.ANSWER_LAYOUT)
    return stored.where(F.col("fetch_call") == call).drop("fetch_call")


def _load(ws: Workspace, stored: DataFrame, endpoint: str, parents: DataFrame | None = None) -> None:
    spec = SPECS[endpoint]
    parsed = responses.typed_records(stored, endpoint, record_schema(endpoint), keep=("request_seq", "fetched_at"),
                                     objects_only=True)
    records = replace_table(ws, f"{endpoint}_records", parsed)
    ingest.load(ws, spec, ingest.batch_from_records(spec, records), parents)


def live_ingest(spark: SparkSession, seasons: DataFrame | Sequence[int], fetcher=None, base: str = DEFAULT_BASE,
                ws: Workspace | None = None, partitions: int | None = None) -> DataFrame:
    """Load the given seasons from the API into typed tables; returns rows per table.

    ``seasons`` is a DataFrame with a ``year`` column or a list of years. ``fetcher`` defaults to
    :class:`~paddock.sources.rest.HttpFetcher`. Failed answers are kept in ``failed_responses``.
    """
    ws = ws or Workspace(spark, "live_ingest")
    fetcher = fetcher or rest.HttpFetcher(pause=0.2)
    if not isinstance(seasons, DataFrame):
        seasons = spark.createDataFrame([(int(y),) for y in seasons], "year BIGINT")
    parent_requests = season_requests(seasons, base, "meetings").unionByName(season_requests(seasons, base, "sessions"))
    stored = fetch_and_store(ws, "responses", parent_requests, fetcher, partitions)
    _load(ws, stored, "meetings")
    _load(ws, stored, "sessions")

    sessions = spark.table(ws.table("sessions"))
    child_requests = monthly_requests(seasons, base, "race_control")
    for endpoint in CHILD_ENDPOINTS:
        child_requests = child_requests.unionByName(
            rest.fanout_requests(sessions, base, endpoint, ["session_key"]).withColumn("endpoint", F.lit(endpoint))
        )
    stored = fetch_and_store(ws, "responses", child_requests, fetcher, partitions)
    for endpoint in ("drivers", "race_control", "laps", "weather"):
        _load(ws, stored, endpoint, sessions if endpoint == "laps" else None)
    replace_table(ws, "failed_responses", responses.failed_responses(spark.table(ws.table("responses"))))
    return row_counts(ws, LOADED_TABLES, "table_name")
