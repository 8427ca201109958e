"""Analyses over a folder of landed tables: best laps, weather per lap, record history, open requests, discounts.

Each job takes ``(spark, landing_dir)``. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.money import register_discounted_amount
from paddock.landing import ARRIVAL, read_landed
from paddock.operators.aggregates import latest_per_key
from paddock.operators.joins import keyed_join
from paddock.operators.loads import create_table, replace_table
from paddock.operators.responses import gate
from paddock.plans.jobs import GATED_RESPONSES_SQL, REQUEST_URLS_SQL, TYPED_SESSIONS_SQL_COLUMNS, build_requests
from paddock.plans.schemas import SESSIONS
from paddock.workspace import Workspace


def session_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Drivers of every known session ranked by their best lap, with the gap to the fastest in seconds.

    Drivers without a timed lap are listed without a position. Laps are first reduced to one row per lap
    number, then to one per driver, so the ranking itself only sorts the drivers of a session.
    """
    laps = keyed_join(read_landed(spark, landing_dir, "laps"), read_landed(spark, landing_dir, "sessions"),
                      "session_key", "left_semi")
    per_lap = laps.groupBy("session_key", "driver_number", "lap_number").agg(F.min("lap_duration").alias("duration"))
    timed = F.when(F.col("duration").isNotNull(), F.struct("duration", "lap_number"))
    best = per_lap.groupBy("session_key", "driver_number").agg(
        F.count("lap_number").alias("lap_count"), F.min(timed).alias("best"))
    names = read_landed(spark, landing_dir, "drivers").groupBy("session_key", "driver_number").agg(
        F.max(F.struct("full_name", "team_name")).alias("name"))
    session = Window.partitionBy("session_key")
    time = F.col("best.duration")
    rank = F.rank().over(session.orderBy(time.asc_nulls_last())).cast("bigint")
    return best.join(names, ["session_key", "driver_number"], "left").select(
        "session_key", "driver_number", "name.full_name", "name.team_name", "lap_count", time.alias("best_lap"),
        F.col("best.lap_number").alias("best_lap_number"), F.when(time.isNotNull(), rank).alias("position"),
        (time - F.min(time).over(session)).alias("gap"))


RANKED_DRIVERS_SQL = """
WITH known AS (SELECT * FROM laps WHERE session_key IN (SELECT session_key FROM sessions)),
best AS (
  SELECT session_key, driver_number, count(DISTINCT lap_number) AS lap_count, min(lap_duration) AS best_lap
  FROM known GROUP BY ALL
),
names AS (
  SELECT session_key, driver_number, full_name, team_name FROM drivers QUALIFY row_number() OVER (
    PARTITION BY session_key, driver_number ORDER BY full_name DESC NULLS LAST, team_name DESC NULLS LAST) = 1
)
SELECT b.session_key, b.driver_number, n.full_name, n.team_name, b.lap_count, b.best_lap,
  (SELECT min(lap_number) FROM known k WHERE k.session_key = b.session_key AND k.driver_number = b.driver_number
   AND k.lap_duration = b.best_lap) AS best_lap_number,
  CASE WHEN b.best_lap IS NOT NULL THEN 1 + (SELECT count(*) FROM best o WHERE o.session_key = b.session_key
   AND o.best_lap < b.best_lap) END AS position,
  b.best_lap - (SELECT min(best_lap) FROM best o WHERE o.session_key = b.session_key) AS gap
FROM best b LEFT JOIN names n ON n.session_key = b.session_key AND n.driver_number = b.driver_number
"""

READING = ("humidity", "pressure", "rainfall", "track_temperature", "wind_direction", "wind_speed")


def lap_weather(spark: SparkSession, landing_dir: str, piece_seconds: int = 600) -> DataFrame:
    """Every lap with the latest weather reading of its session at or before its start.

    Readings of one instant count as one with the greatest value of each column. Laps and readings are
    lined up within pieces of ``piece_seconds`` of a session, so a session of many days is shared out over
    many tasks; a lap before its piece's first reading takes the last one of the pieces before.
    """
    kept = ["session_key", "driver_number", "lap_number", "lap_duration", "lap_start"]
    laps = read_landed(spark, landing_dir, "laps").withColumn("lap_start", F.col("date_start").try_cast("timestamp"))
    weather = read_landed(spark, landing_dir, "weather").withColumn("reading_at", F.col("date").try_cast("timestamp"))
    readings = weather.where("reading_at IS NOT NULL").groupBy("session_key", "reading_at").agg(
        *[F.max(F.col(c).cast("bigint" if c == "rainfall" else "double")).alias(c) for c in READING])
    readings = readings.select("session_key", F.col("reading_at").alias("at"),
                               F.struct("reading_at", *READING).alias("reading"))
    started = laps.where("lap_start IS NOT NULL").select(*kept, F.col("lap_start").alias("at"), F.lit(True).alias("is_lap"))
    piece = F.floor(F.unix_seconds("at") / piece_seconds)
    lined_up = started.unionByName(readings, allowMissingColumns=True).withColumn("piece", piece)

    last_of_piece = lined_up.groupBy("session_key", "piece").agg(F.max("reading").alias("reading"))
    before = Window.partitionBy("session_key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    earlier = last_of_piece.select("session_key", "piece", F.last("reading", True).over(before).alias("earlier"))
    # At one instant the reading comes before the lap (NULL sorts first).
    so_far = Window.partitionBy("session_key", "piece").orderBy("at", "is_lap").rowsBetween(Window.unboundedPreceding, 0)
    found = lined_up.withColumn("own", F.last("reading", True).over(so_far)).where("is_lap").join(
        earlier, ["session_key", "piece"], "left").select(*kept, F.coalesce("own", "earlier").alias("reading"))
    unstarted = laps.where("lap_start IS NULL").select(*kept)
    return found.unionByName(unstarted, allowMissingColumns=True).select(
        *kept, *[F.col(f"reading.{c}") for c in ("reading_at", *READING)])


LAPS_WITH_WEATHER_SQL = f"""
WITH readings AS (
  SELECT session_key, CAST(date AS TIMESTAMPTZ) AS reading_at, {', '.join(f'max({c}) AS {c}' for c in READING)}
  FROM weather GROUP BY ALL
),
started AS (SELECT *, CAST(date_start AS TIMESTAMPTZ) AS lap_start FROM laps)
SELECT l.session_key, l.driver_number, l.lap_number, l.lap_duration, l.lap_start, r.reading_at,
       {', '.join(f'r.{c}' for c in READING)}
FROM started l ASOF LEFT JOIN readings r ON l.session_key = r.session_key AND l.lap_start >= r.reading_at
"""


def load_session_history(ws: Workspace, landed: DataFrame, table: str = "session_history") -> DataFrame:
    """Adds landed session rows to the stored history: closes versions that changed and begins new ones.

    A stored version counts as an arrival at its beginning, so rows that are loaded again change nothing. A
    session has at most one arrival per load run, which bounds what is sorted per session.
    """
    create_table(ws, table, f"{SESSIONS.ddl}, ingested_at TIMESTAMP, load_seq BIGINT, valid_to TIMESTAMP")
    stored = ws.spark.table(ws.table(table)).drop("valid_to")
    arrivals = latest_per_key(stored.unionByName(SESSIONS.project(landed, keep=ARRIVAL)),
                              ["session_key", "ingested_at"], ["load_seq"])
    in_order = Window.partitionBy("session_key").orderBy("ingested_at")
    version = F.struct(*SESSIONS.column_names)
    changed = arrivals.withColumn("same", version.eqNullSafe(F.lag(version).over(in_order))).where("NOT same").drop("same")
    history = changed.withColumn("valid_to", F.lead("ingested_at").over(in_order))
    return replace_table(ws, table, history)


def session_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every version of each session record with the time from which and until which it was valid."""
    history = load_session_history(Workspace(spark, "session_history"), read_landed(spark, landing_dir, "sessions"))
    return history.select(*SESSIONS.column_names, F.col("ingested_at").alias("valid_from"), "valid_to")


SESSION_VERSIONS_SQL = f"""
WITH arrivals AS (
  SELECT {TYPED_SESSIONS_SQL_COLUMNS}, ingested_at AS valid_from FROM sessions
  QUALIFY row_number() OVER (PARTITION BY session_key, ingested_at ORDER BY load_seq DESC) = 1
),
versions AS (
  SELECT * FROM arrivals WINDOW o AS (PARTITION BY session_key ORDER BY valid_from)
  QUALIFY lag(valid_from) OVER o IS NULL
  OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER o' for c in SESSIONS.column_names)}
)
SELECT *, lead(valid_from) OVER (PARTITION BY session_key ORDER BY valid_from) AS valid_to FROM versions
"""


def refetch_plan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Requests of known sessions that no accepted response answers yet, and why the last attempt failed."""
    answers = gate(read_landed(spark, landing_dir, "api_responses")).groupBy("url").agg(
        F.bool_or("accepted").alias("settled"), F.max_by("reason", "request_seq").alias("reason"))
    open_ = build_requests(spark, landing_dir).join(answers, "url", "left").where("settled IS NULL OR NOT settled")
    return open_.select("session_key", "endpoint", "url", F.coalesce("reason", F.lit("never_requested")).alias("reason"))


OPEN_REQUESTS_SQL = f"""
WITH wanted AS ({REQUEST_URLS_SQL}),
answers AS (
  SELECT r.url, bool_or(g.accepted) AS settled, arg_max(g.reason, r.request_seq) AS reason
  FROM api_responses r JOIN ({GATED_RESPONSES_SQL}) g ON g.request_seq = r.request_seq GROUP BY r.url
)
SELECT w.session_key, w.endpoint, w.url, coalesce(a.reason, 'never_requested') AS reason
FROM wanted w LEFT JOIN answers a ON a.url = w.url WHERE NOT coalesce(a.settled, false)
"""


def order_discounts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines, gross amount and discount of every order; 0 for orders without lines."""
    register_discounted_amount(spark)
    lines = read_landed(spark, landing_dir, "lineitem").selectExpr(
        "l_orderkey", "CAST(l_extendedprice AS DECIMAL(18,2)) AS price", "CAST(l_discount AS DECIMAL(9,4)) AS discount",
    ).selectExpr("l_orderkey", "price", "discounted_amount(price, discount) AS amount")
    sums = lines.groupBy("l_orderkey").agg(
        F.count("*").alias("line_count"), F.sum("price").alias("gross_amount"), F.sum("amount").alias("discount_amount"))
    orders = read_landed(spark, landing_dir, "orders").select("o_orderkey")
    return orders.join(sums, F.col("o_orderkey") == F.col("l_orderkey"), "left").select(
        "o_orderkey", F.coalesce("line_count", F.lit(0)).alias("line_count"),
        *[F.coalesce(c, F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("gross_amount", "discount_amount")])


DISCOUNTS_BY_ORDER_SQL = """
WITH lines AS (
  SELECT l_orderkey, CAST(l_extendedprice AS DECIMAL(18,2)) AS price,
         CAST(-(CAST(l_extendedprice AS DECIMAL(18,2)) * CAST(l_discount AS DECIMAL(9,4))) AS DECIMAL(16,2)) AS amount
  FROM lineitem
)
SELECT o_orderkey, count(l_orderkey) AS line_count, CAST(coalesce(sum(price), 0) AS DECIMAL(18,2)) AS gross_amount,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS discount_amount
FROM orders LEFT JOIN lines ON l_orderkey = o_orderkey GROUP BY o_orderkey
"""
