"""Which laps were driven under yellow or red flags.

A flag holds at its place, a sector or the whole track, until the next one there. What matters to a lap is the worst
flag anywhere, so the changes at all places are first added up to one level per session over time. Laps and the
stretches of a raised level then meet within pieces of time, which are bounded however long a session lasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.landing import read_landed

#: Flags that mean danger, least severe first. Any other flag clears its place.
DANGER = ("YELLOW", "DOUBLE YELLOW", "RED")
#: Microseconds in a piece of time: longer than most laps.
PIECE = 600_000_000


def flag_levels(messages: DataFrame) -> DataFrame:
    """From ``begin`` to ``end`` (NULL: without end), the worst flag of a session anywhere: 1 to 3, as in ``DANGER``.

    Only the flag messages of a session are sorted, a small part of its data.
    """
    flags = messages.where("category = 'Flag' AND flag IS NOT NULL AND NOT scope <=> 'Driver'")
    severity = sum((F.when(F.col("flag") == flag, n).otherwise(0) for n, flag in enumerate(DANGER, 1)), F.lit(0))
    at = F.unix_micros(F.col("date").try_cast("timestamp"))
    set_ = flags.groupBy("session_key", "sector", at.alias("begin")).agg(F.max(severity).alias("now")).where("begin IS NOT NULL")
    before = F.coalesce(F.lag("now").over(Window.partitionBy("session_key", "sector").orderBy("begin")), F.lit(0))
    places = [F.sum((F.col("now") == n).cast("int") - (F.col("before") == n).cast("int")).alias(f"places_{n}")
              for n in range(1, len(DANGER) + 1)]
    changes = set_.withColumn("before", before).where("now <> before").groupBy("session_key", "begin").agg(*places)
    in_order = Window.partitionBy("session_key").orderBy("begin")
    level = F.greatest(*[F.when(F.sum(f"places_{n}").over(in_order) > 0, n).otherwise(0) for n in range(1, len(DANGER) + 1)])
    return changes.select("session_key", "begin", F.lead("begin").over(in_order).alias("end"), level.alias("level")).where("level > 0")


def by_piece(spans: DataFrame) -> DataFrame:
    """A row for every piece of time that ``begin`` to ``end`` touches."""
    number = lambda at: F.floor(at / PIECE)
    return spans.where("begin < end").withColumn("piece", F.explode(F.sequence(number(F.col("begin")), number(F.col("end") - 1))))


def worst_flag(level: Column) -> Column:
    return F.coalesce(*[F.when(level == n, flag) for n, flag in enumerate(DANGER, 1)], F.lit("CLEAR"))


def laps_under_flags(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every lap with the worst danger flag that held anywhere during it, ``CLEAR`` without one.

    Laps without start or duration have no flag. Laps of the same session and time are judged once.
    """
    begin = F.unix_micros(F.col("date_start").try_cast("timestamp"))
    laps = read_landed(spark, landing_dir, "laps").select(
        "session_key", "driver_number", "lap_number", "lap_duration", begin.alias("begin"),
        (begin + F.round(F.col("lap_duration") * 1000).cast("bigint") * 1000).alias("end"))
    levels = flag_levels(read_landed(spark, landing_dir, "race_control"))
    last = laps.groupBy("session_key").agg(F.max("end").alias("last"))
    levels = levels.join(last, "session_key").withColumn("end", F.least(F.coalesce("end", "last"), "last")).drop("last")

    times = ["session_key", "begin", "end"]
    raised = by_piece(levels).select("session_key", "piece", F.col("begin").alias("since"), F.col("end").alias("until"), "level")
    met = by_piece(laps.select(*times).distinct()).join(raised, ["session_key", "piece"]).where("since < end AND until > begin")
    worst = met.groupBy(*times).agg(F.max("level").alias("level"))
    return laps.join(worst, times, "left").select(
        "session_key", "driver_number", "lap_number", "lap_duration",
        F.when(F.col("end").isNotNull(), worst_flag(F.col("level"))).alias("worst_flag"))


#: The same by comparing every lap of a session with every flag period at every place.
FLAGGED_LAPS_SQL = """
WITH periods AS (
  SELECT session_key, CAST(date AS TIMESTAMPTZ) AS since,
         max(CASE flag WHEN 'RED' THEN 3 WHEN 'DOUBLE YELLOW' THEN 2 WHEN 'YELLOW' THEN 1 ELSE 0 END) AS level,
         lead(since) OVER (PARTITION BY session_key, sector ORDER BY since) AS until
  FROM race_control WHERE category = 'Flag' AND flag IS NOT NULL AND scope IS DISTINCT FROM 'Driver'
  GROUP BY session_key, sector, since
),
timed AS (
  SELECT *, row_number() OVER () AS id, CAST(date_start AS TIMESTAMPTZ) AS lap_begin,
         lap_begin + to_milliseconds(CAST(round(lap_duration * 1000) AS BIGINT)) AS lap_end
  FROM laps
)
SELECT any_value(l.session_key) AS session_key, any_value(driver_number) AS driver_number, any_value(lap_number) AS lap_number,
       any_value(lap_duration) AS lap_duration, CASE WHEN any_value(lap_end) IS NOT NULL THEN
         CASE max(level) WHEN 3 THEN 'RED' WHEN 2 THEN 'DOUBLE YELLOW' WHEN 1 THEN 'YELLOW' ELSE 'CLEAR' END END AS worst_flag
FROM timed l LEFT JOIN periods p
  ON p.session_key = l.session_key AND since < lap_end AND lap_begin < lap_end AND (until IS NULL OR until > lap_begin)
GROUP BY id
"""
