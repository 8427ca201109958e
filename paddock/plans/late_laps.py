"""A laps mart that takes in laps which arrive late.

Refreshes of the mart only add new sessions, so a lap that arrives after its session was stored is left out. A repair stores
the sessions concerned anew, beside the mart, and readers get these in place of the old ones:

* ``mart_laps``      - what the refreshes stored; never rewritten
* ``repaired_laps``  - all laps of the sessions that had late ones
* ``current_laps``   - the view to read

Both tables are laid out by session: a file covers a narrow range of sessions, so a query for a few sessions skips most files. A
folder for each session would mean millions of tiny files, and a single task for a session of several days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.landing import utc_instant
from paddock.operators.joins import keyed_join
from paddock.operators.loads import append_rows, create_table, materialize_view, replace_table
from paddock.plans.marts import mart_delta, mart_table
from paddock.plans.schemas import LAPS
from paddock.workspace import Workspace

LAYOUT = ("session_key", "driver_number", "lap_number")
CURRENT_LAPS_SQL = """
SELECT m.*, false AS repaired FROM {mart} m
LEFT ANTI JOIN (SELECT DISTINCT session_key FROM {repaired}) r ON m.session_key = r.session_key
UNION ALL SELECT *, true AS repaired FROM {repaired}
"""


def by_session(laps: DataFrame) -> DataFrame:
    """The rows in the order in which the tables keep them; a long session is divided among several files."""
    return laps.repartitionByRange(*LAYOUT).sortWithinPartitions(*LAYOUT)


class LapsMart:
    def __init__(self, ws: Workspace):
        self.ws = ws
        self.stored = mart_table("laps")
        for table in (self.stored, "repaired_laps"):
            create_table(ws, table, LAPS.ddl)
        materialize_view(ws, "current_laps", CURRENT_LAPS_SQL.format(mart=ws.table(self.stored), repaired=ws.table("repaired_laps")))

    def refresh(self, landed: DataFrame) -> None:
        """Adds all laps of sessions that the mart lacks."""
        stored = self.ws.spark.table(self.ws.table(self.stored))
        append_rows(self.ws, self.stored, by_session(mart_delta("laps", LAPS.project(landed), stored)))

    def repair(self, landed: DataFrame, cutoff: str) -> None:
        """Replaces every session that has laps from before ``cutoff`` and later ones by all its landed laps.

        All sessions change in one step, once their laps are stored in full. After a stop before that, readers still get
        the old ones, and the repair can be run again.
        """
        arrivals = landed.groupBy("session_key").agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
        late = arrivals.where((F.col("first") < utc_instant(cutoff)) & (F.col("last") >= utc_instant(cutoff)))
        replace_table(self.ws, "repaired_laps", by_session(keyed_join(LAPS.project(landed), late, "session_key", "left_semi")))

    def laps(self) -> DataFrame:
        """The laps of all sessions; ``repaired`` tells whether a repair replaced the session."""
        return self.ws.spark.table(self.ws.table("current_laps")).select(*LAPS.column_names, "repaired")
