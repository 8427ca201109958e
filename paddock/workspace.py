"""Where jobs keep what they write.

Every job that stores a table gets its own run folder and catalog database under one shared root.
The root is the folder the cluster names in ``spark.checkpoint.dir``: on a real cluster that is
shared storage every executor can reach, so lineage cuts and stored tables survive lost
executors. Only a local session with no such setting gets a fresh local folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

ROOT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints, read from the session."""
    root = spark.conf.get(ROOT_SETTING, None)
    if not root:
        root = spark.sparkContext.getConf().get(ROOT_SETTING, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{ROOT_SETTING} is not set: name a shared folder (HDFS, S3, ...) that all executors can reach"
        )
    root = tempfile.mkdtemp(prefix="paddock-")
    spark.conf.set(ROOT_SETTING, root)
    spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes under the shared root; returns that folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = shared_root(spark) + "/rdd-checkpoints"
    sc.setCheckpointDir(folder)
    return folder


class Workspace:
    """A run folder plus a catalog database for one job run.

    ``path(name)`` gives folders inside the run folder; ``table(name)`` gives the qualified
    catalog name of a table in the run's database. Nothing outside the run folder is written.
    A job restarted in a new process reopens its run with ``run_dir`` (and any database name).
    """

    def __init__(self, spark: SparkSession, label: str, root: str | None = None,
                 run_dir: str | None = None, database: str | None = None):
        self.spark = spark
        safe = re.sub(r"[^a-z0-9_]", "_", label.lower())
        run_id = uuid.uuid4().hex[:12]
        base = (root or shared_root(spark)).rstrip("/")
        self.dir = run_dir.rstrip("/") if run_dir else f"{base}/paddock/{safe}-{run_id}"
        self.database = database or f"{safe}_{run_id}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.dir}/catalog'")
        self._versions: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def new_location(self, name: str) -> str:
        """A folder never used before, for a new version of a stored table."""
        n = self._versions.get(name, 0) + 1
        self._versions[name] = n
        return f"{self.dir}/tables/{name}/v{n:05d}-{uuid.uuid4().hex[:8]}"


def local_session(app: str = "paddock", cores: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session configured the way the jobs expect: AQE on, UTC, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.python.filterPushdown.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
