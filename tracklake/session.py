"""Spark session settings and the shared work folder.

Every job in this package is a plain DataFrame transformation, so any
SparkSession works.  ``build_session`` gives the settings the jobs are tuned
for: UTC session time, ANSI mode, adaptive query execution with skew-join
splitting and partition coalescing.

Jobs that write files (staged CSV, landed JSON, streaming checkpoints, saved
models) put them under the shared folder named by ``spark.checkpoint.dir``.
On a cluster that folder is set by the deployment; ``work_root`` only creates
one of its own when the setting is absent, as in a local test session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Folders made for local sessions that name none, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "tracklake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The number of shuffle partitions is the deployment's unless given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for files the jobs write, from ``spark.checkpoint.dir``.

    When a local session names none, a fresh folder is created and used as long as
    its SparkContext lives.  On a cluster that would be one machine's own disk, so
    there the setting is required.
    """
    application = spark.sparkContext.applicationId
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(application)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = _LOCAL_ROOTS[application] = tempfile.mkdtemp(prefix="tracklake-")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, uniquely named folder under the shared work root for one run."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def together(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs that do not need each other side by side; returns their results in order.

    Short jobs spend most of their time between tasks, which others can use.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [job.result() for job in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
