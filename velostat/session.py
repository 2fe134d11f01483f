"""Spark session defaults and the shared work folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or persist intermediate tables write below the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a fresh folder of its own, so single-machine runs and tests work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "velostat") -> SparkSession:
    """A local session with the settings the library assumes: UTC, AQE with skew handling, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("VELOSTAT_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """Base folder for checkpoints and job tables.

    Uses ``spark.checkpoint.dir`` when the session has it. A local session without it gets a
    fresh temporary folder, registered as its checkpoint directory. A cluster session without it
    is an error: a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app_id = sc.applicationId
    if app_id in _LOCAL_WORK_DIRS:
        return _LOCAL_WORK_DIRS[app_id]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="velostat-")
    sc.setCheckpointDir(os.path.join(base, "checkpoints"))
    _LOCAL_WORK_DIRS[app_id] = base
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory to write to."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(work_dir(spark), "checkpoints"))


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a named job's tables below the work folder."""
    return os.path.join(work_dir(spark), "velostat", *parts)


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder for one run of a job; never shared with another run."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (needed where Python functions run on
    executors, such as stateful streaming). Zipped once per application and added with
    ``addPyFile``, the standard way to ship code to a cluster."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="velostat-pkg-"), "velostat")
    archive = shutil.make_archive(target, "zip", root_dir=os.path.dirname(package_dir), base_dir="velostat")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
