"""Session helpers: a tuned local session and the shared output/checkpoint root."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # local mode runs everything in the driver JVM; the default 1g heap is too small
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "scoutkit", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE on, UTC time and the UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(_SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must be present (a machine-local folder would not
    survive the loss of an executor). In local mode, when it is unset, a fresh
    private folder is created and recorded as the context's checkpoint folder
    so that later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="scoutkit-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark), name, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python on executors (Arrow batch functions) refer to package
    functions; when the executors' environment does not already provide the
    package, a zip of it is added to the application's Python files.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="scoutkit-pyfiles-"), "scoutkit.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
