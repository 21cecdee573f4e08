"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every roadwatch job relies on: runtime re-planning with skew-join
# splitting, and session time in UTC (report times are plain integers, but
# written files must not depend on the machine's zone).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "roadwatch", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the roadwatch defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the session's checkpoint folder, the one the cluster names.

    ``spark.checkpoint.dir`` is read from the session.  Only a local-mode
    session without one gets a fresh temporary folder; a cluster session
    without one is an error, because a machine-local folder would be lost
    with its executor.  Sessions without a SparkContext (Spark Connect)
    manage checkpoints on the server; their setting is returned as is.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadwatch-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, for file operations on any storage."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``roadwatch`` importable in the session's Python workers.

    Some steps run roadwatch code in Python workers.  This
    zips the package's sources once per application and adds the zip with
    ``addPyFile`` (Spark then copies it to every executor), which is what
    ``spark-submit --py-files`` would do.
    """
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    try:
        sc = spark.sparkContext
        key = sc.applicationId
    except Exception:
        sc, key = None, str(id(spark))
    if key in _SHIPPED:
        return
    folder = tempfile.mkdtemp(prefix="roadwatch-pyfiles-")
    archive = os.path.join(folder, "roadwatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, names in os.walk(package_dir):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    if sc is not None:
        sc.addPyFile(archive)
    else:
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(key)
