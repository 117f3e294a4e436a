"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables, models or stream checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_WORK_CONF = "tessera.work.dir"


def local_session(cores: str | int = "*", shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A local session with adaptive execution on, the web UI off and UTC as session time zone."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, read from the session.

    Order: ``tessera.work.dir`` if set, else ``spark.checkpoint.dir``. A local session with neither
    gets a fresh temporary folder (also set as its checkpoint folder); a cluster session raises,
    because a machine-local folder is not visible to its executors.
    """
    conf = spark.conf.get(_WORK_CONF, None)
    if conf:
        return conf
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = os.path.dirname(current.rstrip("/"))
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tessera jobs")
        base = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(os.path.join(base, "checkpoints"))
    root = base.rstrip("/") + "/tessera"
    spark.conf.set(_WORK_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return root


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for one job's outputs under the work root."""
    return "/".join([work_root(spark), job, *parts])


def input_tag(*paths: str) -> str:
    """A short stable tag for a set of input paths, used to keep outputs of different inputs apart.

    Paths are completed by their file system, so a URI has the same tag in every process and working folder.
    """
    sc = SparkSession.active().sparkContext
    hadoop_paths = [sc._jvm.org.apache.hadoop.fs.Path(p) for p in paths]
    full = [p.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(p).toString() for p in hadoop_paths]
    return hashlib.sha1("|".join(full).encode()).hexdigest()[:12]
