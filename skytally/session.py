"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC wall clock for timestamp rendering,
# ANSI casts so a bad strict cast fails the job, and AQE so shuffle partition
# counts and join strategies adapt to the real data size at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str = "local[*]", app: str = "skytally", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Give the executors a zip file of this package, once for each Spark application.

    Python functions of the package then run there without an installation.
    """
    context = spark.sparkContext
    if context.applicationId not in _sent:
        package = os.path.dirname(os.path.abspath(__file__))
        name = os.path.join(tempfile.mkdtemp(prefix="skytally-code-"), "skytally_code")
        context.addPyFile(shutil.make_archive(name, "zip", os.path.dirname(package), os.path.basename(package)))
        _sent.add(context.applicationId)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder of its own; a cluster
    session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="skytally-")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    if "://" not in path and not path.startswith("/"):
        return os.path.exists(path)
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    fs, jpath = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file; readers of tables pass over names that begin with an underscore."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, jpath = _fs(spark, source)
    if not fs.rename(jpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"cannot rename {source} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
