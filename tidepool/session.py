"""Session construction and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidepool",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system visible to every executor, so it
    is read from the session. Only when the setting is absent (a local session, as in
    tests) a private folder is created and recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidepool-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "tidepool", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` by way of a table in the shared folder, so that joins know its size."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def run_folder(out_dir: str) -> str:
    """A new folder under ``out_dir`` for one run's side outputs, so a run never
    replaces files it did not write."""
    import time
    return os.path.join(out_dir, f"run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors before a Python UDF runs.

    Workers unpickle UDFs that refer to tidepool functions, so the package must be on
    their path. When it is not installed there, a zip of it is built once per
    application on the driver and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root or local_root.startswith(("hdfs:", "s3a:", "gs:", "abfs:")):
        # Python cannot write to a distributed file system; the archive only has to
        # exist on the driver, which serves it to executors itself.
        local_root = tempfile.mkdtemp(prefix="tidepool-pkg-")
    target = os.path.join(local_root, "tidepool-pkg", uuid.uuid4().hex[:12])
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "tidepool"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="tidepool")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
