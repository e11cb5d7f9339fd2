"""Session helpers: where jobs keep the tables they write."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``.

    On a cluster this must be set (to a folder every executor can reach). Only a local-mode
    session without one gets a fresh local folder, so tests and single-machine runs work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder before running jobs"
        )
    root = tempfile.mkdtemp(prefix="riskcdc-")
    spark.conf.set("spark.checkpoint.dir", root)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's store."""
    return f"{checkpoint_root(spark)}/riskcdc/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new work folder that is removed at the end: what is read from it must be used up by then."""
    path = new_work_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
