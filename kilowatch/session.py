"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import hashlib
import os
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, models and checkpoints below it.  When the
    setting is absent on a local master (tests, notebooks) a private folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="kilowatch-")
    sc.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder below the shared one, and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before.
    """
    path = f"{shared_dir(df.sparkSession)}/kilowatch/steps/{label}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever file system it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable output folder for jobs over ``data_dir`` inside the shared dir.

    The folder name combines the input folder's base name with a short digest
    of its full path, so runs over different inputs never share outputs.
    """
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return "/".join([shared_dir(spark), "kilowatch", f"{base}-{digest}", *parts])
