"""Session helpers: building a local session and locating shared scratch space.

Jobs that cut lineage (training loops, exact global ranking) checkpoint to the folder the
cluster names in ``spark.checkpoint.dir``.  That setting is read from the session; only
when it is unset on a local master does the library pick a scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pitchgraph") -> SparkSession:
    """A session with adaptive execution on; meant for local runs and tests."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local master without the
    setting gets a fresh temporary folder; a cluster without it is an error, since a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running pitchgraph jobs")
    folder = tempfile.mkdtemp(prefix="pitchgraph-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared checkpoint root for job outputs."""
    root = checkpoint_root(spark)
    return "/".join([root, "pitchgraph-out", uuid.uuid4().hex, *parts])


def ship_library_code() -> None:
    """Pickle this library's functions by value into Python tasks.

    Functions handed to ``mapInPandas`` or pandas UDFs then run on executors that do not
    have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["pitchgraph"])


def remove_written(spark: SparkSession, folder: str) -> None:
    """Deletes a folder that the calling job itself wrote in this run and no longer reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
