"""Session settings and the shared working folder.

Jobs that cut lineage, keep streaming checkpoints or write their state need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session, never replaced. Only a
local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for RDD checkpoints as well."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="doccorpus-")
        spark.conf.set(CHECKPOINT_KEY, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "doccorpus", f"{name}-{uuid.uuid4().hex[:12]}")


def local_session(app: str = "doccorpus", cores: int = 8) -> SparkSession:
    """A local session configured as the jobs expect (UTC, AQE, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (Arrow UDFs, data sources).

    On a cluster the package is installed on the executors or passed with
    ``--py-files``, and nothing is done here. A local session gets a zip of the
    package added once.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="doccorpus-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "doccorpus"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def cluster_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings for a cluster run over ``input_bytes`` of tables.

    Shuffle partitions start at one per ``partition_bytes`` of input (AQE
    coalesces the small ones and splits skewed ones at run time); scan
    splits are of the same size; streaming state lives in RocksDB on local
    disks; Arrow batches to Python stay at 64 MB.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.session.timeZone": "UTC",
        "spark.speculation": "false",
    }
