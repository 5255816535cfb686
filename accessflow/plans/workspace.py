"""Where jobs keep checkpoints and the tables they write.

Streaming checkpoints, sinks and intermediate tables must live in storage
every executor and the driver share.  The folder comes from the session's
``spark.checkpoint.dir``; only a local session without that setting gets a
fresh temporary folder, as tests do.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Local fallback folders, one per application.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session's configuration."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
    if sc.applicationId not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="accessflow-")
        sc.setCheckpointDir(root)
        _LOCAL_ROOTS[sc.applicationId] = root
    return _LOCAL_ROOTS[sc.applicationId]


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    path = os.path.join(shared_root(spark), "accessflow", job, uuid.uuid4().hex)
    return path


def job_folder(spark: SparkSession, job: str, base_dir: str) -> str:
    """The folder in which ``job`` keeps what it has written for the tables in ``base_dir``.

    It is the same for every run, so a rerun meets its earlier output.
    """
    tables = hashlib.sha256(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return os.path.join(shared_root(spark), "accessflow", "tables", tables, job)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used before iterative work (model fitting) that would otherwise rescan
    and re-parse the input on every pass, or recompute it from the raw
    messages when an executor is lost.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions_for(spark: SparkSession, input_splits: int | None, floor: int = 8) -> Iterator[int]:
    """Size the shuffle (and streaming state) partitions of queries started inside.

    A streaming query fixes its number of state partitions in its checkpoint
    when it first starts.  For a new checkpoint over a small input this
    lowers the session's shuffle partitions to about two per input split
    (at least ``floor``) while the queries start, then restores the setting;
    a large input keeps the session's value.  Yields the value used.
    """
    current = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    try:
        configured = int(current)
    except (TypeError, ValueError):
        yield 0
        return
    target = configured if input_splits is None else min(configured, max(floor, 2 * input_splits))
    if target == configured:
        yield configured
        return
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, str(target))
    try:
        yield target
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, current)


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Keep the state of streaming queries started inside in RocksDB.

    Without a watermark windows never close.  Spark's default store holds all
    of them on the heap and copies them in every micro-batch; this one only
    touches those that change.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
