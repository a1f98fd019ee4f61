"""Where jobs write: a shared folder named by the session.

Jobs never pick a machine-local folder on their own.  Outputs and lineage cuts go under the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without that
setting (a laptop or a test run) gets a fresh temporary folder, set as its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared working folder (its checkpoint folder)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bioevidence-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach; "
        "jobs write their tables and lineage cuts there"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; every run writes to its own."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, folder: str) -> str:
    """The folder where ``job`` keeps what it has made of ``folder``, the same in every session."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_root(spark)
    return f"{root.rstrip('/')}/{job}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def file_system(spark: SparkSession, path: str):
    """Spark's file system and path objects for ``path``, whatever store it is in."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def versions(spark: SparkSession, base: str, prefix: str = "version=", done: str = "_SUCCESS") -> tuple[str | None, int]:
    """(newest finished version under ``base`` or None, number for the next one).

    A version is a folder ``<prefix><number>``; it is finished once it holds the file ``done``.
    Versions are never changed or removed here, so results that were read from one stay valid.
    """
    store, at = file_system(spark, base)
    names = [s.getPath().getName() for s in store.listStatus(at)] if store.exists(at) else []
    numbers = sorted(int(n[len(prefix) :]) for n in names if n.startswith(prefix))
    finished = [n for n in numbers if store.exists(file_system(spark, f"{base}/{prefix}{n}/{done}")[1])]
    return f"{base}/{prefix}{finished[-1]}" if finished else None, (numbers[-1] + 1 if numbers else 1)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and continue from there.

    Used where an iterative job would otherwise grow its plan without bound.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
