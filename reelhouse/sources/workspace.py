"""Where jobs write intermediate and published tables.

Tables and checkpoints must live in storage every executor can reach. The
cluster names that folder in ``spark.checkpoint.dir``; jobs read it from the
session. Only a local-mode session without the setting gets a fresh folder
of its own, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs if unset."""
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(local)
    return _checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one job run, grouped under ``<shared>/reelhouse``.

    Keeping every run of this library in one subfolder lets a retention
    policy on the shared folder find and expire them together.
    """
    return f"{shared_dir(spark)}/reelhouse/{label}-{uuid.uuid4().hex[:12]}"


def landed_file(spark: SparkSession, path: str) -> str | None:
    """Name, length and change time of ``path`` if it is a single file; None for a folder."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)
    return None if status.isDirectory() else f"{path} {status.getLen()} {status.getModificationTime()}"


def landing(spark: SparkSession, raw_dir: str, table: str) -> tuple[str, str | None]:
    """Where a stream finds a landed table: its own folder of files, or ``raw_dir`` and the name of its only file."""
    path = f"{raw_dir}/{table}.parquet"
    return (raw_dir, f"{table}.parquet") if landed_file(spark, path) else (path, None)


def lasting_dir(spark: SparkSession, label: str, landed: list[str]) -> str:
    """The folder that belongs to ``label`` over the landed tables, the same on every run.

    A landed folder is known by its path, as files are added to it. A single
    file never grows: if it is replaced, what was read of it before no longer
    holds, so the new file gets a new folder.
    """
    known = "\n".join(landed_file(spark, path) or path for path in landed)
    return f"{shared_dir(spark)}/reelhouse/{label}-{hashlib.sha256(known.encode()).hexdigest()[:16]}"
