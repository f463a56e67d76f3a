"""Reading the input tables and locating shared storage for a run."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def watched(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file name pattern by which a stream finds a table's files: the table's own
    folder, or the folder that holds it if it is a single file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return path.toString(), "*.parquet"
    return tables_dir, f"{name}.parquet"


def has_shared_dir(spark: SparkSession) -> bool:
    """Whether the session names a shared checkpoint folder."""
    return bool(spark.conf.get("spark.checkpoint.dir", None)
                or spark.sparkContext.getCheckpointDir())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Durable intermediate tables and streaming progress live under it, never in a
    machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return configured.rstrip("/")


# Version of the stored-state layouts; part of every state folder's name, so state written
# by an older layout is never resumed.
STATE_FORMAT = 6


def state_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder of a job's lasting state for one source folder, whatever its tables hold by now.

    A rerun continues from it. To build the state anew, set ``vigilframe.state.name`` to a name
    that was not used before.
    """
    name = spark.conf.get("vigilframe.state.name", "")
    return run_folder(spark, job, source=f"{tables_dir.rstrip('/')}|{STATE_FORMAT}|{name}")


def run_folder(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A folder for one job's stored tables under the shared folder.

    With ``source`` the folder is the same for equal sources; without it each call gets a
    fresh folder.
    """
    tag = (hashlib.sha256(source.encode("utf-8")).hexdigest()[:16] if source is not None
           else uuid.uuid4().hex)
    return f"{shared_dir(spark)}/vigilframe/{job}/{tag}"
