"""Where jobs keep their work, and how outputs appear all at once.

Jobs write on the shared folder the cluster names in ``spark.checkpoint.dir``, never on a
machine-local folder, so any executor can read what another wrote and a lost executor costs
only a recomputation. Outputs are written to a hidden staging folder first and then renamed into
place, so a reader (or a rerun after a stop) never sees a partial report: the final folder either
holds a complete output or does not exist.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir``. A local session with no such setting gets a fresh private
    folder; a cluster session without it is an error, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="coursegrid-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint()`` usable by pointing it at the shared folder if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark))


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_folder(spark)}/coursegrid-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether some file or folder matches a path with wildcards."""
    fs, jpath = _fs_and_path(spark, pattern)
    return bool(fs.globStatus(jpath))


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raises before any work when an output folder is already there; outputs are never replaced."""
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"output folder already exists: {', '.join(taken)}")


def staging_path(final_path: str) -> str:
    """A hidden sibling of ``final_path`` that readers of the parent folder skip."""
    parent, slash, name = final_path.rstrip("/").rpartition("/")
    return f"{parent}{slash}_staging-{name}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, staged: str, final_path: str) -> None:
    """Moves a completely written staging folder to its final name in one rename."""
    fs, src = _fs_and_path(spark, staged)
    _, dst = _fs_and_path(spark, final_path)
    if fs.exists(dst):
        raise FileExistsError(f"output folder already exists: {final_path}")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staged} to {final_path}")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]
