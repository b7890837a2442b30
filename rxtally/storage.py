"""Shared storage utilities for job outputs and intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder, which
    is removed when the program ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="rxtally-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return `out_dir` if provided, otherwise a unique path under the shared root."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{get_shared_root(spark)}/rxtally/{job_name}-{uuid.uuid4().hex}"


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique temporary directory on shared storage and delete it when the block exits."""
    folder = resolve_output_folder(spark, None, "scratch")
    filesystem, path = _get_fs_and_path(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


@contextmanager
def removed_on_failure(spark: SparkSession, folder: str) -> Iterator[None]:
    """Delete `folder` if the block that creates it fails. The directory must not already exist."""
    filesystem, path = _get_fs_and_path(spark, folder)
    if filesystem.exists(path):
        raise FileExistsError(folder)
    try:
        yield
    except BaseException:
        filesystem.delete(path, True)
        raise


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.exists(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    filesystem, path = _get_fs_and_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as Spark resolves it, with a scheme and an absolute path."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` if it does not exist and return its fully qualified path."""
    filesystem, path = _get_fs_and_path(spark, folder)
    filesystem.mkdirs(path)
    return qualify_path(spark, folder)


def write_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. It cannot be partially written, so it can record a completed step."""
    filesystem, path = _get_fs_and_path(spark, location)
    filesystem.createNewFile(path)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
