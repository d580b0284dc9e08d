"""File system helpers for any storage that Spark can access: local, HDFS or an object store."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillsift.errors import InputError, SetupError
from tillsift.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Matches the string representation of a Hadoop FileStatus.
_ENTRY = re.compile(
    r"[^{]*\{path=(.*); isDirectory=(\w+)(?:; length=(\d+))?.*?; modification_time=(\d+)",
    re.DOTALL,
)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise `InputError` if the path doesn't exist."""
    if not exists(spark, path):
        raise InputError("absent", f"there is nothing at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder, or 0 if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it's missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Join the paths in the JVM to avoid several Py4J round trips per path.
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def list_files(spark: SparkSession, path: str) -> list[tuple[str, str, int, int]]:
    """List files recursively as (full path, relative path, size, modification time in ms)."""
    files, pending = [], [(path, "")]
    while pending:
        folder, prefix = pending.pop()
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        entries = spark._jvm.scala.Predef.genericWrapArray(fs.listStatus(hadoop_path))
        for entry in filter(None, entries.mkString("\0").split("\0")):
            full_path, is_dir, size, modified_ms = _ENTRY.match(entry).groups()
            relative_path = prefix + full_path.rpartition("/")[2]
            if is_dir == "true":
                pending.append((full_path, f"{relative_path}/"))
            else:
                files.append((full_path, relative_path, int(size), int(modified_ms)))
    return files


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent folders as needed. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    write_bytes(spark, path, text.encode("utf-8"))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raises `OSError` if the destination exists or the rename fails."""
    fs, source = _get_filesystem_and_path(spark, path)
    _, destination = _get_filesystem_and_path(spark, new_path)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"{path} can't be renamed to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, configuring it for `DataFrame.checkpoint` if needed.

    It is read from `spark.checkpoint.dir` and must be accessible to all executors. Only local
    sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise SetupError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_work_dir_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/tillsift/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the checkpoint directory and delete it on exit."""
    scratch_dir = make_work_dir_path(spark, "scratch")
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)
