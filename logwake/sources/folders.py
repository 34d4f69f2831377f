"""Utilities for Hadoop-compatible file systems and scratch space on shared storage."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from logwake.options import OptionError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# File stream source options. By default Spark skips files over a week older than the newest one, but copied files
# often keep their original modification times.
READ_ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Spark's readers ignore names with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the non-hidden names directly inside a folder. Return an empty list if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and folders that match a glob, including hidden ones."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [entry.getPath().getName() for entry in fs.globStatus(hadoop_path) or []]


def has_data_files(spark: SparkSession, pattern: str) -> bool:
    """Recursively check a path or glob for any file that Spark would read, including empty files."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)

    def has_visible_file(entries) -> bool:
        visible = (
            entry
            for entry in entries
            if not entry.getPath().getName().startswith(_HIDDEN_PREFIXES)
        )
        return any(
            entry.isFile() or has_visible_file(fs.listStatus(entry.getPath()))
            for entry in visible
        )

    return has_visible_file(fs.globStatus(hadoop_path) or [])


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of a folder's ``column=value`` partitions. Raise ``OptionError`` if it holds anything else."""
    names = list_folder(spark, folder)
    if not all(name.startswith(f"{column}=") for name in names):
        raise OptionError(f"{folder} is not kept in folders by {column}")
    return [name.removeprefix(f"{column}=") for name in names]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and its parents, and return its path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Create a small file and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def set_file_time(spark: SparkSession, path: str, epoch_seconds: int) -> None:
    """Set a file's modification time. Object stores ignore this and set the time when the file is moved."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, 1000 * epoch_seconds, -1)


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder, which goes when Python exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise OptionError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="logwake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_unique_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique folder on shared storage. It is not deleted, so results can be read from it later."""
    return make_folder(
        spark, f"{shared_root(spark)}/logwake-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it when the block exits."""
    folder = create_unique_folder(spark, "scratch")
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialised(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Write the rows to shared storage and read them back, so that they survive executor loss.

    Unlike ``DataFrame.checkpoint``, a Parquet table gives the optimiser accurate size statistics and supports
    column pruning. It is written under ``scratch`` if given, otherwise to a new folder that is not deleted.
    """
    spark = rows.sparkSession
    table_path = f"{scratch or shared_root(spark)}/logwake-rows-{uuid.uuid4().hex}"
    rows.write.parquet(table_path)
    return spark.read.schema(rows.schema).parquet(table_path)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path. PySpark has no public API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
