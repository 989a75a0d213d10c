"""Path and directory utilities for any Hadoop-compatible file system."""

import re
import threading

from pyspark.sql import SparkSession

_CLAIM_LOCK = threading.Lock()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path`` so non-Spark readers resolve it the same way."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``folder``."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/*")
    entries = fs.globStatus(glob_path) or []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``folder`` with a ``_SUCCESS`` marker."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/*/_SUCCESS")
    markers = fs.globStatus(glob_path) or []
    return sorted(str(marker.getPath()).split("/")[-2] for marker in markers)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{escape_glob(folder)}/_SUCCESS")


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker in ``folder`` unless the write job already created one."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/_SUCCESS")
    fs.createNewFile(marker_path)


def claim_sequence_number(spark: SparkSession, folder: str) -> int:
    """Reserve the next zero-based sequence number in ``folder`` by creating a marker file."""
    fs, _ = _get_fs_and_path(spark, folder)
    with _CLAIM_LOCK:
        number = len(
            fs.globStatus(_get_fs_and_path(spark, f"{escape_glob(folder)}/[0-9]*")[1])
            or []
        )
        while not fs.createNewFile(_get_fs_and_path(spark, f"{folder}/{number}")[1]):
            number += 1
    return number


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named directory that the caller created during this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
