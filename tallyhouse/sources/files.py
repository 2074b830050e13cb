"""Path and directory utilities for Hadoop-compatible file systems. File contents are never read."""

import re
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, uri: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``uri``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def join_path(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``."""
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    fs, path = resolve(spark, uri)
    return fs.exists(path)


def is_file(spark: SparkSession, uri: str) -> bool:
    """Return whether ``uri`` exists and is a file."""
    fs, path = resolve(spark, uri)
    return fs.isFile(path)


def make_folder(spark: SparkSession, uri: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = resolve(spark, uri)
    fs.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, creating parent directories. ``target`` must not exist."""
    fs, path = resolve(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(resolve(spark, source)[1], path):
        raise OSError(f"Could not move {source} to {target}.")


def qualify_path(spark: SparkSession, uri: str) -> str:
    """Return ``uri`` as an absolute path with its scheme."""
    fs, path = resolve(spark, uri)
    return fs.makeQualified(path).toString()


def full_uri(spark: SparkSession, uri: str) -> str:
    """Return ``uri`` in the fully qualified, percent-encoded form that scans report."""
    return resolve(spark, qualify_path(spark, uri))[1].toUri().toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat paths as patterns."""
    return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path)


def exact_pattern(scanned_uri: str) -> str:
    """Convert a URI reported by a scan to a glob pattern that matches only that file."""
    return escape_glob(unquote(scanned_uri).replace(":///", ":/", 1))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def walk(spark: SparkSession, directory: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield each file's relative path, size and modification time in milliseconds."""
    fs, path = resolve(spark, directory)
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        status = entries.next()
        name = status.getPath().getName()
        if status.isDirectory():
            nested_files = walk(spark, join_path(directory, name))
            yield from (
                (join_path(name, subpath), *metadata)
                for subpath, *metadata in nested_files
            )
        else:
            yield name, status.getLen(), status.getModificationTime()


def hidden_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield paths at or under ``pattern`` that Spark ignores due to a ``_`` or ``.`` prefix."""
    yield from (
        path
        for path in glob_paths(spark, pattern)
        if path.rpartition("/")[2][0] in "_."
    )
    fs, _ = resolve(spark, pattern)
    while fs.globStatus(resolve(spark, join_path(pattern, "*"))[1]):
        for path in glob_paths(spark, join_path(pattern, "[_.]*")):
            if is_file(spark, path):
                yield path
            else:
                yield from (
                    join_path(path, subpath) for subpath, _, _ in walk(spark, path)
                )
        pattern = join_path(pattern, "*")
