"""File system utilities that work on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, SparkSession

# Spark writes this marker last, after every task's output has been committed.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a path or a URL."""
    return posixpath.join(folder, *names)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or ``[]`` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def group_files_by_layout(
    spark: SparkSession,
    path: str,
    is_partial_record: Column,
    multiline_safe: bool = False,
) -> dict[bool, list[str]]:
    """Group the text files at ``path`` into multiline (True) and line-delimited (False).

    A file is multiline, and must be read whole, if any of its lines (the ``value`` column) matches
    ``is_partial_record``. Each file is classified independently, using its full contents. The
    result always has at least one group, and no group is empty.

    Set ``multiline_safe`` if the files have no blank lines and consistent line endings, so reading
    them whole is always correct. The check is then skipped if they are all gzipped, since gzip is
    not splittable anyway.
    """
    lines = spark.read.text(path)
    if multiline_safe and all(url.endswith(".gz") for url in lines.inputFiles()):
        return {True: [path]}
    matches = (
        lines.filter(is_partial_record)
        .select("_metadata.file_path")
        .distinct()
        .collect()
    )
    multiline_paths = {urlsplit(url).path for (url,) in matches}
    layouts = {}
    for url in lines.inputFiles() if multiline_paths else ():
        layouts.setdefault(urlsplit(url).path in multiline_paths, []).append(
            _escape_glob(unquote(url))
        )
    return layouts if len(layouts) > 1 else {bool(multiline_paths): [path]}


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if overwriting ``folder`` would delete anything but job output."""
    unexpected = [
        name
        for name in list_folder(spark, folder)
        if not re.match(r"part-|[_.]|\w+=", name)
    ]
    if unexpected:
        raise FileExistsError(f"{folder} holds {unexpected[0]}, which no job wrote")


def to_glob_pattern(path: str) -> str:
    """Return a glob pattern that matches exactly ``path``."""
    folder, name = posixpath.split(_escape_glob(path))
    return join(folder, "{" + name.replace(",", r"\,") + "}")


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. It must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
