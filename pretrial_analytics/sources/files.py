"""Small file-system helpers over Hadoop's FileSystem, so that they work on
any storage Spark can read (local disk, HDFS, object stores)."""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def _fs_uri(spark: SparkSession, uri: str):
    """File system and Hadoop path of a URI-encoded path, as Spark's
    ``inputFiles`` gives them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Size and modification time of one file given as ``inputFiles`` does."""
    fs, p = _fs_uri(spark, path)
    status = fs.getFileStatus(p)
    return int(status.getLen()), int(status.getModificationTime())


def sizes_and_mtimes(spark: SparkSession, paths: list[str]) -> dict[str, tuple[int, int]]:
    """Size and modification time of each file in ``paths`` (as Spark's
    ``inputFiles`` gives them). A folder holding several of the files is
    listed once instead of asking for every file: on an object store one
    listing returns about a thousand files per request. A lone file is
    asked for directly."""
    by_parent: dict[str, dict[str, str]] = defaultdict(dict)
    for path in paths:
        parent, _, name = path.rpartition("/")
        by_parent[parent][unquote(name)] = path
    out: dict[str, tuple[int, int]] = {}
    for parent, names in by_parent.items():
        if len(names) == 1:
            continue
        fs, folder = _fs_uri(spark, parent)
        for status in fs.listStatus(folder):
            path = names.get(status.getPath().getName())
            if path is not None:
                out[path] = (int(status.getLen()), int(status.getModificationTime()))
    for path in paths:
        if path not in out:
            out[path] = size_and_mtime(spark, path)
    return out


def read_text(spark: SparkSession, path: str) -> str | None:
    """The whole content of a small text file, or None when it is missing."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file with ``text``."""
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
