"""Filesystem calls through Hadoop's FileSystem API, so they work on any URI Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def qualified(spark: SparkSession, uri: str) -> str:
    """The fully qualified form of a location (scheme, authority, absolute path)."""
    fs, path = _fs_and_path(spark, uri)
    return fs.makeQualified(path).toString().rstrip("/")


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs_and_path(spark, uri)
    return bool(fs.exists(path))


def has_data(spark: SparkSession, uri: str) -> bool:
    """True when the location holds any file or folder that is not hidden."""
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return False
    if not fs.getFileStatus(path).isDirectory():
        return True
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(path))


def list_dirs(spark: SparkSession, uri: str) -> list[str]:
    """Names of the sub-folders of a location."""
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]


def make_dir(spark: SparkSession, uri: str) -> None:
    fs, path = _fs_and_path(spark, uri)
    if not fs.mkdirs(path):
        raise OSError(f"could not make {uri}")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move src to dst, creating dst's parent; fails when the move does not happen."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def nested(spark: SparkSession, a: str, b: str) -> bool:
    """True when a and b are the same location or one lies inside the other."""
    qa, qb = qualified(spark, a) + "/", qualified(spark, b) + "/"
    return qa.startswith(qb) or qb.startswith(qa)
