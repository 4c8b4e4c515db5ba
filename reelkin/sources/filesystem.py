"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths inside the JVM so that a long listing takes one Py4J call instead of several per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return (
        sorted(f",{joined_paths}".split(f",{paths[0].getParent().toString()}/")[1:])
        if joined_paths
        else []
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a Hadoop glob pattern."""
    fs, glob_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(glob_path))
