"""Session settings the jobs rely on, and where they keep intermediate data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep state write below it, never into a
    machine-local temporary folder, so lost executors cannot take the data with
    them.  Without the setting, a folder below the session's warehouse is used,
    which executors share as well.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object, through the JVM."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty if it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; fails if it already exists."""
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, jpath = hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename on file systems that support it (HDFS, local)."""
    fs, jsrc = hadoop_fs(spark, src)
    _, jdst = hadoop_fs(spark, dst)
    return bool(fs.rename(jsrc, jdst))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = hadoop_fs(spark, path)
    fs.mkdirs(jpath)
