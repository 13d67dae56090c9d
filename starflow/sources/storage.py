"""File system helpers over the Hadoop FileSystem API, so every path works the
same on a local disk, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from starflow.session import shared_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not rename {src} to {dst}")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the cluster's shared folder, unique per call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling step created itself and whose write
    failed. Never called on a path that came from an argument or the data."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file; False, and nothing changed, when it exists already.
    Only one of several writers succeeds, so the file can reserve a name."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return False
    try:
        out = fs.create(hpath, False)
    except Exception:
        if fs.exists(hpath):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file, or '' when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return ""
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
