"""Path checks on the cluster file system (HDFS, object stores or local), through Hadoop."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def any_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether some path matches a pattern such as ``folder/batch_id=*``."""
    fs, hpath = _fs_path(spark, pattern)
    return bool(fs.globStatus(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path``, sorted."""
    fs, hpath = _fs_path(spark, path)
    return sorted(str(found.getPath().toString()) for found in fs.listStatus(hpath) if found.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically enough for a commit marker (fails if it exists)."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_whole(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as the new Parquet folder ``path``, which appears only once it is complete.

    The files are written beside it under a name that Spark's readers skip, then the folder is
    renamed. What an interrupted run leaves under such a name is never read.
    """
    spark = df.sparkSession
    parent, name = path.rstrip("/").rsplit("/", 1)
    unfinished = f"{parent}/_unfinished-{name.replace('=', '-')}-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(unfinished)
    fs, source = _fs_path(spark, unfinished)
    if not fs.rename(source, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)):
        raise FileExistsError(f"could not publish {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
