"""Listing and opening files on whatever storage Spark reads, by Hadoop's file system API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    where, system = _system(spark, path)
    return system.exists(where)


def list_files(spark: SparkSession, folder: str, endings: tuple[str, ...]) -> dict[str, str]:
    """Files anywhere below ``folder`` with one of ``endings``: path relative to it, and full path.

    As in Spark's own readers, names that start with ``_`` or ``.`` are skipped, folders included.
    A folder that doesn't exist holds no files.
    """
    where, system = _system(spark, folder)
    found: dict[str, str] = {}
    if not system.exists(where):
        return found
    base = system.getFileStatus(where).getPath().toUri().getPath().rstrip("/") + "/"
    entries = system.listFiles(where, True)
    while entries.hasNext():
        path = entries.next().getPath()
        name = path.toUri().getPath().removeprefix(base)
        if name.endswith(endings) and not any(part.startswith(("_", ".")) for part in name.split("/")):
            found[name] = path.toString()
    return dict(sorted(found.items()))


def finished_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Folders below ``folder`` that match ``pattern`` and that Spark has marked complete, relative to it, in order."""
    where, system = _system(spark, folder)
    if not system.exists(where):
        return []
    base = system.getFileStatus(where).getPath().toUri().getPath().rstrip("/") + "/"
    marks = system.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(where, f"{pattern}/_SUCCESS"))
    return sorted(m.getPath().getParent().toUri().getPath().removeprefix(base) for m in marks)


def first_line(spark: SparkSession, path: str) -> str | None:
    """The text up to the first ``\\n`` of a file, unpacked if its name says that it is packed; None if it is empty."""
    jvm = spark.sparkContext._jvm
    where, system = _system(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(where)
    stream = system.open(where)
    try:
        line = jvm.org.apache.hadoop.io.Text()
        reader = jvm.org.apache.hadoop.util.LineReader(codec.createInputStream(stream) if codec else stream, bytearray(b"\n"))
        return line.toString() if reader.readLine(line) else None
    finally:
        stream.close()
