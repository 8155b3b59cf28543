"""CSV and Parquet sinks and their exact read-back.

CSV text round-trips exactly: quotes are doubled (RFC 4180), spaces are never
trimmed, embedded line ends stay inside quoted fields, and an empty string is
written quoted (``""``) while NULL is written as nothing, so the two stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Marker a reader substitutes for a quoted empty field, turned back into "" after
# reading so that it is not confused with NULL (an unquoted empty field).
_EMPTY_MARK = "\u0001"


def write_csv(df: DataFrame, path: str, header: bool = False, single_file: bool = False) -> None:
    """Write ``df`` as CSV into ``path``, replacing what was there.

    ``single_file`` gathers the rows into one task to produce exactly one data
    file; only use it for results of bounded size.  The scan and any filtering
    before it still run in parallel.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("header", str(header).lower()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a declared schema, text unchanged."""
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Write an unpartitioned Parquet folder, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def _norm(path: str) -> str:
    return path.rstrip("/") + "/"


def read_text_lines(spark: SparkSession, folder: str, file_glob: str = "*") -> DataFrame:
    """Every line of the files matching ``file_glob`` anywhere under ``folder``, as ``line``.

    Lines are split on ``\\n`` only, so any other byte (a ``\\r`` included) is kept.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .option("lineSep", "\n")
        .text(folder)
        .select(F.col("value").alias("line"))
    )


def write_text_lines(lines: DataFrame, path: str, files: int) -> None:
    """Write a one-column DataFrame of text lines as exactly ``files`` CSV files, byte for byte.

    The separator and quote are set to control characters that never occur in
    the text, so no field is ever quoted or escaped.
    """
    (
        lines.repartition(files)
        .write.mode("overwrite")
        .options(sep="\u0001", quote="\u0000", escape="\u0000", escapeQuotes="false", comment="\u0002")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def compact_csv_parts(
    spark: SparkSession, source: str, destination: str, files: int = 1, header: str | None = None
) -> DataFrame:
    """Merge the ``part-*.csv`` files under ``source`` into ``files`` CSV files at ``destination``.

    Other files (such as ``summary-*.txt``) are not read.  Empty lines and
    lines equal to ``header`` are dropped; every other line is kept as often as
    it occurs, byte for byte.  The destination may not overlap the source.
    Returns the written lines, read back.
    """
    src, dst = _norm(source), _norm(destination)
    if dst.startswith(src) or src.startswith(dst):
        raise ValueError(f"destination {destination!r} overlaps source {source!r}")
    if files < 1:
        raise ValueError("files must be at least 1")
    lines = read_text_lines(spark, source, "part-*.csv").where(F.col("line") != F.lit(""))
    if header is not None:
        lines = lines.where(F.col("line") != F.lit(header))
    write_text_lines(lines, destination, files)
    return read_text_lines(spark, destination, "*.csv")
