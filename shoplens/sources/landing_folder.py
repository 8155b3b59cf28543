"""Ingesting the order CSV files of a landing folder, each file once.

A ledger lists the files taken in so far.  A run reads the files that it doesn't list, stores
what it found under the run's number, and adds the files to the ledger last.  A run that dies
before that leaves nothing that counts, and the next one does its work again.

Files are split like any text, so a huge one is read by many tasks.  Rows are told apart by where
they stand: in the split that starts at some byte of the file, and in line order within it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.operators.dedup import current_order_records, latest_per_key
from shoplens.schemas import ORDER_COLUMNS, ORDER_RECORD
from shoplens.session import written_table
from shoplens.sources.landing import parse_landed_orders
from shoplens.sources.storage import finished_folders, list_files

LEDGER = "file_path string, data_lines long, valid_lines long, rejected_lines long"
PLACE = "struct<file_path: string, split: long, line: long>"
LANDED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ORDER_RECORD)}, place {PLACE}"
REJECTED = f"file_path string, place {PLACE}, line string, reason string"


def _read_lines(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """``file_path, line_number, line`` of the files, where the number is a line's place in its file."""
    name, path = next(iter(files.items()))
    stored = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    place = F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line"))
    return spark.read.option("lineSep", "\n").text(list(files.values())).select(
        F.substring(stored, F.lit(len(path) - len(name) + 1), F.length(stored)).alias("file_path"),
        place.alias("line_number"), F.regexp_replace("value", "\r$", "").alias("line"),
    )


@dataclass
class LandingFolder:
    """A landing folder and the tables kept about it below ``tables``."""

    spark: SparkSession
    folder: str
    tables: str

    def _stored(self, table: str, schema: str | StructType, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.tables}/{table}/{run}" for run in runs])

    @property
    def _runs(self) -> list[str]:
        runs = finished_folders(self.spark, f"{self.tables}/ledger", "run=*")
        return sorted(runs, key=lambda run: int(run.removeprefix("run=")))

    @property
    def ledger(self) -> DataFrame:
        """``file_path, data_lines, valid_lines, rejected_lines`` of every file taken in."""
        return self._stored("ledger", LEDGER, self._runs)

    @property
    def rejected(self) -> DataFrame:
        """Data lines that aren't valid orders, with their file, place, text and reason."""
        return self._stored("rejected", REJECTED, self._runs)

    @property
    def current_orders(self) -> DataFrame:
        """The current orders after the last complete run."""
        return self._stored("current_orders", ORDER_RECORD, self._runs[-1:])

    def ingest(self, shop_orders: DataFrame) -> DataFrame:
        """Take in the ``.csv`` files that are new in the folder, and return the ledger.

        Landed rows win over the order feed ``shop_orders``; among themselves the one in the greatest file path, and
        there the last one, wins, so that files may arrive in any order.  Without new files
        nothing changes.  A file that changes after it was taken in isn't read again.
        """
        runs = self._runs
        known = {r.file_path for r in self.ledger.select("file_path").collect()}
        files = {name: path for name, path in list_files(self.spark, self.folder, (".csv",)).items() if name not in known}
        if not files and runs:
            return self.ledger
        run = f"run={int(runs[-1].removeprefix('run=')) + 1 if runs else 0}"
        lines = _read_lines(self.spark, files) if files else self.spark.createDataFrame([], "file_path string, line_number struct<split: long, line: long>, line string")
        place = F.struct("file_path", "line_number.split", "line_number.line")
        parsed = written_table(self.spark, parse_landed_orders(lines).withColumn("place", place).drop("line_number"), "landed-lines")

        def store(rows: DataFrame, table: str) -> None:
            rows.write.mode("overwrite").parquet(f"{self.tables}/{table}/{run}")

        valid = F.col("reason").isNull()
        store(parsed.where(~valid).select("file_path", "place", "line", "reason"), "rejected")
        landed = self._stored("landed", LANDED, runs[-1:]).unionByName(parsed.where(valid).select(*ORDER_COLUMNS, "place"))
        store(latest_per_key(landed, "orderNumber", "place"), "landed")
        landed = self._stored("landed", LANDED, [run]).select(*ORDER_COLUMNS)
        store(current_order_records(shop_orders).join(landed.select("orderNumber"), "orderNumber", "left_anti").unionByName(landed), "current_orders")
        counts = parsed.groupBy("file_path").agg(F.count(F.lit(1)).alias("data_lines"), F.count_if(valid).alias("valid_lines"))
        names = self.spark.createDataFrame([(name,) for name in files], "file_path string")
        store(names.join(counts, "file_path", "left").na.fill(0).withColumn("rejected_lines", F.col("data_lines") - F.col("valid_lines")), "ledger")
        return self.ledger
