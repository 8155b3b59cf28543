"""Loading the shop's tables from headered CSV files into typed Parquet tables.

Files of a table may list its columns in any order: each is read by its own header.  Spark
reads CSV columns by position, so files are grouped by header and every group is read with
its own schema; only the first line of a file is looked at beforehand.

Text comes through exactly.  Line ends may stand inside quotes, so that a file can't be
split: it is read by one task, and a large export should consist of many files.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from shoplens.session import written_table
from shoplens.sources.files import CSV_OPTIONS
from shoplens.sources.storage import first_line, list_files, path_exists

CSV_ENDINGS = (".csv", ".csv.gz", ".csv.bz2")
IMPORTED = {"customers": CUSTOMERS, "products": PRODUCTS, "shop_orders": ORDERS, "order_lines": ORDER_LINES}
_REJECTED = "_rejected"


def read_headered_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of all CSV files below ``folder`` with the columns of ``schema``, plus ``_rejected``.

    Columns are matched by name; a file that lacks one gives NULL for it, and columns that the
    schema lacks are left out.  An empty field is NULL, a quoted empty one is empty text.
    ``_rejected`` holds the text of a row that doesn't fit its file's columns or their types, else NULL.
    """
    files = list(list_files(spark, folder, CSV_ENDINGS).values())
    with ThreadPoolExecutor(max_workers=16) as pool:
        headers = list(pool.map(lambda path: first_line(spark, path), files))
    layouts = defaultdict(list)
    for path, header in zip(files, headers):
        if header is not None:
            layouts[header.removeprefix("﻿")].append(path)
    kinds = {f.name: f.dataType for f in schema}
    parts = [spark.createDataFrame([], T.StructType([*schema, T.StructField(_REJECTED, T.StringType())]))]
    for header, paths in layouts.items():
        line_end = "\r\n" if header.endswith("\r") else "\n"
        names = [name.strip() for name in next(csv.reader([header.rstrip("\r")]))]
        if not kinds.keys() & set(names):
            raise ValueError(f"no known column in the header of {paths[0]}: {header!r}")
        own = T.StructType([T.StructField(n if n in kinds else f"_other{i}", kinds.get(n, T.StringType())) for i, n in enumerate(names)])
        reader = spark.read.schema(own.add(_REJECTED, T.StringType())).options(**CSV_OPTIONS).option("columnNameOfCorruptRecord", _REJECTED)
        # With a text that nobody writes standing for NULL, a quoted empty field stays apart from it.
        rows = reader.options(header=True, multiLine=True, lineSep=line_end, nullValue=f"null-{uuid4().hex}").csv(paths)
        parts.append(rows.select(*[F.col(c) if c in names else F.lit(None).cast(t).alias(c) for c, t in kinds.items()], _REJECTED))
    return reduce(DataFrame.unionByName, parts)


def import_csv_tables(spark: SparkSession, source: str, target: str) -> dict[str, DataFrame]:
    """Load ``<source>/<table>/`` into ``<target>/<table>.parquet`` for every shop table that has a folder.

    All jobs can then read the folder ``target``.  Rows that don't fit go to ``<target>/rejected/<table>``,
    if there are any, with their text in ``line`` beside the fields that could be read.  Returns the loaded tables by name.
    """
    loaded = {}
    for name, schema in IMPORTED.items():
        if not path_exists(spark, f"{source}/{name}"):
            continue
        rows = written_table(spark, read_headered_csv(spark, f"{source}/{name}", schema), f"csv-{name}")
        rows.where(F.col(_REJECTED).isNull()).drop(_REJECTED).write.mode("overwrite").parquet(f"{target}/{name}.parquet")
        rejected = rows.where(F.col(_REJECTED).isNotNull())
        if not rejected.isEmpty():
            rejected.withColumnRenamed(_REJECTED, "line").write.mode("overwrite").parquet(f"{target}/rejected/{name}")
        loaded[name] = spark.read.schema(schema).parquet(f"{target}/{name}.parquet")
    return loaded
