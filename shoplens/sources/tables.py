"""Loading the shop tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Like :func:`read_table`, but ``None`` when the table does not exist.

    An existing but empty table is returned as an empty DataFrame: callers treat
    "absent" and "empty" differently.
    """
    try:
        df = read_table(spark, folder, name)
        df.schema  # resolves the path now, so a missing table surfaces here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or "") or "Path does not exist" in str(exc):
            return None
        raise


@dataclass
class Shop:
    """Lazy handles on the shop tables of one folder."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def landing(self) -> DataFrame:
        return self.table("landing_lines")

    def optional_lines(self) -> DataFrame | None:
        return read_optional_table(self.spark, self.folder, "order_lines")
