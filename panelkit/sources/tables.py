"""Reading the landed tables.

Every table is one Parquet dataset below a base folder. Readers return lazy
DataFrames; callers select columns by name so Spark prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` below `base_dir`."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one base folder: ``Tables(spark, d).confirmed_cases``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
