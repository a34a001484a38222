"""Reading the project's tables from a folder of Parquet files.

A table folder holds one ``<name>.parquet`` per table.  Only the columns a job
selects are read, and its filters reach the scan, because the plan is declared
and Catalyst prunes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
