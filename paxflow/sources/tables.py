"""Reading the stored tables of a deployment with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paxflow import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "arrival_log": schemas.ARRIVAL_LOG,
    "departure_log": schemas.DEPARTURE_LOG,
    "capacity_log": schemas.CAPACITY_LOG,
    "capacity_files": schemas.CAPACITY_FILES,
    "airports": schemas.AIRPORTS,
    "board_polls": schemas.BOARD_POLLS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
