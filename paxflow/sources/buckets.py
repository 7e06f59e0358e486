"""Tables stored in buckets by a key, addressed by folder.

Spark reads and writes buckets only through its catalog. A table is therefore entered there
under a name of its own while it is written or looked up, and the entry is dropped again; the
files are outside the catalog's care and stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write(rows: DataFrame, folder: str, file_format: str, key: str, count: int) -> None:
    """Store ``rows`` in ``count`` buckets by ``key`` in a new folder.

    Rows that are already dealt by ``repartition(count, key)`` give one file a bucket.
    """
    name = f"paxflow_{uuid.uuid4().hex}"
    rows.write.format(file_format).bucketBy(count, key).option("path", folder).saveAsTable(name)
    rows.sparkSession.sql(f"DROP TABLE {name}")


def read(spark: SparkSession, folder: str, schema: T.StructType, file_format: str, key: str, count: int) -> DataFrame:
    """The table in ``folder``, which Spark then knows to be dealt into ``count`` buckets by ``key``."""
    name = f"paxflow_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING {file_format} CLUSTERED BY (`{key}`) INTO {count} BUCKETS LOCATION '{folder}'"
    )
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows
