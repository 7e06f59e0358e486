"""Input tables of the corpus jobs and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.session import new_run_dir


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")


class RunTables:
    """Intermediate tables of one run, written below ``spark.checkpoint.dir``.

    Writing a table cuts its lineage: later stages read files that every executor sees,
    so a lost executor never costs the work that came before.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self.folder = new_run_dir(spark, job)

    def save(self, name: str, table: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        table.write.parquet(path)
        return self._spark.read.schema(table.schema).parquet(path)


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``buckets``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % buckets
