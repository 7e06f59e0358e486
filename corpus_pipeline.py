"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, documents, folder of tables). Its result is written as
a table, which the next stage reads: a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxflow.llm import packing, stages
from paxflow.llm.queries import PACKING_END_ID, tokenizer_file
from paxflow.llm.tables import RunTables, read_documents, read_labels


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and the documents that lose too much by it."""
    return stages.good_lines(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds toxic."""
    return stages.civil(docs, read_labels(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return stages.one_of_each_group(docs, RunTables(spark, "pipeline-near-duplicates"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that documents share."""
    return stages.without_repeated_text(docs, RunTables(spark, "pipeline-repeated-text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), PACKING_END_ID)


STAGES = [
    ("quality_rules", keep_good_text),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; return the packed sequences."""
    tables = RunTables(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.save(name, stage(spark, docs, sf_dir))
    return docs
