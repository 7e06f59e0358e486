"""Corpus operators as steps that take documents and return documents.

A step keeps all columns of its input, whatever their names; only ``text`` and, where
there is one, ``n_chars`` follow what a step does to a text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxflow.llm import quality_rules, simhash, suffix_dedup, supervised, toxicity
from paxflow.llm.tables import RunTables, id_bucket


def _with_text(documents: DataFrame, document: Column, text: Column) -> Column:
    changed = document.withField("text", text)
    return changed.withField("n_chars", F.length(text).cast("long")) if "n_chars" in documents.columns else changed


def good_lines(documents: DataFrame) -> DataFrame:
    """Documents that pass the quality rules, with the lines that pass."""
    judged = quality_rules.kept_documents(documents)
    return judged.select(_with_text(documents, F.col("document"), F.col("cleaned_text")).alias("document")).select("document.*")


def civil(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents whose toxicity score is under ``threshold``; the labelled ones train the model."""
    in_training = id_bucket(F.col("doc_id"), supervised.FOLDS) != 0
    settings = toxicity.FtrlSettings()
    examples = supervised.training_texts(documents, labels, "toxic", in_training, settings.max_examples)
    model = supervised.fit_in_one_task(examples, toxicity.fit)
    return documents.where(supervised.scored(F.col("text"), model, toxicity.score, documents.sparkSession) < threshold)


def one_of_each_group(documents: DataFrame, run: RunTables) -> DataFrame:
    """The first document of every group of near duplicates.

    ``documents`` must be a stored table, whose rows keep their order when read again.
    """
    rows = documents.select(F.struct("*").alias("document"), "text", F.monotonically_increasing_id().alias("row"))
    groups = simhash.near_duplicate_groups(rows, run, doc_id="row")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("document.*")


def _whole_characters(data: Column) -> Column:
    """UTF-8 text without the characters that a cut left incomplete."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([value.decode("utf-8", "ignore") for value in column.to_pylist()], pa.string())

    return decode(data)


def without_repeated_text(documents: DataFrame, run: RunTables) -> DataFrame:
    """All documents, without the long strings that occur more than once.

    ``documents`` must be a stored table, whose rows keep their order when read again.
    """
    rows = documents.select(F.struct("*").alias("document"), "text", F.monotonically_increasing_id().alias("row"))
    cleaned = suffix_dedup.without_repeats(suffix_dedup.repeated_spans(rows, run))
    cleaned = cleaned.select("document", _whole_characters(F.col("cut.kept")).alias("left"))
    return cleaned.select(_with_text(documents, F.col("document"), F.col("left")).alias("document")).select("document.*")
