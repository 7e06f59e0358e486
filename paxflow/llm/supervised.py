"""Labelled training texts for the classifiers, and scoring with a trained model."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ids are dealt into this many folds; fold 0 is held out from training.
FOLDS = 5
_GRAIN = 1 << 30


def training_texts(documents: DataFrame, labels: DataFrame, target: str, in_training: Column, max_examples: int) -> DataFrame:
    """(text, label) of at most about ``max_examples`` labelled documents.

    ``in_training`` is a condition on ``doc_id``. Beyond the bound, documents are drawn by
    a hash of their id, so the draw is the same in every run. Several labels of one id
    count as the largest; rows without id or label are left out. The chosen labels are
    few by construction, so they are broadcast to the documents.
    """
    usable = labels.where(in_training & F.col("doc_id").isNotNull() & F.col(target).isNotNull())
    chosen = usable.groupBy("doc_id").agg(F.max(target).cast("double").alias("label"))
    known = chosen.count()
    if known > max_examples:
        chosen = chosen.where(F.pmod(F.xxhash64("doc_id"), F.lit(_GRAIN)) < int(_GRAIN * max_examples / known))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def fit_in_one_task(examples: DataFrame, fit: Callable[[list[bytes], np.ndarray], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Run ``fit`` over the bounded ``examples`` in a single task; return its arrays.

    Examples arrive ordered by id, so a repeated task trains the same model.
    """

    def train(batches):
        texts, labels = [], []
        for batch in batches:
            texts += batch.column("text").cast(pa.binary()).to_pylist()
            labels += batch.column("label").to_pylist()
        for name, array in fit(texts, np.array(labels, np.float64)).items():
            yield pa.RecordBatch.from_pydict({"name": [name], "kind": [array.dtype.str], "data": [array.tobytes()]})

    ordered = examples.repartition(1).sortWithinPartitions("doc_id", F.xxhash64("text"))
    rows = ordered.mapInArrow(train, "name string, kind string, data binary").collect()
    return {row["name"]: np.frombuffer(bytes(row["data"]), row["kind"]) for row in rows}


def scored(text: Column, model: dict[str, np.ndarray], score: Callable[[dict[str, np.ndarray], bytes], float], spark) -> Column:
    """Column of ``score(model, text)``; a null text is scored as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([score(shared.value, t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return compute(text)
