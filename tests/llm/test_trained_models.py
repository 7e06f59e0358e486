"""The trained scorers over whole tables, with labels and texts made up for the test."""

import os
import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxflow.llm import lattice_lm, queries, stages
from paxflow.llm.tables import RunTables

WORDS = "the of and river stone light carries under morning quiet harbour letters".split()
DOCUMENTS = "text string, source string, doc_id long, label string"  # order and names that could clash
LONG = 300_000


def held_out(doc_id, folds, fold):
    return crc32(str(doc_id).encode()) % folds == fold


def text_of(doc_id, marked):
    words = random.Random(doc_id).choices(WORDS, k=60)
    return " ".join(words + ["you", "blockhead", "%%%", "$$$"] * 3 if marked else words)


@pytest.fixture(scope="module")
def texts():
    odd = {900: None, 901: "", 902: " \n\t", 903: "the river " * LONG, 904: "x" * LONG}
    return {k: text_of(k, k % 2 == 0) for k in range(300)} | odd


def stored(spark, folder, texts, labels):
    rows = [(text, None, k, "clash") for k, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "toxic int, quality int, doc_id long").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize("job, target, threshold", [(queries.quality_scores, 1, 0.3), (queries.toxicity_scores, 0, 0.5)])
def test_classifiers_score_every_document_and_never_see_held_out_labels(spark, tmp_path, texts, job, target, threshold):
    labels = [(int(k % 2 == 0), int(k % 2 == 1), k) for k in range(300)] + [(None, None, 900)]
    turned = [(1 - t, 1 - q, k) if t is not None and held_out(k, 5, 0) else (t, q, k) for t, q, k in labels]
    found = job(spark, stored(spark, tmp_path / "true", texts, labels)).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    for row in found:
        assert row["held_out"] == held_out(row["doc_id"], 5, 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= threshold)
        if row["held_out"] and row["doc_id"] < 300:
            assert row["predicted"] == (row["doc_id"] % 2 == target)
    again = job(spark, stored(spark, tmp_path / "turned", texts, turned)).collect()
    assert {r["doc_id"]: r["score"] for r in again} == {r["doc_id"]: r["score"] for r in found}


def test_toxic_documents_leave_and_clean_ones_stay(spark, tmp_path, texts):
    labels = [(int(k % 2 == 0), None, k) for k in range(300)]
    folder = stored(spark, tmp_path / "mixed", texts, labels)
    documents = queries.read_documents(spark, folder)
    kept = stages.civil(documents, queries.read_labels(spark, folder))
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect() if r["doc_id"] < 300} == set(range(1, 300, 2))


def test_scorers_take_empty_tables(spark, tmp_path):
    folder = stored(spark, tmp_path / "empty", {}, [])
    for job in (queries.quality_scores, queries.toxicity_scores, queries.lattice_scores):
        assert job(spark, folder).count() == 0


@pytest.mark.parametrize("frequent_words", [1, 200_000])
def test_text_probabilities_equal_a_count_by_hand(spark, texts, frequent_words):
    texts = {k: text for k, text in texts.items() if k < 40 or k >= 900} | {905: "Ünseen WORDS river", 906: "river river"}
    trained = {k: not held_out(k, 7, 2) for k in texts}
    assert len(set(trained.values())) == 2
    tokens = {k: (text or "").encode().lower().decode().split() + [None] for k, text in texts.items()}  # only A-Z change; None: the end mark
    counts = Counter(token for k in texts if trained[k] for token in tokens[k])
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    in_training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    scores = lattice_lm.score_documents(table, in_training, path, RunTables(spark, "test"), frequent_words).collect()
    assert len(scores) == len(texts)

    # The same model by a plain count of pieces, for the words whose segmentations are summed up.
    vocabulary, pieces = lattice_lm._vocabulary(path), Counter()
    for token, n in counts.items():
        for piece in vocabulary.encode(token) if token else [vocabulary.vocab_size()]:
            pieces[piece] += n
    total = sum(pieces.values()) + lattice_lm.SMOOTHING * (vocabulary.vocab_size() + 1)
    logs = [log10((pieces[k] + lattice_lm.SMOOTHING) / total) for k in range(vocabulary.vocab_size() + 1)]
    lattice = lattice_lm.SegmentationLattice(path, np.array(logs))
    by_word = {token: lattice.word(token.encode()) if token else logs[-1] for k in texts for token in tokens[k]}
    for row in scores:
        mine = tokens[row["doc_id"]]
        assert (row["n_tokens"], row["train_tokens"]) == (len(mine), counts.total())
        assert row["n_known"] == sum(counts[token] > 0 for token in mine)
        plain = sum(log10((counts[token] + 1) / (counts.total() + len(counts) + 1)) for token in mine)
        assert row["base_score"] == pytest.approx(plain, rel=1e-9)
        assert row["score"] == pytest.approx(sum(by_word[token] for token in mine), rel=1e-9)
