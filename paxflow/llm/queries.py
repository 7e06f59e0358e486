"""Each corpus operator applied to a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm import bpe_tables, lattice_lm, packing, quality_classifier, quality_rules, simhash, source_mix, spelling_variants, suffix_dedup, supervised, token_alignment, token_records, toxicity, vector_search
from paxflow.llm.tables import RunTables, id_bucket, read_documents, read_embeddings, read_labels

RECORD_END_ID = 2
PACKING_END_ID = 0


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cleaned_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    judged = quality_rules.judge(read_documents(spark, folder).select("doc_id", "text"))
    return judged.select(
        "document.doc_id", *quality_rules.COUNTS, "base_failed", "kept", F.round("kept_share", 4).alias("kept_share")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near duplicates."""
    groups = simhash.near_duplicate_groups(read_documents(spark, folder), RunTables(spark, "simhash-groups"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def _classified(spark: SparkSession, folder: str, target: str, method, settings, threshold: float) -> DataFrame:
    """Train on the labelled documents outside fold 0 and score every document."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    in_training = id_bucket(F.col("doc_id"), supervised.FOLDS) != 0
    examples = supervised.training_texts(documents, read_labels(spark, folder), target, in_training, settings.max_examples)
    model = supervised.fit_in_one_task(examples, method.fit)
    scores = documents.select(
        "doc_id", (~in_training).alias("held_out"), supervised.scored(F.col("text"), model, method.score, spark).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text, learned from ``labels.quality``."""
    return _classified(spark, folder, "quality", quality_classifier, quality_classifier.EmbeddingSettings(), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned from ``labels.toxic``."""
    return _classified(spark, folder, "toxic", toxicity, toxicity.FtrlSettings(), 0.5)


def token_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to record files and describe what is read back."""
    run = RunTables(spark, "token-records")
    index = token_records.write_records(
        read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), RECORD_END_ID, run
    )
    records = token_records.read_records(token_records.corpus_starts(index))
    return records.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document's tokens into sequences of 1,024."""
    return packing.pack_documents(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), PACKING_END_ID)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document in token tables; digests of the ids and of the text."""
    converted = bpe_tables.encode_and_decode(
        read_documents(spark, folder), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    )
    return converted.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors of highest inner product for every 50th id, among all others."""
    vectors = read_embeddings(spark, folder).select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("numbers"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, RunTables(spark, "nearest-vectors"))


def lattice_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every document, learned from six of seven folds of ids."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    in_training = id_bucket(F.col("doc_id"), 7) != 2
    scores = lattice_lm.score_documents(
        documents, in_training, tokenizer_file("piece_bpe_32k.model"), RunTables(spark, "lattice-scores")
    )
    return scores.select("doc_id", (~in_training).alias("held_out"), *scores.columns[1:])


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every 200-byte string that occurs twice out of all documents."""
    documents = read_documents(spark, folder).select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    cleaned = suffix_dedup.without_repeats(suffix_dedup.repeated_spans(documents, RunTables(spark, "repeated-text")))
    return cleaned.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed",
        "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus's words with the more frequent word that each is a variant of."""
    words = spelling_variants.corpus_words(read_documents(spark, folder))
    return spelling_variants.variant_groups(words, RunTables(spark, "spelling-forms"))


def weighted_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of sources by weight takes from every document."""
    mixed = source_mix.mix_sources(read_documents(spark, folder), RunTables(spark, "source-mix"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and links between the tokens that two tokenizers make of every document."""
    return token_alignment.align_tokens(
        read_documents(spark, folder),
        tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"),
        RunTables(spark, "tokenizer-alignment"),
    )
