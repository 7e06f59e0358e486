"""Removal of repeated strings against a brute-force version; all texts are made up for the tests."""

import cProfile
import pstats
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxflow.llm import suffix_dedup
from paxflow.llm.tables import RunTables


def expected(texts, length):
    """(kept bytes, bytes removed, runs) of each text."""
    texts = [(text or "").encode() for text in texts]
    seen = Counter(text[k : k + length] for text in texts for k in range(len(text) - length + 1))
    results = []
    for text in texts:
        removed = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                removed[k : k + length] = b"\1" * length
        results.append((bytes(b for b, gone in zip(text, removed) if not gone), sum(removed), len(bytes(removed).replace(b"\0", b" ").split())))
    return results


def texts_with_repeats(length):
    rng = random.Random(length)
    noise = lambda n: "".join(rng.choices("abcdefgh ijklmnopé", k=n))
    phrase, passage = noise(40), noise(3 * length)
    texts = [None, "", noise(length - 1), "x" * (3 * length), "ab" * length, passage, passage]
    texts += [noise(rng.randint(0, 200)) + phrase + noise(rng.randint(0, 200)) for _ in range(60)]
    texts += [noise(50) + passage[rng.randrange(length) : rng.randrange(length, 3 * length)] + noise(50) for _ in range(40)]
    # The same passage with one of a few ends, so that strings reach over its edge.
    return texts + [noise(30) + passage + rng.choice(["one end ", "another end ", "third "]) * 3 + noise(30) for _ in range(30)]


@pytest.mark.parametrize("length", [80, 100, 200, 500])
@pytest.mark.parametrize("hot, block_bytes", [(1_000, 2_000_000), (3, 700)])
def test_removes_what_brute_force_removes(spark, tmp_path, monkeypatch, length, hot, block_bytes):
    # This limit is read where the plan is built; the one below is read in tasks, so it is tested without Spark.
    monkeypatch.setattr(suffix_dedup, "HOT_ANCHOR", hot)
    texts = texts_with_repeats(length)
    rows = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "row long, text string, places string")
    rows.write.parquet(str(tmp_path / "t"))
    documents = spark.read.parquet(str(tmp_path / "t")).select("row", "text")
    cleaned = suffix_dedup.without_repeats(suffix_dedup.repeated_spans(documents, RunTables(spark, "repeats"), length), length)
    found = cleaned.select("row", F.col("cut.kept"), "cut.n_removed", "cut.n_spans").orderBy("row").collect()
    assert [(bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in found] == expected(texts, length)

    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block_bytes)
    stretches = [(k, 0, 1 + k % 7 // 6, text.encode()) for k, text in enumerate(texts) if text and len(text) >= length]
    assert sorted(suffix_dedup._dealt_block(stretches, length)) == sorted(suffix_dedup._sorted_block(stretches, length))


def test_too_short_strings_are_refused():
    with pytest.raises(ValueError, match="too short"):
        list(suffix_dedup._sorted_block([(0, 0, 1, b"x" * 90)], 79))


def test_memory_of_many_surroundings_of_one_phrase():
    rng = random.Random(1)
    rows = [(k, 0, 1, rng.randbytes(105) + b"one common phrase of 32 letters." + rng.randbytes(105)) for k in range(120_000)]
    tracemalloc.start()
    assert list(suffix_dedup._dealt_block(rows, 200)) == []
    assert tracemalloc.get_traced_memory()[1] < 400e6
    tracemalloc.stop()


def test_sorting_takes_few_calls_for_each_stretch():
    rng = random.Random(2)
    passages = [rng.randbytes(230) for _ in range(1_000)]
    # Each passage fills one stretch and begins the next, so repeated starts meet at the edge between them.
    rows = [(k, part, 1, passage + end) for k, passage in enumerate(passages) for part, end in enumerate((b"", b"other end"))]
    profile = cProfile.Profile()
    found = profile.runcall(lambda: list(suffix_dedup._sorted_block(rows, 200)))
    assert found == [(key, part, np.array([0, 31], "<i4").tobytes()) for key, part, *_ in rows]
    assert pstats.Stats(profile).total_calls < 15 * len(rows)
