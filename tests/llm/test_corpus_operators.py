"""Corpus operators against brute-force versions, on small texts made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
import xxhash
from pyspark.sql import functions as F

from paxflow.llm import (
    bpe_tables, lattice_lm, packing, quality_classifier, quality_rules, simhash, stages,
    suffix_dedup, token_records, toxicity, vector_search,
)
from paxflow.llm.encoding import PieceEncoder
from paxflow.llm.tables import RunTables

SCHEMA = "doc_id long, text string, row string, kept string"
WORDS = "the of and river stone light carries under morning quiet harbour letters".split()


def made_up(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    passage = made_up(99, 60)
    texts = [
        None, "", " \n\t ", "one", "a b", made_up(1, 80) + ".", made_up(1, 80) + ".", made_up(2, 900) + ".",
        f"{made_up(3, 70)}. {passage} {made_up(4, 5)}.", f"Ü {passage}\n{made_up(5, 60)}!", "ab" * 400, "x y z " * 90,
        "menu | home | about | news | contact | login | " * 5, "日本語 é🙂 <|endoftext|> " + made_up(6, 30),
    ]
    return [(k, text, "clash", "clash") for k, text in enumerate(texts)] + [(5, made_up(1, 80) + ".", "clash", None), (None, "loose", "", "")]


@pytest.fixture(scope="module")
def documents(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents") / "t")
    spark.createDataFrame(rows, SCHEMA).write.parquet(folder)
    return spark.read.parquet(folder)


def test_quality_counts(documents):
    for row in quality_rules.judge(documents).collect():
        text = row["document"]["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + d for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert [row[c] for c in quality_rules.COUNTS] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        ]
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_lines_of_dialogue_and_of_any_script_survive(spark):
    # Made-up lines.
    lines = {
        "Come here!": True, "“Oh, look at that!” said Ann.": True, "Buy now!!! Cheap!!!": False, "Win $!$ today.": False,
        "यह एक वाक्य है।": True, "这是一句话。": True, "یہ ایک جملہ ہے۔": True, "ይህ ዓረፍተ ነገር ነው።": True, "no end of a sentence": False,
    }
    lines |= {f"word{chr(c)}": True for c in range(128, 0x20000) if regex.match(r"\p{Sentence_Terminal}", chr(c))}
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    survives = quality_rules.line_survives(F.col("line"), quality_rules.QualityRules())
    assert {row["line"]: row["survives"] for row in table.select("line", survives.alias("survives")).collect()} == lines


def test_repeated_strings_are_cut(spark, documents, rows):
    length = 200
    texts = [(row[1] or "").encode() for row in rows]
    seen = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    expected = Counter()
    for text in texts:
        covered = {i + d for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for d in range(length)}
        expected[bytes(b for i, b in enumerate(text) if i not in covered)] += 1
    numbered = documents.select("text", F.monotonically_increasing_id().alias("row"))
    cleaned = suffix_dedup.without_repeats(suffix_dedup.repeated_spans(numbered, RunTables(spark, "test")))
    assert Counter(bytes(r["kept"]) for r in cleaned.select("cut.kept").collect()) == expected


def test_suffix_ties_of_all_residues():
    rng = np.random.default_rng(3)
    core = rng.integers(0, 3, 300).astype(np.uint8)
    parts = [np.concatenate((rng.integers(0, 3, k).astype(np.uint8), core)) for k in range(45)]
    text = np.concatenate(parts)
    stops = np.repeat(np.cumsum([len(p) for p in parts]), [len(p) for p in parts])
    starts = np.flatnonzero(stops - np.arange(len(text)) >= 200)
    seen = Counter(text[i : i + 200].tobytes() for i in starts)
    found = suffix_dedup.SuffixBlock(text, stops, 200).repeated(starts, np.ones(len(starts), int))
    assert found.tolist() == [seen[text[i : i + 200].tobytes()] > 1 for i in starts]


def test_fingerprint_and_groups(spark, documents, rows):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    groups = {r["doc_id"]: r for r in simhash.near_duplicate_groups(documents, RunTables(spark, "test")).collect()}
    for doc_id, text, *_ in rows:
        assert groups[doc_id]["value"] % 2**64 == plain(text)
    assert groups[6]["component_id"] == groups[5]["component_id"] == 5
    assert groups[1]["component_id"] == groups[2]["component_id"] == 0


def test_chained_links_are_one_group(spark):
    nodes = spark.createDataFrame([(k, (1 << k) - 1) for k in range(40)] + [(100, -1)], "id long, value long")
    roots = stages.simhash.connected_components(simhash.similar_fingerprints(nodes, 2), RunTables(spark, "test"))
    assert {tuple(r) for r in roots.select("node", "root").collect()} == {(k, 0) for k in range(1, 40)}


def test_classifiers_learn():
    good = [made_up(k, 60).encode() for k in range(120)]
    bad = [text.replace(b" ", b"%%% ") for text in good]
    labels = np.array([1.0] * 100 + [0.0] * 100)
    model = quality_classifier.fit(good[:100] + bad[:100], labels)
    assert min(quality_classifier.score(model, t) for t in good[100:]) > 0.5 > max(quality_classifier.score(model, t) for t in bad[100:])
    rude = [text + b" you blockhead" for text in good]
    model = toxicity.fit(rude[:100] + good[:100], labels)
    assert min(toxicity.score(model, t) for t in rude[100:]) > 0.5 > max(toxicity.score(model, t) for t in good[100:])
    assert 0 <= toxicity.score(model, b"") <= 1 and 0 <= quality_classifier.score(model := quality_classifier.fit([], np.array([])), b"") <= 1


def test_top_k(spark):
    rng = np.random.default_rng(1)
    data = [(k, rng.normal(size=7).tolist()) for k in range(60)] + [(60, None), (61, [float("nan")] * 7), (62, []), (63, [1.0, 2.0])]
    data[31] = (31, data[30][1])
    table = spark.createDataFrame(data, "vec_id long, v array<double>").select("vec_id", vector_search.whole_numbers(F.col("v")).alias("numbers"))
    found = vector_search.top_k(table, F.col("vec_id") % 10 == 0, RunTables(spark, "test")).collect()
    whole = {k: np.floor(np.array(v) * 256).astype(int) for k, v in data[:60]}
    for query in range(0, 60, 10):
        scores = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:5]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query) == [
            (n + 1, k, -s) for n, (s, k) in enumerate(scores)
        ]


def test_top_k_costs_little_more_than_one_pass(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-256, 256, size=(3000, 64))
    queries, products = vectors[:600], []
    whole = vector_search._scores

    def counted(some_queries, some_vectors):
        products.append(some_queries.size * len(some_vectors))
        return whole(some_queries, some_vectors)

    monkeypatch.setattr(vector_search, "_scores", counted)
    pair = {
        "size": 64, "numbers": vectors.tobytes(), "vec_id": np.arange(3000).tobytes(),
        "query_numbers": queries.tobytes(), "query_id": np.arange(600).tobytes(),
    }
    first = list(vector_search._search_pair(pair, 5, 4))
    cutoffs = np.array([scores.min() for _, _, scores in first])
    second = list(vector_search._search_pair(pair | {"cutoff": cutoffs.tobytes()}, 5, 4))
    assert sum(products) == 1.25 * queries.size * len(vectors)
    totals = queries @ vectors.T
    np.fill_diagonal(totals, -(1 << 40))
    for row, (_, ids, scores) in enumerate(second):
        assert ids.tolist() == np.lexsort((np.arange(3000), -totals[row]))[:5].tolist()
        assert scores.tolist() == totals[row, ids].tolist()


def test_token_records_and_packing(spark, documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = PieceEncoder(path)
    whole = encoder._known._tokenizer
    expected = {row[0]: whole.encode(row[1] or "", add_special_tokens=False).ids for row in rows}
    index = token_records.corpus_starts(token_records.write_records(documents, path, 2, RunTables(spark, "test")))
    records = token_records.read_records(index.orderBy(F.rand(1))).collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in records} == {k: ids + [2] for k, ids in expected.items()}
    start = 0
    for record in sorted(records, key=lambda r: r["start"]):
        assert record["start"] == start
        start += len(record["ids"]) // 4
    damaged = bytearray(token_records.frame(b"abcd"))
    damaged[13] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_records.unframe(bytes(damaged))

    limits = packing.PackingLimits(max_tokens=64, max_segments=3, max_loss_tokens=50, pool=8)
    pieces = packing.pack_documents(documents.where("doc_id <> 5"), path, 0, limits).toPandas()
    for doc_id, parts in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array(expected[doc_id] + [0], "<u4")
        assert parts.length.sum() == len(ids) and (parts.start == parts.length.cumsum() - parts.length).all()
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in parts.itertuples())
    sequences = pieces.groupby("sequence_id").agg(tokens=("length", "sum"), segments=("length", "size"))
    assert sequences.segments.max() <= 3 and sequences.tokens.max() <= 50
    assert (np.log2(sequences.tokens) % 1 == 0).all()


def test_packing_prompts_with_answers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up examples: a prompt of many words, and an answer of the last few tokens.
    examples = [(k, made_up(k, 20 + k % 30), None if k % 10 == 0 else k % 7) for k in range(200)]
    table = spark.createDataFrame(examples, "doc_id long, text string, answer int").coalesce(1)
    limits = packing.PackingLimits(max_tokens=128, max_segments=16, max_loss_tokens=40, pool=32)
    pieces = packing.pack_documents(table, path, 0, limits, loss_tokens="answer").toPandas()
    answers = {k: answer for k, _, answer in examples}
    bearing = [p.doc_tokens if answers[p.doc_id] is None else answers[p.doc_id] for p in pieces.itertuples()]
    first = np.maximum(pieces.start, pieces.doc_tokens - bearing)
    pieces["loss"] = np.maximum(0, pieces.start + pieces.length - first)
    sequences = pieces.groupby("sequence_id").agg(tokens=("length", "sum"), loss=("loss", "sum"))
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
    assert sequences.loss.max() <= 40 < sequences.tokens.max() == 128


def test_packing_chooses_from_a_large_pool():
    packer = packing.Packer(packing.PackingLimits())
    lengths = [600] * 500 + [424] * 500  # pairs that fill a sequence, far apart in the input
    sequences = [s for k, n in enumerate(lengths) for s in packer.add(packing.Piece(k, b"", 0, n, n, n))]
    sequences += packer.finish()
    assert [sum(p.stop - p.start for p in s) for s in sequences] == [1024] * 500
    assert all(p.stop - p.start == p.total for s in sequences for p in s)


def test_packing_keeps_only_the_ids_that_wait():
    packer = packing.Packer(packing.PackingLimits())
    ids = np.arange(5000, dtype="<u4").tobytes()
    sequences = list(packer.add(packing.Piece(1, ids, 0, 5000, 5000, 5000)))
    assert b"".join(piece.ids for sequence in sequences for piece in sequence) == ids[: 4 * 4096]
    assert [piece.ids for piece in packer._pool] == [ids[4 * 4096 :]]


def test_encoder_forgets_pieces_out_of_use():
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), cached_pieces=100)
    whole = encoder._known._tokenizer
    # Made-up texts: two words that stay in use, and one that never comes back.
    texts = [f"still näher{k} x{k:04}y" if k % 2 else f"still näher zu{chr(97 + k % 26) * (k // 26 + 1)}" for k in range(1000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(encoder._known) + len(encoder._known._older) <= 100 + 2 * len(text.split())
        assert "still" in encoder._known


def test_table_bpe_matches_the_library(rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe = bpe_tables.TableBpe(path)
    library = tiktoken.Encoding("own", pat_str=bpe_tables.SPLIT_PATTERN, mergeable_ranks=bpe._whole, special_tokens={})
    texts = [row[1] for row in rows] + ["aaaa abab" * 20, "\n\n  x"]
    encoded = list(bpe.encode(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [library.encode_ordinary(t or "") for t in texts]
    assert bpe.decode(encoded) == [(t or "").encode() for t in texts]


def test_table_bpe_of_very_long_pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe = bpe_tables.TableBpe(path)
    library = tiktoken.Encoding("own", pat_str=bpe_tables.SPLIT_PATTERN, mergeable_ranks=bpe._whole, special_tokens={})
    draw = random.Random(7)
    texts = ["a" * 100_001, "-" * 150_000, " " * 100_000, "ab" * 60_000]
    texts += ["".join(draw.choices(letters, k=100_000)) for letters in ("ab", "-=_*#", "etaoinshrdlu")]
    texts += ["".join(draw.choices("etaoin", k=500)) for _ in range(300)]
    encoded = list(bpe.encode(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [library.encode_ordinary(t) for t in texts]
    assert bpe.decode(encoded) == [t.encode() for t in texts]


def test_lattice_sums_all_segmentations():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    size = lattice_lm._vocabulary(path).vocab_size()
    lattice = lattice_lm.SegmentationLattice(path, np.random.default_rng(2).uniform(-6, -2, size + 1))

    def total(text):
        return 1.0 if not text else sum(10 ** lattice._pieces[text[:n]] * total(text[n:]) for n in range(1, len(text) + 1) if text[:n] in lattice._pieces)

    for word in ("a", "the", "others", "reading"):
        assert lattice.word(word.encode()) == pytest.approx(np.log10(total("▁" + word)))


def test_stages_keep_columns_and_empty_tables(spark, documents):
    for step in (stages.good_lines, lambda d: stages.one_of_each_group(d, RunTables(spark, "test")), lambda d: stages.without_repeated_text(d, RunTables(spark, "test"))):
        assert step(documents).columns == documents.columns
        assert step(documents.limit(0)).count() == 0
