"""Source mixing, spelling variants and token alignment against brute-force versions.

All texts and words are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paxflow.llm import source_mix, spelling_variants, token_alignment
from paxflow.llm.tables import RunTables

SCHEMA = "doc_id long, text string, source string, word string, n string, size string, cell string"
CLASH = ("clash", None, "clash", "clash")


def documents_of(spark, tmp_path, rows):
    """A stored table of (doc_id, text, source), with columns whose names the operators use as well."""
    folder = str(tmp_path / "documents")
    spark.createDataFrame([(*row, *CLASH) for row in rows], SCHEMA).write.parquet(folder)
    return spark.read.parquet(folder)


# ---------------------------------------------------------------- source mixing


def expected_targets(sizes, most=3):
    """Share by weight, stop at the limits, and share the rest again until nothing is above."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: k % 3 + 1 for k, name in enumerate(names)}
    left, open_, targets = sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weights[name] for name in open_)
        full = {name for name in open_ if weights[name] * unit > most * sizes[name]}
        if not full:
            return targets | {name: weights[name] * unit for name in open_}
        for name in full:
            targets[name] = most * sizes[name]
            left -= targets[name]
        open_ -= full
    return targets


@pytest.mark.parametrize("cell_rows", [10_000, 60])
def test_mix_meets_targets_and_repeats(spark, tmp_path, cell_rows):
    rng = random.Random(5)
    sources = ["hot"] * 5 + ["b", "c", None, "small", ""]
    rows = [(k, "w " * rng.choice([0, 1, 7, 40, 41, 300]), rng.choice(sources)) for k in range(3000)]
    rows += [(7, "twice over", "b")] * 4 + [(None, "no id", "tiny"), (3001, None, "tiny"), (3002, "a\x0bb c", "c")]
    documents = documents_of(spark, tmp_path, rows)

    def mixed(name, table):
        found = source_mix.mix_sources(table, RunTables(spark, name), cell_rows=cell_rows).collect()
        return sorted(found, key=lambda row: (row["doc_id"] is None, row["doc_id"], row["copies"]))

    found = mixed("mix", documents)
    words = lambda text: len(re.findall("[^\x20\x09-\x0d]+", text or ""))
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter((d, words(t)) for d, t, _ in rows)
    sizes, taken, documents_taken = Counter(), Counter(), Counter()
    for row in found:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["size"] * row["copies"]
        documents_taken[row["source"]] += row["copies"]
        assert 0 <= row["copies"] <= 3
    targets = expected_targets(sizes)
    count = Counter(source for _, _, source in rows)
    for row in found:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 300
        assert abs(documents_taken[source] - count[source] * target / max(1, sizes[source])) <= 2
    assert mixed("again", documents.repartition(7)) == found


def test_mix_of_nothing(spark, tmp_path):
    assert source_mix.mix_sources(documents_of(spark, tmp_path, []), RunTables(spark, "none")).count() == 0
    empty = documents_of(spark, tmp_path / "b", [(1, None, "a"), (2, "", None)])
    assert {r["copies"] for r in source_mix.mix_sources(empty, RunTables(spark, "empty")).collect()} == {0}


def test_flight_keeps_totals_and_probabilities():
    rng = random.Random(1)
    sizes, share, chosen = [rng.randint(0, 500) for _ in range(60)], 0.3, Counter()
    for seed in range(2000):
        flight = source_mix.Flight(seed)
        settled = dict(pair for k, size in enumerate(sizes) for pair in flight.add(k, size, share))
        open_ = {unit[0]: unit[2] for unit in flight.open}
        assert len(open_) <= 2
        assert sum(sizes[k] * p for k, p in (settled | open_).items()) == pytest.approx(share * sum(sizes))
        assert sum((settled | open_).values()) == pytest.approx(share * len(sizes))
        chosen.update({k: p for k, p in (settled | open_).items()})
    assert all(0.24 < chosen[k] / 2000 < 0.36 for k in range(60))


# ---------------------------------------------------------------- spelling variants


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected_forms(counts, times=10):
    forms = {}
    for word, n in counts.items():
        found = sorted((-m, other) for other, m in counts.items() if near(word, other))
        good = bool(found) and -found[0][0] >= times * n
        forms[word] = (found[0][1] if good else None, n, len(found), -found[0][0] if good else None)
    rows = {}
    for word, (form, n, n_near, form_n) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows[word] = (form, root, n, n_near, form_n)
    return rows


def slips(rng, word, letters):
    k = rng.randrange(len(word))
    return rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice(letters) + word[k:], word[:k] + rng.choice(letters) + word[k + 1 :]])


@pytest.mark.parametrize("cell_words, block_words", [(20_000, 50_000), (5, 9)])
def test_near_words_in_any_cells(spark, cell_words, block_words):
    rng, words = random.Random(3), set()
    for letters in ("ab", "abcdeé", "xyz🙂"):
        stems = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(25)]
        words |= {*stems, *(slips(rng, stem, letters) for stem in stems * 4)} - {""}
    words |= {"a" * 300, "a" * 299, "a" * 150 + "b" + "a" * 149}
    table = spark.createDataFrame([(word, 1) for word in words], "word string, n long")
    found = Counter((r["word"], r["near"]) for r in spelling_variants.near_words(table, cell_words, block_words).collect())
    assert found == Counter((a, b) for a in words for b in words if near(a, b))


def test_forms_and_roots(spark, tmp_path):
    counts = {"harbour": 2000, "harbor": 150, "harbr": 3, "harbur": 15, "harbours": 2000, "lantern": 10, "lanterm": 1, "lamtern": 10, "solo": 1}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = spelling_variants.variant_groups(table, RunTables(spark, "forms")).collect()
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert found == expected_forms(counts)
    assert found["harbur"][1] == "harbour"


def test_words_of_texts(spark, tmp_path):
    rng = random.Random(8)
    stems = ["Lanterns", "harbours", "ÜnderÀge", "quietly", "m×ltiply", "STRASSEN", "shorter"]
    rows = [(k, " ".join(rng.choices(stems, k=40)) + "-undıx.", "s") for k in range(200)] + [(None, "lanterns lanterns", "s"), (5, None, "s"), (6, "", "s")]
    expected = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            expected[word] += 1
    words = spelling_variants.corpus_words(documents_of(spark, tmp_path, rows))
    assert {r["word"]: r["n"] for r in words.collect()} == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}
    groups = spelling_variants.variant_groups(words, RunTables(spark, "texts"))
    assert groups.where("form is not null").count() > 0
    nothing = spelling_variants.corpus_words(documents_of(spark, tmp_path / "none", []))
    assert spelling_variants.variant_groups(nothing, RunTables(spark, "no-words")).count() == 0


# ---------------------------------------------------------------- token alignment


def tokenizer_paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def reference_tokens():
    """Tokens of a text as [(id, bytes)], straight from the tokenizer libraries."""
    first_path, second_path = tokenizer_paths()
    first = Tokenizer.from_file(first_path)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=second_path)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    values = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}

    def piece_bytes(number):
        piece = second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(number) else piece.replace("▁", " ").encode()

    def tokens(text):
        a = [(k, bytes(values[c] for c in first.id_to_token(k))) for k in first.encode(" " + text, add_special_tokens=False).ids]
        return a, [(k, piece_bytes(k)) for k in second.encode(text)]

    return tokens


def expected_alignment(texts, tokens):
    documents, counts = [], Counter()
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        if {b"".join(x for _, x in side) for side in (a, b)} != {b" " + (text or "").encode()}:
            documents.append(([], [], [], ""))
            continue
        spans = [[(k, end - len(x), end) for (k, x), end in zip(side, np.cumsum([len(x) for _, x in side]).tolist())] for side in (a, b)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [
            "|".join(",".join(str(k) for k, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)
        ]
        counts.update(links)
        documents.append((a, b, links, ";".join(groups)))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [
        (
            len(a), len(b), groups.count(";") + bool(groups), len(links), sum(counts[pair] == best[pair[1]] for pair in links),
            sum(counts[pair] for pair in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for a, b, links, groups in documents
    ]


def test_alignment_of_odd_texts(spark, tmp_path, reference_tokens):
    rng = random.Random(4)
    words = "the harbour lanterns über naïve 日本語 🙂 x=1; 12345 don't <|endoftext|> <s> <0x0A> \t \n\n   É́ a b".split(" ")
    texts = [None, "", " ", "  ", "a", "a ", " ▁", "x▁y", "\x00", "end \n", "same text", "same text"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(60)]
    found = token_alignment.align_tokens(
        documents_of(spark, tmp_path, [(k, text, None) for k, text in enumerate(texts)]).repartition(5),
        *tokenizer_paths(),
        RunTables(spark, "alignment"),
    )
    rows = [tuple(row)[1:] for row in sorted(found.collect())]
    assert rows == expected_alignment(texts, reference_tokens)


def test_alignment_of_long_texts_and_nothing(spark, tmp_path, reference_tokens):
    texts = ["lanterns over the harbour, " * 50_000, "-" * 3000 + "word" * 700]
    folder = documents_of(spark, tmp_path, [(k, text, None) for k, text in enumerate(texts)])
    rows = sorted(token_alignment.align_tokens(folder, *tokenizer_paths(), RunTables(spark, "long")).collect())
    assert [(r["n_a"], r["n_b"]) for r in rows] == [tuple(map(len, reference_tokens(text))) for text in texts]
    nothing = documents_of(spark, tmp_path / "none", [])
    assert token_alignment.align_tokens(nothing, *tokenizer_paths(), RunTables(spark, "nothing")).count() == 0


@settings(max_examples=30, deadline=None)
@given(st.text(max_size=60))
def test_pieces_are_those_of_the_model(text):
    pieces = token_alignment.Pieces(tokenizer_paths()[1])
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_paths()[1])
    if text and "▁" not in text:
        assert np.frombuffer(pieces.encode([text])[0], "<u4").tolist() == model.encode(text)
