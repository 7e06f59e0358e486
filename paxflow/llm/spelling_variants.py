"""Groups of spelling variants: words that differ by one character, found in suffix-rank indexes.

Two words are near if one inserted, deleted or replaced code point makes them equal. Cut a
word in half, and the one error lies in one half at most: the other half is the same in both
words. So the search matches a half exactly and then extends across the other, allowing one
error. That takes an index for each direction: one that extends from the first half to the
right, and one that extends from the second half to the left.

1. Every word is filed under its first half, and under its second half in reverse. As a near
   word may be one longer, it is also filed under the halves of a word one shorter. Words that
   share a half lie in one cell, and tasks take cells, so no task holds the vocabulary.
   A cell with very many words is cut into slices: its words are dealt out, and each slice is
   asked for all of them.
2. A task joins the words of its cells to one delimited text and sorts its suffixes. A string
   then is an interval of suffix ranks, and one more character leads to an interval in it.
   All words of the cells are looked up together, one character at a time.
3. A pair that shares both halves' places is reported by the first direction only, so every
   pair of near words is found exactly once.

Defined results for odd input: a null text has no words; repeated rows count again; a null id
is empty text in the hash that drops letters; an empty table gives an empty result. Words may
have any length and any code points. Other columns play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxflow.llm.tables import RunTables

#: Letters of Latin-script words: ASCII, and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CELL_WORDS = 20_000
BLOCK_WORDS = 50_000


def corpus_words(documents: DataFrame, least_length: int = 7, least_count: int = 2, drop_one_in: int = 31) -> DataFrame:
    """(word, n): the words of all texts in lower case, and how often they occur.

    In one of ``drop_one_in`` combinations of document and word a letter is left out, chosen by
    their hash: slips of the pen, so that a clean corpus has variants to find.
    """
    # Leaving out a letter never makes a word longer, so shorter runs needn't be looked at.
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    found = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(runs).alias("run"))
    lowered = found.select("id", F.translate("run", UPPER, LOWER).alias("word"))
    hashed = lowered.withColumn("hash", F.crc32(F.concat_ws(":", "id", "word").cast("binary")))
    place = (F.col("hash") % F.length("word")).cast("int")
    shortened = F.concat(F.expr("left(word, int(hash % length(word)))"), F.col("word").substr(place + 2, F.length("word")))
    words = hashed.select(F.when(F.col("hash") % drop_one_in == 0, shortened).otherwise(F.col("word")).alias("word"))
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_count)


class SuffixRanks:
    """Suffix ranks of delimited words, for matching words from their first character on.

    The text holds each word backwards, so that putting a character before a string in the
    text extends the match to the right in the word.
    """

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        """``letters`` are the words' characters, as numbers from 1, one word after the other."""
        ends = np.cumsum(sizes + 1) - 1  # each word's delimiter, 0, follows it
        self._n = n = int(sizes.sum()) + len(sizes)
        word_of = np.repeat(np.arange(len(sizes)), sizes + 1)
        place = np.arange(n)
        begins = ends - sizes
        text = np.zeros(n, np.int64)
        inside = place != ends[word_of]
        text[inside] = letters[(np.cumsum(sizes) - 1)[word_of[inside]] - (place - begins[word_of])[inside]]
        order = self._sorted(text, ends[word_of], int(sizes.max(initial=0)))
        before = text[order - 1]  # the character before each suffix; 0 where a word begins
        before[order == 0] = 0
        self._before = before
        self._word = word_of[order]
        self._by_character = np.sort(before * n + place)
        self.everything = (0, len(sizes))

    @staticmethod
    def _sorted(text: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
        """Places in the order of their suffixes up to the delimiter; equal ones by place."""
        bits = max(1, int(text.max(initial=0)).bit_length())
        width = 63 // bits
        padded = np.concatenate((text, np.zeros(width, np.int64)))
        place, key, open_ = np.arange(len(text)), np.zeros(len(text), np.int64), np.ones(len(text), bool)
        for k in range(width):
            key = (key << bits) | np.where(open_, padded[k : k + len(text)], 0)
            open_ &= place + k < ends
        while True:
            order = np.argsort(key, kind="stable")
            key = key[order]
            new = np.append(False, key[1:] != key[:-1])
            if width > longest or new[1:].all():
                return order
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(new)
            key = rank * (len(text) + 1) + rank[np.minimum(place + width, ends)]  # twice the width
            width *= 2

    def extended(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after one more character."""
        return tuple(np.searchsorted(self._by_character, letter * self._n + edge) for edge in (low, high))

    def children(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """All ways to go on from each interval: (which, character, low, high).

        Words with a common beginning share an interval, which is looked at once.
        """
        shared, which = np.unique(low * (self._n + 1) + high, return_inverse=True)
        low, high = shared // (self._n + 1), shared % (self._n + 1)
        rows = _ranges(low, high - low)
        letters = int(self._before.max(initial=0)) + 1
        found = np.unique(np.repeat(np.arange(len(low)), high - low) * letters + self._before[rows])
        owner, letter = found // letters, found % letters
        owner, letter = owner[letter > 0], letter[letter > 0]
        child_low, child_high = self.extended(low[owner], high[owner], letter)
        counts = np.bincount(owner, minlength=len(low))
        first = np.cumsum(counts) - counts
        picked = _ranges(first[which], counts[which])
        return np.repeat(np.arange(len(which)), counts[which]), letter[picked], child_low[picked], child_high[picked]

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that end where each interval stands: (which, word)."""
        first, last = self.extended(low, high, np.zeros(len(low), np.int64))
        return np.repeat(np.arange(len(low)), last - first), self._word[self._by_character[_ranges(first, last - first)]]


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of every range, ``counts`` of each."""
    return np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)


def one_error_matches(
    index: SuffixRanks, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, exact: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(query, word): words that equal a query but for one replaced or added character.

    ``letters[starts[i]:starts[i] + sizes[i]]`` is query i; its first ``exact[i]`` characters
    must match as they are.
    """
    none = np.empty(0, np.int64)
    query = np.arange(len(starts))
    clean = (query, np.full(len(query), index.everything[0]), np.full(len(query), index.everything[1]))
    faulty, found = (none, none, none), []
    place = 0
    while len(clean[0]) or len(faulty[0]):
        replaced = (none, none, none)
        query, low, high = clean
        ready = exact[query] <= place
        if ready.any():
            which, letter, child_low, child_high = index.children(low[ready], high[ready])
            owner = query[ready][which]
            within = sizes[owner] > place
            wanted = np.where(within, letters[np.where(within, starts[owner] + place, 0)], 0)
            # An added character that equals the next one could as well be added after it.
            other = letter != wanted
            added = (owner[other], child_low[other], child_high[other])
            replaced = tuple(column[other & within] for column in (owner, child_low, child_high))
            faulty = tuple(map(np.concatenate, zip(faulty, added)))
        ended = sizes[faulty[0]] == place
        which, word = index.whole_words(faulty[1][ended], faulty[2][ended])
        found.append((faulty[0][ended][which], word))
        clean, faulty = (_one_further(index, letters, starts, sizes, place, *states) for states in (clean, faulty))
        faulty = tuple(map(np.concatenate, zip(faulty, replaced)))
        place += 1
    return tuple(map(np.concatenate, zip(*found))) if found else (none, none)


def _one_further(index, letters, starts, sizes, place, query, low, high):
    """States that match the query's next character; those at the query's end are dropped."""
    going = sizes[query] > place
    query, low, high = query[going], low[going], high[going]
    low, high = index.extended(low, high, letters[starts[query] + place])
    left = high > low
    return query[left], low[left], high[left]


def _filed(words: DataFrame) -> DataFrame:
    """Words under the halves they may share: (cell, other, exact, asks, spelled, word, n).

    ``cell`` is a hash of direction, length and shared half, ``other`` one of the other half.
    ``spelled`` is the word as its direction reads it; ``asks`` marks rows that are looked up.
    """
    ways = []
    for backwards in (False, True):
        for shorter in (0, 1):
            length = F.length("word") - shorter
            head = F.floor(length / 2).cast("int")
            tail = length - head
            first, last = F.col("word").substr(F.lit(1), head), F.col("word").substr(F.length("word") - tail + 1, tail)
            same, other, exact = (last, first, tail) if backwards else (first, last, head)
            ways.append(
                F.struct(
                    F.xxhash64(F.lit(backwards), length, same).alias("cell"),
                    F.xxhash64(other).alias("other"),
                    exact.alias("exact"),
                    F.lit(backwards).alias("backwards"),
                    F.lit(shorter == 0).alias("asks"),
                )
            )
    return words.select(F.explode(F.array(*ways)).alias("way"), "word", "n").select("way.*", "word", "n")


def _sliced(filed: DataFrame, cell_words: int) -> DataFrame:
    """Deal the words of large cells into slices, and ask every slice for all of them."""
    large = filed.groupBy("cell").agg(F.count("*").alias("words")).where(F.col("words") > cell_words)
    slices = F.coalesce(F.ceil(F.col("words") / cell_words), F.lit(1))
    counted = filed.join(large, "cell", "left").withColumn("slices", slices)
    home = F.pmod(F.xxhash64("word"), "slices")
    asked = F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).otherwise(F.array(home))
    return counted.select("*", F.explode(asked).alias("slice"), home.alias("home")).select(
        "cell", "slice", "other", "exact", "backwards", "asks", (F.col("slice") == F.col("home")).alias("held"), "word", "n"
    )


def _block_pairs(block: pa.Table) -> pa.RecordBatch:
    """Near words among the rows of whole cells: (word, n, near, near_n)."""
    columns = {name: block.column(name).to_numpy() for name in ("cell", "slice", "other", "exact", "backwards", "asks", "held", "n")}
    words = block.column("word").combine_chunks()
    spelled = [word[::-1] if backwards else word for word, backwards in zip(words.to_pylist(), columns["backwards"])]
    sizes = np.array([len(word) for word in spelled], np.int64)
    points = np.frombuffer("".join(spelled).encode("utf-32-le"), "<u4")
    letters = np.unique(points, return_inverse=True)[1].astype(np.int64) + 1
    starts = np.cumsum(sizes) - sizes
    held, asks = np.flatnonzero(columns["held"]), np.flatnonzero(columns["asks"])
    index = SuffixRanks(letters[_ranges(starts[held], sizes[held])], sizes[held])
    query, near = one_error_matches(index, letters, starts[asks], sizes[asks], columns["exact"][asks])
    query, near = asks[query], held[near]
    kept = (columns["cell"][query] == columns["cell"][near]) & (columns["slice"][query] == columns["slice"][near])
    # Words that also share the first half are found by the other direction.
    kept &= ~columns["backwards"][query] | (columns["other"][query] != columns["other"][near])
    query, near = query[kept], near[kept]
    # A pair of equal length is found from both of its words, one of different length only from the shorter.
    longer = sizes[near] > sizes[query]
    one, two = np.concatenate((query, near[longer])), np.concatenate((near, query[longer]))
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(one)), pa.array(columns["n"][one]), words.take(pa.array(two)), pa.array(columns["n"][two])],
        ["word", "n", "near", "near_n"],
    )


def near_words(words: DataFrame, cell_words: int = CELL_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, n, near, near_n): every pair of near words of ``words`` (word, n), both ways round."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            # A cell ends where the next one begins; a block holds whole cells.
            cells, slices = batch.column("cell").to_numpy(), batch.column("slice").to_numpy()
            edges = np.flatnonzero((cells[1:] != cells[:-1]) | (slices[1:] != slices[:-1])) + 1
            if waiting and len(batch):
                last = waiting[-1]
                if last.column("cell")[-1].as_py() != cells[0] or last.column("slice")[-1].as_py() != slices[0]:
                    edges = np.append(0, edges)
            begin = 0
            for edge in edges.tolist():
                if sum(map(len, waiting)) + edge - begin >= block_words:
                    yield _block_pairs(pa.Table.from_batches([*waiting, batch.slice(begin, edge - begin)]))
                    waiting, begin = [], edge
            if begin < len(batch):
                waiting.append(batch.slice(begin))
        if waiting:
            yield _block_pairs(pa.Table.from_batches(waiting))

    dealt = _sliced(_filed(words), cell_words).repartition("cell", "slice").sortWithinPartitions("cell", "slice")
    return dealt.mapInArrow(search, "word string, n long, near string, near_n long")


def variant_groups(words: DataFrame, run: RunTables, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``words`` (word, n).

    A word's form is its most frequent near word (ties: the first in code-point order), if that
    is at least ``times`` as frequent; root is where following the forms ends.
    """
    words = run.save("words", words)
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    joined = words.join(best, "word", "left")
    is_form = -F.col("best.less") >= times * F.col("n")
    judged = run.save(
        "forms",
        joined.select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
    )
    # Each form is ``times`` as frequent as the last, so chains are short. Every join doubles what is followed.
    most = words.agg(F.max("n")).first()[0] or 1
    longest = math.log(most, times) + 1
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    for step in range(math.ceil(math.log2(longest + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = run.save(
            f"roots-{step}", roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        )
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
