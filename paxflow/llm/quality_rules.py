"""Line-first cleaning of documents, in built-in expressions only.

Every line is judged on its own: a line without the closing punctuation of any sentence, that is
laid out like a menu or table row, that carries symbol noise, or that is boilerplate
(licences, cookie notices, sign-up prompts) is removed. A document that loses too much
of its text that way is rejected. A few whole-text measures reject the obvious cases
first: too few words, or mostly repeated three-word windows.

Defined results for odd input: a null text has no words; a text without words has zero
counts and is rejected; repeated rows are judged one by one; columns of the input that
are not asked for play no part.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Unicode's sentence terminators outside ASCII (property Sentence_Terminal), for a character class.
TERMINATORS = (
    r"\x{589}\x{61D}-\x{61F}\x{6D4}\x{700}-\x{702}\x{7F9}\x{837}\x{839}\x{83D}\x{83E}\x{964}\x{965}"
    r"\x{104A}\x{104B}\x{1362}\x{1367}\x{1368}\x{166E}\x{1735}\x{1736}\x{17D4}\x{17D5}\x{1803}\x{1809}"
    r"\x{1944}\x{1945}\x{1AA8}-\x{1AAB}\x{1B4E}\x{1B4F}\x{1B5A}\x{1B5B}\x{1B5E}\x{1B5F}\x{1B7D}-\x{1B7F}"
    r"\x{1C3B}\x{1C3C}\x{1C7E}\x{1C7F}\x{2024}\x{203C}\x{203D}\x{2047}-\x{2049}\x{2CF9}-\x{2CFB}\x{2E2E}"
    r"\x{2E3C}\x{2E53}\x{2E54}\x{2E60}\x{2E61}\x{3002}\x{A4FF}\x{A60E}\x{A60F}\x{A6F3}\x{A6F7}"
    r"\x{A876}\x{A877}\x{A8CE}\x{A8CF}\x{A92F}\x{A9C8}\x{A9C9}\x{AA5D}-\x{AA5F}\x{AAF0}\x{AAF1}\x{ABEB}"
    r"\x{FE12}\x{FE15}\x{FE16}\x{FE52}\x{FE56}\x{FE57}\x{FF01}\x{FF0E}\x{FF1F}\x{FF61}\x{10A56}\x{10A57}"
    r"\x{10F55}-\x{10F59}\x{10F86}-\x{10F89}\x{11047}\x{11048}\x{110BE}-\x{110C1}\x{11141}-\x{11143}"
    r"\x{111C5}\x{111C6}\x{111CD}\x{111DE}\x{111DF}\x{11238}\x{11239}\x{1123B}\x{1123C}\x{112A9}"
    r"\x{113D4}\x{113D5}\x{1144B}\x{1144C}\x{115C2}\x{115C3}\x{115C9}-\x{115D7}\x{11641}\x{11642}"
    r"\x{1173C}-\x{1173E}\x{11944}\x{11946}\x{11A42}\x{11A43}\x{11A9B}\x{11A9C}\x{11C41}\x{11C42}"
    r"\x{11EF7}\x{11EF8}\x{11F43}\x{11F44}\x{16A6E}\x{16A6F}\x{16AF5}\x{16B37}\x{16B38}\x{16B44}"
    r"\x{16D6E}\x{16D6F}\x{16E98}\x{1BC9F}\x{1DA88}"
)

#: Phrases that mark a line as boilerplate, lower-case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "privacy policy",
    "terms of service",
    "terms of use",
    "released under the",
    "licensed under the",
    "subscribe to our",
    "sign up for",
    "click here",
    "javascript is disabled",
    "lorem ipsum",
)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; shares are parts of a document's words or characters."""

    min_words: int = 50
    max_repeated_share: float = 0.5
    max_separator_share: float = 0.03
    max_symbol_share: float = 0.03
    min_kept_share: float = 0.6


def _words(text: Column) -> Column:
    return F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")


def line_survives(line: Column, rules: QualityRules) -> Column:
    """Whether one line passes the punctuation, navigation and boilerplate rules."""
    ending = r"(?<![!?#*$%&|<>].)[\"'”’»)\]]*([\x20\x09-\x0D]|$)"
    # The long list is slow to search: only lines without the common marks, but with characters
    # from its first one (U+0589) on, can need it.
    sentence = line.rlike(r"[.!?…:;。！？]" + ending) | (
        line.rlike(r"[\x{589}-\x{10FFFF}]") & line.rlike(f"[{TERMINATORS}]" + ending)
    )
    separators = F.length(F.regexp_replace(line, r"[^|»›•·]+", ""))
    # A single exclamation mark ends a sentence; beside another symbol it is noise.
    single = r"(?<![#*$%&<>{}!])!(?![#*$%&<>{}!])"
    noisy = F.when(line.contains("!"), F.regexp_replace(line, single, "")).otherwise(line)
    symbols = F.length(F.regexp_replace(noisy, r"[^#*$%&<>{}!]+", ""))
    lowered = F.lower(line)
    boilerplate = reduce(Column.__or__, [lowered.contains(phrase) for phrase in BOILERPLATE])
    return (
        (separators <= F.length(line) * rules.max_separator_share)
        & (symbols <= F.length(line) * rules.max_symbol_share)
        & ~boilerplate
        & sentence
    )


def _with_repeated_words(step: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a three-word window seen twice or more.

    Windows are compared by a 64-bit hash. Only texts with a repeated hash are looked at
    closely: sorted by (hash, position), repeated windows stand side by side; their
    positions, put back in order, each add the words that the window before them does
    not cover.
    """
    words = F.col("words")
    step = step.withColumn(
        "windows",
        F.when(
            F.size("words") >= 3,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - 3),
                lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    step = step.withColumn(
        "ranked",
        F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    ranked = F.col("ranked")
    step = step.withColumn(
        "starts",
        F.sort_array(
            F.transform(
                F.filter(
                    ranked,
                    lambda x, k: F.get(ranked, k - 1)["h"].eqNullSafe(x["h"]) | F.get(ranked, k + 1)["h"].eqNullSafe(x["h"]),
                ),
                lambda x: x["i"],
            )
        ),
    )
    starts = F.col("starts")
    step = step.withColumn(
        "covered", F.transform(starts, lambda x, k: F.least(F.lit(3), F.coalesce(x - F.get(starts, k - 1), F.lit(3))))
    )
    return step.withColumn(
        "n_repeat_words", F.coalesce(F.aggregate("covered", F.lit(0), lambda total, x: total + x), F.lit(0))
    )


def judge(documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text") -> DataFrame:
    """One row per document: ``document`` (the input row), its measures and verdicts.

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept_share
    (part of the characters on lines that survive), kept, and cleaned_text.
    """
    step = documents.select(F.struct("*").alias("document"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    step = step.withColumns({"words": _words(F.col("body")), "lines": F.split("body", "\n")})
    step = _with_repeated_words(step)
    step = step.withColumns(
        {
            "n_words": F.size("words"),
            "word_chars": F.length(F.array_join("words", "")),
            "n_symbols": F.length(F.regexp_replace("body", r"[^#*$%&|<>]+", "")),
            "worded": F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            "surviving": F.filter("lines", lambda line: line_survives(line, rules)),
        }
    )
    n_words, n_repeat = F.col("n_words"), F.col("n_repeat_words")
    step = step.withColumns(
        {
            "cleaned_text": F.array_join("surviving", "\n"),
            "all_chars": F.length(F.array_join("worded", "")),
            "kept_chars": F.length(F.array_join("surviving", "")),
            "n_dup_lines": F.size("worded") - F.size(F.array_distinct("worded")),
            "base_failed": (n_words < rules.min_words) | (n_repeat > n_words * F.lit(rules.max_repeated_share)),
        }
    )
    step = step.withColumn("kept_share", F.col("kept_chars") / F.greatest("all_chars", F.lit(1)))
    return step.select(
        "document",
        *[F.col(c).cast("long").alias(c) for c in COUNTS],
        "base_failed",
        "kept_share",
        (~F.col("base_failed") & (F.col("kept_share") >= rules.min_kept_share)).alias("kept"),
        "cleaned_text",
    )


def kept_documents(documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text") -> DataFrame:
    """``document`` and ``cleaned_text`` of the documents that pass."""
    judged = judge(documents, rules, text).select("document", "cleaned_text", "kept", F.monotonically_increasing_id().alias("row"))
    # The optimizer moves a condition below the columns that it is made of and repeats their
    # expressions there, each inside the next. It leaves conditions on a row number in place.
    return judged.where(F.col("kept") & (F.col("row") >= 0)).drop("kept", "row")
