"""Line-first text cleaning with DataFrame functions only.

Every line of a document is judged by itself: prose lines end like sentences,
navigation lines are short lists of links, boilerplate lines carry the usual
legal and consent phrases. Lines that fail are removed, and a document that
loses too much of its text that way is rejected. Per-document base counts
(words, symbols, repeated lines, repeated three-word windows) are computed
beside the line rules. All steps are per-row expressions, so nothing is
shuffled and a hot source costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space between words; every other character belongs to a word.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# A prose line ends in one of these, perhaps followed by closing quotes or brackets.
SENTENCE_END = ".!?:;…。！？｡؟۔।॥։።។။"
CLOSERS = "\"'”’»)]"
# Items of a menu or a trail of links are set apart by these.
LINK_SEPARATORS = (" | ", " > ", " › ", " » ", " · ", " • ")
NAVIGATION_START = (r"(?i)^(home|menu|log ?in|sign (in|up)|next|previous|back to|skip to|share|"
                    r"read more|search|contact us|subscribe)\b")
BOILERPLATE = ("all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie",
               "enable javascript", "licensed under", "copyright", "powered by", "click here")


def count_of(text: Column, parts: Iterable[str]) -> Column:
    """How often the given strings occur in a text."""
    return sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit(""))))
               / len(part.encode()) for part in parts)


def line_passes(line: Column, symbols: Column, separators: Column, phrases: Column,
                nav_chars: int = 80, separator_share: float = 0.02,
                symbol_share: float = 0.1, phrase_share: float = 0.2) -> Column:
    """True for a line of text that no rule removes.

    ``symbols``, ``separators``, ``phrases``: whether the document holds any
    symbol, link separator or boilerplate phrase, so that most lines skip
    those rules. ``nav_chars``: a line under this length may be a menu entry.
    ``separator_share``, ``symbol_share``: most link separators and symbols a
    prose line may hold, as shares of its length. ``phrase_share``: boilerplate
    phrases condemn a line from this share of its length on, so that prose may
    speak of cookies or of copyright.
    """
    end = F.right(F.rtrim(line, F.lit(SPACES + CLOSERS)), F.lit(1))
    length = F.octet_length(line)
    entry = (length < nav_chars) & F.ltrim(line).rlike(NAVIGATION_START)
    return (end.isin(list(SENTENCE_END)) & ~entry
            & (~separators | (count_of(line, LINK_SEPARATORS) <= separator_share * length))
            & (~phrases | ~has_boilerplate(F.lower(line))
               | (boilerplate_bytes(F.lower(line)) < phrase_share * length))
            & (~symbols | (count_of(line, SYMBOLS) <= symbol_share * length)))


def has_boilerplate(text: Column) -> Column:
    """True when a lower-case text holds one of the boilerplate phrases."""
    return reduce(or_, [text.contains(phrase) for phrase in BOILERPLATE])


def boilerplate_bytes(text: Column) -> Column:
    """Bytes of a lower-case text that boilerplate phrases make up."""
    return sum(F.octet_length(text) - F.octet_length(F.replace(text, F.lit(phrase), F.lit("")))
               for phrase in BOILERPLATE)


def repeated_window_words(windows: Column, block: Column) -> Column:
    """Words covered by three-word windows that occur twice or more.

    ``windows`` has one number per window, sorted: its hash with the low bits,
    those below ``block``, replaced by its position. Neighbours with equal
    high bits are repeated windows; in order of position, each adds the words
    up to the next one, three at most.
    """
    repeated = F.filter(windows, lambda x, i: (F.get(windows, i + 1).bitwiseXOR(x) < block)
                        | (F.get(windows, i - 1).bitwiseXOR(x) < block))
    starts = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(block - 1)))
    return F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last")),
        lambda acc, at: F.struct(
            (acc["words"] + F.least(at - acc["last"], F.lit(3))).alias("words"), at.alias("last")),
        lambda acc: acc["words"])


def clean_lines(docs: DataFrame, text: str = "text", key: str = "doc_id",
                least_kept: float = 0.5) -> DataFrame:
    """Base counts, cleaned text and verdict of every document.

    Returns ``key``, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, kept_share and clean_text. A document
    is rejected when it has under 50 words, when over half its words lie in
    repeated three-word windows, or when lines that pass hold less than
    ``least_kept`` of its characters. A null or empty text has no words, an
    empty clean text and is rejected; repeated documents are judged alike;
    other columns are ignored.
    """
    base = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    base = base.select("*", F.lower("_text").alias("_lower"))
    split = base.select(
        "_key", count_of(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        (count_of(F.col("_text"), LINK_SEPARATORS) > 0).alias("separators"),
        has_boilerplate(F.col("_lower")).alias("phrases"),
        F.array_remove(F.split("_text", "[\\x20\\x09-\\x0D]+"), "").alias("words"),
        F.filter(F.split("_text", "\n"), lambda x: F.ltrim(x, F.lit(SPACES)) != "").alias("lines"))
    # The least power of two above every position, and the hash bits left above it.
    block = F.pow(F.lit(2), F.length(F.bin(F.size("words")))).cast("long")
    sized = split.select("*", block.alias("block"), (F.lit((1 << 63) - 1) - block + 1).alias("high"))
    judged = sized.select(
        "*", F.sort_array(F.slice(F.transform("words", lambda w, i: F.xxhash64(
            w, F.get("words", i + 1), F.get("words", i + 2)).bitwiseAND(F.col("high")) + i),
            F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))).alias("windows"),
        F.filter("lines", lambda x: line_passes(
            x, F.col("n_symbols") > 0, F.col("separators"), F.col("phrases"))).alias("good"))
    chars = lambda parts: F.char_length(F.array_join(parts, ""))
    counted = judged.select(
        F.col("_key").alias(key), F.size("words").cast("long").alias("n_words"),
        chars("words").cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("windows"), F.col("block")).alias("n_repeat_words"),
        F.coalesce(F.try_divide(chars("good"), chars("lines")), F.lit(0.0)).alias("kept_share"),
        F.array_join("good", "\n").alias("clean_text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("kept_share") >= least_kept)).alias("kept"),
        "kept_share", "clean_text")
