"""Counts that tell prose from junk, computed within each row by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bomlens.llm.documents import WHITESPACE_CHARS, WORD_PATTERN, extract_words
from bomlens.llm.expressions import let, total

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def measure_text(text: Column) -> Column:
    """A struct of counts, all 0 for an empty text.

    n_words, word_chars
        Words, and the code points in them.
    n_symbols, n_capitals, n_non_letters
        Characters of words that are SYMBOLS, upper-case letters, and anything but letters or their marks.
    n_dup_lines
        Lines that have a word and equal an earlier line.
    n_repeat_words
        Words within a window of REPEAT_WINDOW words that occurs more than once, its first time included.
    """

    def counts(whole: Column, found: Column) -> Column:
        lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_PATTERN))
        measures = {
            "n_words": F.size(found),
            "word_chars": F.length(F.concat_ws("", found)),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)),
            "n_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(
                whole, F.lit(rf"[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]")
            ),
            "n_dup_lines": let(
                lines, lambda known: F.size(known) - F.size(F.array_distinct(known))
            ),
            "n_repeat_words": F.when(
                F.size(found) > REPEAT_WINDOW, _count_repeated_words(found)
            ).otherwise(0),
        }
        return F.struct(
            *(measure.cast("long").alias(name) for name, measure in measures.items())
        )

    return let(
        text,
        lambda whole: let(extract_words(whole), lambda found: counts(whole, found)),
    )


def _count_repeated_words(found: Column) -> Column:
    """Windows are compared as text, not by hash. Only a text with some repeat pays for sorting them."""

    def covered(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda window, at: F.struct(window.alias("window"), at.alias("start")),
        )
        starts = let(F.sort_array(placed), _duplicate_window_starts)
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            let(starts, _count_covered_words),
        ).otherwise(0)

    firsts = F.sequence(F.lit(1), F.size(found) - REPEAT_WINDOW + 1)
    return let(
        F.transform(
            firsts, lambda first: F.concat_ws(" ", F.slice(found, first, REPEAT_WINDOW))
        ),
        covered,
    )


def _duplicate_window_starts(ordered: Column) -> Column:
    def has_twin(own: Column, at: Column) -> Column:
        return own["window"].isin(
            F.get(ordered, at - 1)["window"], F.get(ordered, at + 1)["window"]
        )

    return F.sort_array(F.filter(ordered, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds its words up to the start of the next one."""
    return total(
        F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
    )
