"""PII detection and redaction, using only built-in Spark functions and no shuffle.

For each PII type, a regex finds the leftmost non-overlapping matches. A validator accepts or rejects each
match in full, and context words raise or lower its score. Types are matched independently, so spans of
different types may overlap. Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.llm.checksums import digit_count, passes_luhn, passes_mod97
from bomlens.llm.documents import sanitised_text
from bomlens.llm.expressions import let, prefix_scan

# Scores are on a scale of 0 to 100.
MIN_SCORE = 50
CONTEXT_BOOST = 30
NEGATIVE_CONTEXT_PENALTY = 20
# Context window size in characters on each side of a match. It can extend into and past other matches.
CONTEXT_CHARS = 32
# Words suggesting that a number identifies an object rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "version",
    "isbn",
    "sku",
    "tracking",
    "checksum",
    "commit",
)

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:int>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. If `score` is below the minimum, a match needs a nearby `context` word."""

    kind: str
    pattern: str
    score: int
    context: tuple[str, ...] = ()
    confirm: Callable[[Column], Column] = F.isnotnull


# The patterns never backtrack or restart within a run of characters, so they run in linear time and
# cannot overflow the Java regex engine's stack on long runs.
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
_IPV4_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# PII types identifiable by format alone. Negative context does not lower their score below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=90,
        context=("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=70,
        context=("ip", "host", "client", "address", "login"),
        confirm=lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.rlike(f"^{_IPV4_OCTET_PATTERN}$")
        ),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        score=80,
        context=(
            "card",
            "visa",
            "mastercard",
            "credit",
            "debit",
            "karte",
            "carte",
            "tarjeta",
        ),
        confirm=lambda value: (digit_count(value) <= 19) & passes_luhn(value),
    ),
    Recognizer(
        "phone",
        _PHONE_PATTERN,
        score=70,
        context=(
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
        confirm=lambda value: digit_count(value).between(8, 15),
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        score=80,
        context=("iban", "account", "bank", "konto", "compte", "cuenta"),
        confirm=lambda value: F.length(F.replace(value, F.lit(" "))).between(15, 34)
        & passes_mod97(value),
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        score=35,
        context=("card", "amex", "diners", "credit", "karte", "carte", "tarjeta"),
        confirm=lambda value: (digit_count(value) <= 15) & passes_luhn(value),
    ),
    Recognizer(
        "local_phone",
        rf"(?=[+(0-9])(?:{_PHONE_PATTERN}|(?<![\w.-])(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}(?![\w-]))",
        score=35,
        context=("phone", "tel", "call", "mobile", "fax"),
        confirm=lambda value: ~value.startswith("+"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=35,
        context=("ssn", "social security", "taxpayer"),
        confirm=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    Recognizer(
        "credential",
        r"""(?<=[=:"' ])[A-Za-z0-9_-]{16,}+(?=["',;.\s]|\z)""",
        score=25,
        context=("password", "passwd", "secret", "token", "api_key", "apikey"),
        confirm=lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
    ),
)


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return the PII spans (`kind`, `start`, `end`, `score`) in a text, ordered by recognizer, then start offset."""
    spans = let(
        text,
        lambda bound_text: F.concat(
            *(
                _find_validated_spans(bound_text, recognizer)
                for recognizer in recognizers
            )
        ),
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and `spans` per row, including duplicates and null IDs. Null or empty text has no spans."""
    return docs.select(
        "doc_id", find_spans(sanitised_text(), recognizers, min_score).alias("spans")
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with a placeholder for its type, such as "<EMAIL>". Null text stays null.

    Overlapping spans are merged into one placeholder, named after the earliest span (the longest on a tie).
    """
    text = F.col("text")
    spans = find_spans(text, recognizers, min_score)
    redacted = let(
        spans,
        lambda bound_spans: F.when(
            F.size(bound_spans) > 0, _mask_spans(text, bound_spans)
        ).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a recognizer's validated spans. Spark doesn't expose match offsets, so sum the match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            score = let(
                _extract_context(matches, gaps, index),
                lambda context: _score_match(recognizer, context),
            )
            fields = F.struct(
                F.lit(recognizer.kind), end - F.length(matches[index]), end, score
            )
            return F.when(recognizer.confirm(matches[index]), fields)

        ends = prefix_scan(
            F.transform(
                matches, lambda match, index: F.length(gaps[index]) + F.length(match)
            ),
            operator.add,
        )
        return F.filter(
            F.transform(ends, build_span), lambda span: span.isNotNull()
        ).cast(_SPANS_TYPE)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _extract_context(matches: Column, gaps: Column, index: Column) -> Column:
    """Build a match's context from adjacent gaps and matches, since a substring would scan from the start of the text.

    Each gap and match pair has at least one character, so CONTEXT_CHARS pairs per side are enough.
    """

    def concat_segments(start: Column, count: Column) -> Column:
        slices = (F.slice(segments, start + 1, count) for segments in (gaps, matches))
        return F.array_join(
            F.zip_with(*slices, lambda gap, match: F.concat_ws("", gap, match)), ""
        )

    window_size = F.lit(CONTEXT_CHARS)
    n_preceding = F.least(index, window_size)
    before = F.concat(concat_segments(index - n_preceding, n_preceding), gaps[index])
    after = concat_segments(index + 1, window_size)
    return F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        alternation = "|".join(map(re.escape, words))
        return (
            context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast("int")
            if words
            else F.lit(0)
        )

    adjustment = CONTEXT_BOOST * contains_any(
        recognizer.context
    ) - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.least(recognizer.score + adjustment, F.lit(100))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slices a character array, since each substring would rescan the text."""

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"),
            -span.end,
            span.end.alias("end"),
            span.kind.alias("kind"),
        )

    def build_masked_text(
        chars: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            placeholder = F.format_string("<%s>", F.upper(span["kind"]))
            return F.when(
                span["start"] >= max_ends[index],
                F.concat(slice_text(max_ends[index], span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0)
        return let(
            max_ends,
            lambda ends: let(
                F.split(text, ""),
                lambda chars: build_masked_text(chars, sorted_spans, ends),
            ),
        )

    return let(F.sort_array(F.transform(spans, to_sort_key)), mask_sorted_spans)
