"""Checksum validation as column expressions. Separators in a value are ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bomlens.llm.expressions import let, total


def digit_count(value: Column) -> Column:
    """Count the ASCII digits in a value."""
    return F.length(F.regexp_replace(value, "[^0-9]+", ""))


def passes_luhn(value: Column) -> Column:
    """Validate a card number's Luhn checksum: doubling every second digit from the right, the digit sum ends in 0."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        total(
            F.transform(
                F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), weight_digit
            )
        )
        % 10
        == 0
    )


def passes_mod97(value: Column) -> Column:
    """Validate an IBAN's mod-97 checksum.

    With the first four characters moved to the end and A-Z mapped to 10-35, the number must be 1 modulo 97.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return let(
            char_value,
            lambda n: (remainder * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )

    rotated = F.regexp_replace(
        F.regexp_replace(value, "[^0-9A-Z]+", ""), "^(.{4})(.*)$", "$2$1"
    )
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("."), 0), F.lit(0), update_remainder
        )
        == 1
    )
