"""Normalization of raw cell values into grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A drawing code is "KM" followed by Unicode decimal digits.
DRAWING_CODE_PATTERN = r"KM\p{Nd}+"
# All Unicode whitespace (the highest code point is U+3000). Includes no-break spaces but not zero-width ones.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_INVISIBLE_CHAR_PATTERN = r"\p{Cf}"
_SEPARATOR_PATTERN = r"[\p{Z}\p{Cc}_-]+"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Trimming a character set costs more than all other cell cleaning combined, so it is skipped in
    the common case where the text starts and ends with a visible ASCII character.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalize_key(text: Column) -> Column:
    """Trim and uppercase a material or a critical ID."""
    return F.upper(strip(text))


def extract_component_code(text: Column) -> Column:
    """Extract the first drawing code, falling back to the normalized text before the first slash.

    The code is matched before uppercasing: "KM10G01/A" gives "KM10", but "km10g01/a" gives "KM10G01".
    This is not idempotent, as a second pass would change the latter, so components are cleaned exactly once.
    """
    code = F.regexp_substr(text, F.lit(DRAWING_CODE_PATTERN))
    return F.coalesce(code, normalize_key(F.substring_index(text, "/", 1)))


def component_match_key(component: Column) -> Column:
    """Return a cleaned component's drawing code, or else the component without separators or invisible characters."""
    return F.coalesce(
        F.regexp_substr(component, F.lit(DRAWING_CODE_PATTERN)),
        _strip_separators(component),
    )


def material_match_key(material: Column) -> Column:
    """Remove separators and invisible characters from a cleaned material, and convert commas to decimal points."""
    return F.translate(_strip_separators(material), ",", ".")


def _strip_separators(key: Column) -> Column:
    """Remove invisible characters and separators, keeping one dash between digits so 12-5 and 1-25 stay distinct."""
    hyphenated = F.regexp_replace(
        F.regexp_replace(key, _INVISIBLE_CHAR_PATTERN, ""), _SEPARATOR_PATTERN, "-"
    )
    return F.regexp_replace(hyphenated, r"(?<!\p{Nd})-|-(?!\p{Nd})", "")
