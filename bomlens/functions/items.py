"""String encodings for pairs and itemsets.

Internally, pairs are represented as two columns or a struct, so keys can contain any character. String
tokens are for display and compatibility with legacy rule tables, and can't always be decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator and parsing patterns for tokens of the form component__material or component__material__status.
TOKEN_SEPARATOR = "__"
TOKEN_COMPONENT_PATTERN = r"^([^_]+)__"
TOKEN_MATERIAL_PATTERN = r"^.*?__(.*?)$"
TOKEN_MATERIAL_STATUS_PATTERN = r"__([^_]+)__([^_]+)$"

ITEM_SEPARATOR = " | "


def encode_item(*parts: Column | str) -> Column:
    """Concatenate a component, a material and an optional status into one token."""
    return F.concat_ws(TOKEN_SEPARATOR, *parts)


def decode_item(token: Column, with_status: bool) -> dict[str, Column]:
    """Parse a token into named fields. A field is null if underscores in a key prevent it from being parsed."""

    def extract_group(pattern: str, index: int) -> Column:
        return F.when(token.rlike(pattern), F.regexp_extract(token, pattern, index))

    if not with_status:
        return {
            "component": extract_group(TOKEN_COMPONENT_PATTERN, 1),
            "material": extract_group(TOKEN_MATERIAL_PATTERN, 1),
        }
    return {
        "component": extract_group(TOKEN_COMPONENT_PATTERN, 1),
        "material": extract_group(TOKEN_MATERIAL_STATUS_PATTERN, 1),
        "status": extract_group(TOKEN_MATERIAL_STATUS_PATTERN, 2),
    }


def format_itemset(items: Column | str) -> Column:
    """Format an array of (component, material) structs as a delimited string of sorted tokens."""
    tokens = F.transform(
        items, lambda item: encode_item(item["component"], item["material"])
    )
    return F.array_join(F.sort_array(tokens), ITEM_SEPARATOR)
