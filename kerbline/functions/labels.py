"""Parse offence labels from a record's serialized label list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long input.
_QUOTED_STRING_PATTERN = r"""(?s:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_LABEL_LIST_PATTERN = rf"\A\s*+(?:\[\s*+{_QUOTED_STRING_PATTERN}(?:\s*+,\s*+{_QUOTED_STRING_PATTERN})*+\s*+\]|{_QUOTED_STRING_PATTERN})\s*+\z"
_ESCAPE_OR_BACKSLASH_PATTERN = r"""(\\["'\\/bfnrt]|\\u\p{XDigit}{4})|(\\)"""
_QUOTED_CONTENT_PATTERN = r"""(?s)(["'])(.*?)\1"""


def parse_labels(text_col: str) -> Column:
    """Parse `["A", 'B']` or a single `"A"` into labels, preserving order. Return an empty array for other input.

    JSON escapes and escaped apostrophes are decoded; any other escape is left unchanged. Input without
    a backslash, by far the most common case, skips the JSON parser.
    """
    raw = F.col(text_col)
    extracted = F.regexp_extract_all(raw, F.lit(_QUOTED_CONTENT_PATTERN), 2)
    quoted_items = F.array_join(
        F.regexp_extract_all(raw, F.lit(_QUOTED_STRING_PATTERN), 0), ","
    )
    json_array = F.format_string(
        "[%s]", F.regexp_replace(quoted_items, _ESCAPE_OR_BACKSLASH_PATTERN, "$1$2$2")
    )
    unescaped = F.from_json(
        json_array, "array<string>", {"allowUnquotedControlChars": "true"}
    )
    labels = F.when(raw.contains("\\"), unescaped).otherwise(extracted)
    return F.coalesce(F.when(raw.rlike(_LABEL_LIST_PATTERN), labels), F.array())
