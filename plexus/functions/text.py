"""Expressions for raw edge-dump lines.

Lines arrive as bytes.  They are checked for UTF-8 validity, tested for the
comment marker on their *first byte* (before any stripping), and split on
runs of Unicode White_Space characters.  All of this is built-in Spark SQL,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 code points with the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad .. hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = ("[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                     "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")

# A token is a maximal run of characters outside that class.
TOKEN_PATTERN = WHITE_SPACE_CLASS.replace("[", "[^", 1) + "+"


def utf8_text(raw: Column) -> Column:
    """The bytes of ``raw`` viewed as a string, without decoding or replacement."""
    return raw.cast("string")


def valid_utf8(raw: Column) -> Column:
    """True when the line's bytes form valid UTF-8."""
    return F.is_valid_utf8(utf8_text(raw))


def is_empty_bytes(raw: Column) -> Column:
    return F.octet_length(raw) == 0


def first_byte_is_hash(raw: Column) -> Column:
    """Comment test on the first byte, before any white space is stripped."""
    return F.substring(raw, 1, 1) == F.lit(bytearray(b"#"))


def line_tokens(text: Column) -> Column:
    """Array of the white-space-separated tokens of a line (leading and trailing runs ignored)."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))
