"""Column expressions shared by the readers and operators."""

from plexus.functions.text import (WHITE_SPACE_CLASS, first_byte_is_hash, is_empty_bytes,
                                   line_tokens, utf8_text, valid_utf8)

__all__ = ["WHITE_SPACE_CLASS", "first_byte_is_hash", "is_empty_bytes", "line_tokens",
           "utf8_text", "valid_utf8"]
