"""Column expressions shared by the operators: tokenizing, integer validation, Unicode lengths."""

from lineworks.functions.text import (
    WORD_PATTERN,
    caseless_key,
    code_points,
    field_split,
    int_or_null,
    is_valid_int,
    utf8_bytes,
    utf16_units,
    words,
)

__all__ = [
    "WORD_PATTERN",
    "caseless_key",
    "code_points",
    "field_split",
    "int_or_null",
    "is_valid_int",
    "utf8_bytes",
    "utf16_units",
    "words",
]
