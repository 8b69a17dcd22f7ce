"""Scalar text expressions, evaluated JVM-side inside whole-stage codegen, except ``caseless_key``.

A *word* is a maximal run of characters other than space, tab, LF, CR and form feed, the
delimiters of Java's default string tokenizer. Vertical tab, no-break space and ideographic
space are ordinary word characters. Words keep case, punctuation and Unicode form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are not one of the five tokenizer delimiters.
WORD_PATTERN = r"[^ \t\n\r\f]+"

# An optional sign and ASCII digits, anchored at the very start and end of the value
# (\z, unlike $, does not accept a trailing line terminator).
INT_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(c: Column | str) -> Column:
    """Array of the words of a string, in order; empty for blank text and null for null."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)


def is_valid_int(c: Column | str) -> Column:
    """True when the text is a 32-bit signed integer: sign, ASCII digits, nothing else."""
    return F.coalesce(int_or_null(c).isNotNull(), F.lit(False))


def int_or_null(c: Column | str) -> Column:
    """The 32-bit value of a valid integer text, else null. Leading zeros and '+' are accepted."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c)).cast("int")


def utf8_bytes(c: Column | str) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(c)).cast("int")


def utf16_units(c: Column | str) -> Column:
    """Length in UTF-16 code units: one per code point, two for those above U+FFFF."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def field_split(c: Column | str) -> Column:
    """Fields of a line split on every single space, after dropping trailing U+0020 spaces.

    ``rtrim`` removes only U+0020, so tabs and other blanks stay inside fields; a leading space
    gives an empty first field and a doubled space an empty middle field.
    """
    return F.split(F.rtrim(_col(c)), " ", -1)


def caseless_key(c: Column | str) -> Column:
    """A text that is equal for strings which match without regard to letter case or to composed and
    decomposed accents: Unicode's canonical caseless matching, with full case folding.

    The one expression here that runs in Python (in Arrow batches): Spark has no canonical
    decomposition, and ``lower`` keeps apart what case folding unites. Apply it to distinct values.
    """

    def fold(text: str | None) -> str | None:
        from unicodedata import normalize

        return None if text is None else normalize("NFD", normalize("NFD", text).casefold())

    return F.udf(fold, "string", useArrow=True)(_col(c))
