"""Record preparation: tokenizing, validated integer and score parsing, pair splitting, routing.

Each parser comes with its complement (the rows it does not keep), so that loads can
quarantine bad input instead of failing the whole job on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.functions.text import field_split, int_or_null, words


def tokenize(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns and ``word``. Blank text gives no rows."""
    return df.select(*keep, F.explode(words(col)).alias("word"))


def tokenize_with_position(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Like ``tokenize`` with ``position``: 0 for a line's first word, then 1, 2, ..."""
    return df.select(*keep, F.posexplode(words(col)).alias("position", "word"))


def parse_ints(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose text is a valid 32-bit integer, with ``value`` (int).

    Valid: an optional sign, then ASCII digits only, nothing before or after, in range.
    '+5' is 5, '-0' is 0, '007' is 7.
    """
    return df.select(*keep, int_or_null(col).alias("value")).filter(F.col("value").isNotNull())


def int_rejects(df: DataFrame, col: str = "line") -> DataFrame:
    """The rows ``parse_ints`` does not keep, unchanged."""
    return df.filter(int_or_null(col).isNull())


def _score_fields(col: str):
    tokens = words(col)
    return tokens, F.get(tokens, 0), int_or_null(F.get(tokens, 1))


def parse_scores(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Valid score lines as ``name`` and ``score``.

    A line is split into words; it is valid when it has at least two and the second is a valid
    integer. The first word is the name; further words are ignored. Empty lines are skipped.
    """
    _, name, score = _score_fields(col)
    return df.select(*keep, name.alias("name"), score.alias("score")).filter(F.col("score").isNotNull())


def score_rejects(df: DataFrame, col: str = "line") -> DataFrame:
    """Non-empty lines that ``parse_scores`` does not keep, unchanged."""
    _, _, score = _score_fields(col)
    return df.filter((F.col(col) != "") & score.isNull())


def parse_pairs(df: DataFrame, col: str = "line", names: tuple[str, str] = ("a", "b"), keep: Sequence[str] = ()) -> DataFrame:
    """Lines that split into exactly two fields on single spaces, trailing spaces ignored."""
    fields = field_split(col)
    return (
        df.select(*keep, fields.alias("_f"))
        .filter(F.size("_f") == 2)
        .select(*keep, F.col("_f")[0].alias(names[0]), F.col("_f")[1].alias(names[1]))
    )


def pair_rejects(df: DataFrame, col: str = "line") -> DataFrame:
    """Rows ``parse_pairs`` does not keep (a null text is not kept, so it is here)."""
    return df.filter(~F.coalesce(F.size(field_split(col)) == 2, F.lit(False)))


def drop_header_rows(df: DataFrame, col: str, marker: str) -> DataFrame:
    """Drops every row whose ``col`` equals ``marker``, wherever it occurs."""
    return df.filter(F.col(col) != marker)


def drop_lines_containing(df: DataFrame, col: str, markers: Sequence[str]) -> DataFrame:
    """Drops every row whose text contains any marker (case-sensitive)."""
    cond = F.lit(True)
    for m in markers:
        cond = cond & ~F.col(col).contains(m)
    return df.filter(cond)


def route_records(df: DataFrame, a: str = "a", b: str = "b", keep: Sequence[str] = ()) -> DataFrame:
    """Separates a mixed two-table feed by content.

    When ``a`` holds any character outside 0-9 the row is a ``left`` record (name ``a``, key
    ``b``); otherwise (all digits, or empty) it is a ``right`` record (key ``a``, name ``b``).
    """
    left = F.col(a).rlike("[^0-9]")
    return df.select(
        *keep,
        F.when(left, F.lit("left")).otherwise(F.lit("right")).alias("side"),
        F.when(left, F.col(b)).otherwise(F.col(a)).alias("key"),
        F.when(left, F.col(a)).otherwise(F.col(b)).alias("name"),
    )
