"""Unicode profiling and byte-order sorting of prose lines.

Spark strings are UTF-8 and compare by unsigned bytes, which is also code point order; Java
and JavaScript measure strings in UTF-16 code units. These jobs report every line in all three
units so that positions can be exchanged with either world.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.text import code_points, utf8_bytes, utf16_units
from lineworks.operators.ranking import global_row_number
from lineworks.sources.tables import lines, raw_lines, unique_lines
from lineworks.plans import sql_views as views

PROSE = "prose_lines"
NEEDLE = "é"  # LATIN SMALL LETTER E WITH ACUTE, as one code point


def text_lengths_of(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("file_id", "offset")) -> DataFrame:
    """``code_points``, ``utf16_units`` and ``utf8_bytes`` of each value."""
    c = F.col(col)
    return df.select(*keep, code_points(c).alias("code_points"), utf16_units(c).alias("utf16_units"), utf8_bytes(c).alias("utf8_bytes"))


def text_offsets_of(df: DataFrame, needle: str, col: str = "line", keep: tuple[str, ...] = ("file_id", "offset")) -> DataFrame:
    """Zero-based position of the first ``needle`` in code points, UTF-16 units and UTF-8 bytes; -1 when absent.

    The needle matches by exact code points: a decomposed 'e' + U+0301 does not match U+00E9.
    A needle holding half of a surrogate pair cannot be searched for in UTF-8 text and is refused.
    """
    if any(0xD800 <= ord(ch) <= 0xDFFF for ch in needle):
        raise ValueError("needle holds a lone surrogate, which has no UTF-8 form")
    pos = F.instr(F.col(col), needle)
    before = F.substring(F.col(col), F.lit(1), pos - 1)
    found = pos > 0
    minus = F.lit(-1)
    return df.select(
        *keep,
        F.when(found, (pos - 1).cast("int")).otherwise(minus).alias("code_points"),
        F.when(found, utf16_units(before)).otherwise(minus).alias("utf16_units"),
        F.when(found, utf8_bytes(before)).otherwise(minus).alias("utf8_bytes"),
    )


def text_lengths(spark: SparkSession, base: str) -> DataFrame:
    """``file_id``, ``offset``, ``code_points``, ``utf16_units``, ``utf8_bytes`` per prose line."""
    return unique_lines(text_lengths_of(raw_lines(spark, base, PROSE)))


def text_offsets(spark: SparkSession, base: str, needle: str = NEEDLE) -> DataFrame:
    """``file_id``, ``offset`` and the needle's first position in three units, per prose line."""
    return unique_lines(text_offsets_of(raw_lines(spark, base, PROSE), needle))


def sorted_lines(spark: SparkSession, base: str) -> DataFrame:
    """``position`` 1..N and ``line``: all prose lines in unsigned UTF-8 byte order."""
    return global_row_number(lines(spark, base, PROSE).select("line"), ["line"], "position").select("position", "line")


# Reference SQL (DuckDB): what the jobs above return, stated over the raw tables.

TEXT_LENGTHS_SQL = (
    f"SELECT file_id, \"offset\", length(line)::INTEGER AS code_points, "
    f"(length(line) + {views.SUPPLEMENTARY.format(c='line')})::INTEGER AS utf16_units, strlen(line)::INTEGER AS utf8_bytes FROM ({views.PROSE})"
)

TEXT_OFFSETS_SQL = (
    f"SELECT file_id, \"offset\", coalesce(length(p), -1)::INTEGER AS code_points, "
    f"coalesce(length(p) + {views.SUPPLEMENTARY.format(c='p')}, -1)::INTEGER AS utf16_units, coalesce(strlen(p), -1)::INTEGER AS utf8_bytes "
    f"FROM (SELECT file_id, \"offset\", CASE WHEN contains(line, 'é') THEN split_part(line, 'é', 1) END AS p FROM ({views.PROSE}))"
)

SORTED_LINES_SQL = f"SELECT row_number() OVER (ORDER BY line)::BIGINT AS position, line FROM ({views.PROSE})"
