"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A text is cut into tokens: words, and single characters where a script has no spaces or a run of
characters is too long for a word. Each run of ``GRAM`` tokens gets a polynomial hash, and every window of
``WINDOW`` neighbouring hashes contributes its smallest, the rightmost one among equals. Two texts
that share a run of ``GRAM + WINDOW - 1`` tokens therefore share a hash, and positions tell where.
Everything is built-in Spark expressions on one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineworks.llm.expressions import let, neighbours

GRAM = 4  # a power of two
WINDOW = 8  # a power of two
# Scripts written without spaces: Thai to Myanmar, Khmer, Chinese and Japanese.
_UNSPACED = r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF00}-\x{FFEF}\x{20000}-\x{3FFFF}"
_LETTER = rf"[^ \t-\r{_UNSPACED}]"
# A word of up to 40 characters, or else a single character, so that no token depends on where a long run begins.
_TOKEN = rf"(?<!{_LETTER}){_LETTER}{{1,40}}+(?!{_LETTER})|[^ \t-\r]"
_MODULUS = (1 << 31) - 1
_FACTOR = 1_000_003
_LOW = (1 << 32) - 1


def fingerprint(text: Column) -> Column:
    """The selected grams in text order, as an array of structs ``hash`` and ``position`` (token number from 0).

    Null counts as empty and gives an empty array. A text with fewer than ``GRAM`` tokens is one
    gram, a text with fewer than ``WINDOW`` grams one window.
    """
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), F.lit(0))
    values = F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(_MODULUS)))

    def joined(values: Column, length: int, combine: Callable[[Column, Column, int], Column], span: int = 1) -> Column:
        """Values of runs of ``length``, from values of runs of ``span``: each step joins neighbouring runs and doubles them."""
        if span == length:
            return values
        return let(neighbours(values, span, lambda a, b: combine(a, b, span)), lambda x: joined(x, length, combine, 2 * span))

    def grams(own: Column) -> Column:
        whole = F.array(F.aggregate(own, F.lit(0).cast("long"), lambda total, x: F.pmod(total * _FACTOR + x, F.lit(_MODULUS))))
        runs = joined(own, GRAM, lambda a, b, span: F.pmod(a * pow(_FACTOR, span, _MODULUS) + b, F.lit(_MODULUS)))
        return F.when(F.size(own) >= GRAM, runs).when(F.size(own) > 0, whole).otherwise(own)

    def select(packed: Column) -> Column:
        # The hash is in the upper half and the position, counted down, in the lower: the minimum is the rightmost smallest.
        minima = joined(packed, WINDOW, lambda a, b, span: F.least(a, b))
        return F.when(F.size(packed) >= WINDOW, minima).when(F.size(packed) > 0, F.array(F.array_min(packed))).otherwise(packed)

    packed = let(values, lambda own: F.transform(grams(own), lambda h, i: F.shiftleft(h, 32).bitwiseOR(_LOW - i.cast("long"))))
    return F.transform(
        F.array_distinct(let(packed, select)),
        lambda x: F.struct(F.shiftright(x, 32).cast("int").alias("hash"), (_LOW - x.bitwiseAND(_LOW)).cast("int").alias("position")),
    )


def as_string(found: Column) -> Column:
    """A fingerprint as text: ``hash@position`` in hexadecimal, separated by spaces."""
    return F.array_join(F.transform(found, lambda x: F.concat(F.hex(x["hash"]), F.lit("@"), F.hex(x["position"]))), " ")


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes, 0 to 1; two empty fingerprints are alike."""
    return let(F.struct(F.array_distinct(a["hash"]).alias("a"), F.array_distinct(b["hash"]).alias("b")), lambda s: let(
        F.size(F.array_intersect(s["a"], s["b"])),
        lambda both: F.when(F.size(s["a"]) + F.size(s["b"]) == 0, 1.0).otherwise(both / F.greatest(F.lit(1), F.size(s["a"]) + F.size(s["b"]) - both)),
    ))
