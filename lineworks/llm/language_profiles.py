"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams in order (Cavnar and Trenkle, N-Gram-Based Text
Categorization, 1994). A text gets the language whose profile is the least out of place: the sum,
over the text's own most frequent n-grams, of how far each one's rank is from its rank in the
profile. N-grams of one to three letters are counted over words with a space on either side.

Learning sums counts over all training texts, first in each task. Only the profiles reach the
driver, a fixed number of n-grams for each language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.llm.workers import send_library

PROFILE_SIZE = 300
UNKNOWN = "und"
# Texts are worked through in pieces of this many characters, so that a long one needs little memory.
PIECE = 1 << 20
_SPACE = 1


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(text: str) -> np.ndarray:
    """The text's n-grams of one to three letters as numbers; empty without letters."""
    found = []
    for begin in range(0, len(text), PIECE):
        points = np.frombuffer(text[begin : begin + PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.concatenate(([_SPACE], np.where(_letters()[points], points, _SPACE), [_SPACE])).astype(np.int64)
        points = points[np.append(True, (points[1:] != _SPACE) | (points[:-1] != _SPACE))]
        if len(points) < 3:
            continue
        pairs = points[:-1] << 21 | points[1:]
        found += [points[points != _SPACE], pairs, pairs[:-1] << 21 | points[2:]]
    return np.concatenate(found) if found else np.empty(0, np.int64)


def ranking(grams: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; the smaller number first among equals."""
    distinct, counts = np.unique(grams, return_counts=True)
    return distinct[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def learn_profiles(docs: DataFrame, text_col: str, lang_col: str) -> dict[str, np.ndarray]:
    """Each language's profile, from the rows that name a language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting: dict[str, list[np.ndarray]] = {}
            size = 0
            for i, (lang, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                grams = ngrams(text.as_py() or "")
                waiting.setdefault(lang, []).append(grams)
                size += len(grams)
                if size > 4 * PIECE or i + 1 == batch.num_rows:
                    for name, parts in waiting.items():
                        distinct, counts = np.unique(np.concatenate(parts), return_counts=True)
                        yield pa.record_batch([pa.array([name] * len(distinct), pa.string()), pa.array(distinct), pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])
                    waiting, size = {}, 0

    send_library(docs.sparkSession)
    known = docs.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    totals = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = totals.withColumn("place", place).filter(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


class Classifier:
    """Compares texts with profiles."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.langs = sorted(profiles)
        self.known = np.unique(np.concatenate([*profiles.values(), np.array([-1])]))
        self.ranks = np.full((len(self.known), len(self.langs)), 10**6, np.int64)
        for j, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.known, profiles[lang]), j] = np.arange(len(profiles[lang]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The language and how much of the largest possible distance its profile avoids (0 to 1)."""
        own = ranking(ngrams(text or ""))
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        ranks = np.where((self.known[at] == own)[:, None], self.ranks[at], 10**6)
        out_of_place = np.minimum(np.abs(ranks - np.arange(len(own))[:, None]), PROFILE_SIZE).sum(0)
        best = int(np.argmin(out_of_place))
        return self.langs[best], 1.0 - float(out_of_place[best]) / (PROFILE_SIZE * len(own))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the identifier, ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letters gets ``und`` and 0; among equally close profiles the
    first by name wins.
    """

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(profiles)
        for batch in batches:
            langs, scores = zip(*(classifier(text.as_py()) for text in batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])

    send_library(docs.sparkSession)
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = kept.mapInArrow(classify, f"id {kept.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document of ``base``. A fifth of the documents, chosen by identifier, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = spark.read.parquet(f"{base}/documents.parquet")
    profiles = learn_profiles(docs.filter(~held_out), "text", "lang")
    return identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
