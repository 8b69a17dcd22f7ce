"""Mines hard negatives: vectors of another label that score almost as high as an anchor's true matches.

Scores are exact inner products of integer vectors, worked out by the method of the Four Russians. For every
eight dimensions of an anchor, a table holds the sums of all 256 subsets of its components. A candidate's
components are taken apart into bit planes, eight dimensions to a byte. Each byte picks one sum from a
table, and the sums of a plane are shifted by its place and added up.

Anchors are scored against all vectors, as the task asks for. Both are dealt into cells of a grid with a
bounded number of rows each. The first pass finds each anchor's positives, the second, with their scores
known, its negatives. A cell passes on only as many rows for an anchor as the result can hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.workers import send_library
from lineworks.session import scratch_path

# Most anchors and candidates in one cell of the grid, on average.
CELL_ANCHORS = 1 << 14
CELL_CANDIDATES = 1 << 17
# Scores that a task holds at once.
SCORES = 1 << 22
# Components beyond this are cut down to it, which keeps every score within 64 bits.
MOST = 1 << 24


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    number = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(MOST))), F.lit(-float(MOST)))).cast("int")
    return F.when(usable, F.transform(vector, number))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = np.asarray(lists.flatten())
    return rows


def bit_planes(candidates: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Bytes by (plane, group of eight dimensions, candidate) and the weight of each plane; the last one is the sign's."""
    bits = int(np.abs(candidates).max(initial=0)).bit_length()
    planes = [np.packbits((candidates >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(bits + 1)]
    return np.ascontiguousarray(np.stack(planes)), [1 << b for b in range(bits)] + [-(1 << bits)]


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """By (group of eight dimensions, subset, anchor) the sum of the components in the subset."""
    groups = anchors.reshape(len(anchors), -1, 8)
    sums = np.zeros((groups.shape[1], 256, len(anchors)), np.int64)
    for d in range(8):
        sums[:, 1 << d : 2 << d] = sums[:, : 1 << d] + groups[:, :, d].T[:, None]
    return sums


def inner_products(anchors: np.ndarray, planes: np.ndarray, weights: list[int]) -> np.ndarray:
    """Scores by (candidate, anchor)."""
    tables = subset_sums(anchors)
    # Sums of half the size take half the time to look up.
    if int(np.abs(tables).max(initial=0)) * len(tables) * abs(weights[-1]) * 2 < 1 << 31:
        tables = tables.astype(np.int32)
    total = np.zeros((planes.shape[2], len(anchors)), tables.dtype)
    for plane, weight in zip(planes, weights):
        part = np.zeros_like(total)
        for table, subsets in zip(tables, plane):
            part += table[subsets]
        total += part * tables.dtype.type(weight)
    return total


def highest(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Those ``k`` of ``rows`` that score highest, equal ones in the order of the rows."""
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
    return rows[np.argsort(-scores[rows], kind="stable")[:k]]


def score_blocks(anchors: np.ndarray, candidates: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """First anchor, first candidate and scores by (anchor, candidate) for each block of both."""
    if not len(anchors) or not len(candidates):
        return
    planes, weights = bit_planes(candidates)
    columns = min(len(anchors), 128)
    rows = SCORES // columns
    for a in range(0, len(anchors), columns):
        for c in range(0, len(candidates), rows):
            yield a, c, np.ascontiguousarray(inner_products(anchors[a : a + columns], planes[:, :, c : c + rows], weights).T)


def _cell(anchors: pa.Table, candidates: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Vectors of both sides, padded to whole groups of eight dimensions, and the candidates by label and identifier."""
    candidates = candidates.sort_by([("label", "ascending"), ("id", "ascending")])
    sizes = [pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (anchors, candidates)]
    width = -(-max(sizes) // 8) * 8 or 8
    return matrix(anchors["vector"], width), matrix(candidates["vector"], width), candidates


def find_positives(anchors: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` highest other candidates of each anchor's label."""
    if not len(anchors) or not len(candidates):
        return pa.table({n: pa.array([], pa.int64()) for n in ("anchor", "id", "score")})
    anchor_rows, rows, candidates = _cell(anchors, candidates)
    labels, ids = candidates["label"].to_numpy(), candidates["id"].to_numpy()
    own_labels, own_ids = anchors["label"].to_numpy(), anchors["id"].to_numpy()
    found = []
    for label in np.unique(own_labels):
        same = np.flatnonzero(own_labels == label)
        begin, end = np.searchsorted(labels, [label, label + 1])
        for a, c, scores in score_blocks(anchor_rows[same], rows[begin:end]):
            block = ids[begin + c : begin + c + scores.shape[1]]
            for anchor, own in zip(own_ids[same[a : a + len(scores)]].tolist(), scores):
                top = highest(own, np.flatnonzero(block != anchor), k)
                found += zip([anchor] * len(top), block[top].tolist(), own[top].tolist())
    return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, names=["anchor", "id", "score"])


def find_negatives(anchors: pa.Table, candidates: pa.Table, k: int, percent: int) -> pa.Table:
    """For each anchor and place in its list of positives, the ``k`` highest candidates of other labels in the range of that positive."""
    names = ["anchor", "place", "id", "score"]
    if not len(anchors) or not len(candidates):
        return pa.table({n: pa.array([], pa.int64()) for n in names})
    anchor_rows, rows, candidates = _cell(anchors, candidates)
    order = np.argsort(candidates["id"].to_numpy(), kind="stable")
    rows, labels, ids = rows[order], candidates["label"].to_numpy()[order], candidates["id"].to_numpy()[order]
    own_labels, own_ids, positives = anchors["label"].to_pylist(), anchors["id"].to_pylist(), anchors["positive_scores"].to_pylist()
    found = []
    for a, c, scores in score_blocks(anchor_rows, rows):
        for i, own in enumerate(scores, a):
            near = np.flatnonzero((labels[c : c + len(own)] != own_labels[i]) & (own <= max(positives[i])) & (100 * own.astype(np.int64) >= percent * min(positives[i])))
            for place, limit in enumerate(positives[i]):
                top = highest(own, near[(own[near] <= limit) & (100 * own[near].astype(np.int64) >= percent * limit)], k)
                found += zip([own_ids[i]] * len(top), [place] * len(top), ids[c + top].tolist(), own[top].tolist())
    return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 4, names=names)


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 5, percent: int = 80,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Components become floor(``scale`` * x). An anchor's positives are the ``positives`` highest other
    rows of its label. For each of them come the ``negatives`` highest rows of other labels that score
    from ``percent`` % of the positive's score up to that score. Ties go to the smaller identifier.

    Rows take no part if the identifier, label, vector or a component is null or a component is not
    finite. Shorter vectors count as ending in zeros. Repeated rows count as often as they occur; of several anchors
    with one identifier the first by label and vector counts. Identifiers and labels are whole numbers.
    """
    spark = vectors.sparkSession
    send_library(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole_numbers(F.col(vector_col), scale).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    path = scratch_path(spark, "whole-number-vectors")
    rows.dropna().write.parquet(path)
    rows = spark.read.parquet(path)
    anchors = rows.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")

    n, n_anchors = rows.count(), anchors.count()
    blocks = -(-n_anchors // CELL_ANCHORS) or 1
    stripes = max(-(-n // CELL_CANDIDATES), -(-spark.sparkContext.defaultParallelism // blocks))
    spread = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    cells = ["stripe", "block"]

    def in_cells(found: Callable[[pa.Table, pa.Table], pa.Table], sides: DataFrame, schema: str) -> DataFrame:
        dealt = sides.select("*", spread("id", blocks).alias("block"), every(stripes).alias("stripe"))
        # Read anew, so that its columns differ from those of the anchors.
        candidates = spark.read.parquet(path).select("id", "label", "vector", spread("id", stripes).alias("stripe"), every(blocks).alias("block"))
        return dealt.groupBy(*cells).cogroup(candidates.groupBy(*cells)).applyInArrow(found, schema)

    matches = in_cells(lambda a, c: find_positives(a, c, positives), anchors, "anchor long, id long, score long")
    matches = _first(matches, ["anchor"], positives).groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    matches_path = scratch_path(spark, "positives")
    matches.write.parquet(matches_path)
    matches = spark.read.parquet(matches_path)
    judged = anchors.join(matches.select(F.col("anchor").alias("id"), F.col("positives.score").alias("positive_scores")), "id")
    close = in_cells(lambda a, c: find_negatives(a, c, negatives, percent), judged, "anchor long, place long, id long, score long")
    positive = F.get("positives", F.col("place").cast("int"))
    return _first(close, ["anchor", "place"], negatives).join(matches, "anchor").select(
        F.col("anchor").alias("anchor_id"), positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"), positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
