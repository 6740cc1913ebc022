"""Mine hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Every anchor is compared with all rows, without scoring all of them. Anchors of one label form a spanning
tree that starts at the zero vector and joins near anchors. If an anchor lies at distance d from its
parent, a row with norm n scores at most d * n more or less with it than with the parent. Only rows whose
bounds reach into the window of scores that the anchor still asks for are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.texts import pa_schema
from courtline.llm.vectors import block_columns, is_whole, vector_blocks

#: Anchors that the executors hold at once, about; a table with more of them is read more often.
ANCHORS_AT_ONCE = 4096
FOUND = "anchor long, id long, score long"
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


class Tree:
    """The minimum spanning tree of some anchors and the zero vector, parents before children."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        distance, parent = np.linalg.norm(self.vectors, axis=1), np.full(len(vectors), -1)
        waiting = np.ones(len(vectors), bool)
        self.order: list[tuple[int, int, float]] = []  # anchor, its parent (-1: zero), distance
        for _ in range(len(vectors)):
            new = int(np.where(waiting, distance, np.inf).argmin())
            self.order.append((new, int(parent[new]), float(distance[new])))
            waiting[new] = False
            apart = np.linalg.norm(self.vectors - self.vectors[new], axis=1)
            nearer = waiting & (apart < distance)
            distance[nearer], parent[nearer] = apart[nearer], new
        self.children = np.bincount(parent + 1, minlength=len(vectors) + 1)[1:]

    def scores(self, rows: np.ndarray, window: Callable[[int], tuple[float, float]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor: the rows that may score within its window, and their exact scores.

        An anchor's scores and bounds are kept until its last child has used them.
        """
        values = rows.astype(np.float64)
        norms = np.linalg.norm(values, axis=1)
        known = {-1: (np.zeros(len(rows)), np.zeros(len(rows)))}
        left = self.children.copy()
        for anchor, parent, distance in self.order:
            score, spread = known[parent]
            spread = spread + distance * norms * (1 + 1e-9) + 1e-6
            low, high = window(anchor)
            near = np.flatnonzero((score + spread >= low) & (score - spread <= high))
            exact = (values @ self.vectors[anchor])[near] if 4 * len(near) > len(rows) else values[near] @ self.vectors[anchor]
            if left[anchor]:
                score = score.copy()
                score[near], spread[near] = exact, 0
                known[anchor] = score, spread
            if parent >= 0:
                left[parent] -= 1
                if not left[parent]:
                    del known[parent]
            yield anchor, near, exact.astype(np.int64)


def best(score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, highest first; ties go to the smaller id."""
    if len(score) > 4 * n:
        worst = np.partition(score, len(score) - n)[len(score) - n]
        some = np.flatnonzero(score >= worst)
        return some[np.lexsort((ids[some], -score[some]))[:n]]
    return np.lexsort((ids, -score))[:n]


class Found:
    """The best rows so far for each of an anchor's windows, each at most `most` scores from `high` down to `low`."""

    def __init__(self, windows: list[tuple[float, float]], most: int):
        self.windows, self.most = windows, most
        self.ids = [np.empty(0, np.int64) for _ in windows]
        self.score = [np.empty(0, np.int64) for _ in windows]

    def range(self) -> tuple[float, float]:
        """Scores that could still change what was found."""
        lows = [max(low, score[-1]) if len(score) == self.most else low for (low, _), score in zip(self.windows, self.score)]
        return min(lows, default=np.inf), max((high for _, high in self.windows), default=-np.inf)

    def add(self, ids: np.ndarray, score: np.ndarray) -> None:
        for i, (low, high) in enumerate(self.windows):
            inside = (score >= low) & (score <= high)
            all_ids, all_scores = np.append(self.ids[i], ids[inside]), np.append(self.score[i], score[inside])
            kept = best(all_scores, all_ids, self.most)
            self.ids[i], self.score[i] = all_ids[kept], all_scores[kept]


def _search(blocks: DataFrame, anchors: list[tuple], windows: dict[int, list[tuple[float, float]]], most: int, same: bool) -> DataFrame:
    """`FOUND`, for each task the best rows in each anchor's windows, of the anchor's label or of all others.

    `anchors` has id, label and scaled vector; rows of `windows` belong to the anchor at that place.
    """
    ids = np.array([a[0] for a in anchors])
    labels = np.array([a[1] for a in anchors])
    members = {int(label): np.flatnonzero(labels == label) for label in np.unique(labels)}
    trees = {label: Tree(np.array([anchors[i][2] for i in of])) for label, of in members.items()}
    fields = pa_schema(FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {i: Found(windows.get(i, []), most) for i in range(len(ids))}
        for row_ids, row_labels, vectors in block_columns(batches):
            row_ids, row_labels = row_ids.to_numpy(), row_labels.to_numpy()
            for label, of in members.items():
                asked = np.flatnonzero((row_labels == label) == same)
                for anchor, near, score in trees[label].scores(vectors[asked], lambda i: found[of[i]].range()):
                    place, at = of[anchor], asked[near]
                    other = row_ids[at] != ids[place]
                    found[place].add(row_ids[at][other], score[other])
        for place, one in found.items():
            hits = sorted({(int(i), int(s)) for i, s in zip(np.concatenate([*one.ids, []]), np.concatenate([*one.score, []]))})
            if hits:
                columns = [[int(ids[place])] * len(hits), *map(list, zip(*hits))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    # Every task answers for each anchor: as many tasks as cores keep the answers few.
    return blocks.coalesce(blocks.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, FOUND)


def mine_hard_negatives(rows: DataFrame, is_anchor: Callable[[Column], Column], vector: str = "embedding", ident: str = "vec_id",
                        label: str = "label", positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score just below the positive.

    Returns `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`, `positive_score`, `negative_score`.
    Scores are inner products of vectors whose components count as floor(scale * x); higher ones come
    first, ties by smaller id. Anchors are the rows whose id `is_anchor` holds for. An anchor's positives
    are its first `positives` other rows of the same label; its negatives score at most as high as the
    positive and at least `least_percent` of that. Rows without a label or a whole vector take no part. Labels
    are whole numbers. Of rows with the same id, each counts for itself, but none is another's positive; an
    empty table gives no rows. Scores stay under 2**53 in size.
    """
    spark = rows.sparkSession
    whole = rows.filter(rows[label].isNotNull() & rows[ident].isNotNull() & is_whole(rows[vector]))
    blocks = vector_blocks(whole, vector, scale, ident, label).persist()
    asked = (whole.filter(is_anchor(whole[ident]))
             .select(whole[ident].cast("long").alias("id"), whole[label].cast("long").alias("label"), whole[vector].alias("vector")))
    groups = asked.count() // ANCHORS_AT_ONCE + 1
    results = []
    try:
        for group in range(groups):
            anchors = [(r["id"], r["label"], np.floor(np.array(r["vector"], np.float64) * scale))
                       for r in asked.filter(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).distinct().collect()]
            results.append(_mine(blocks, anchors, positives, negatives, least_percent))
    finally:
        blocks.unpersist()
    return reduce(DataFrame.unionAll, [r for r in results if r], spark.createDataFrame([], RESULT))


def _mine(blocks: DataFrame, anchors: list[tuple], positives: int, negatives: int, least_percent: int) -> DataFrame | None:
    if not anchors:
        return None
    any_score = {i: [(-np.inf, np.inf)] for i in range(len(anchors))}
    order = [F.col("score").desc(), F.col("id")]
    ranked = F.row_number().over(Window.partitionBy("anchor").orderBy(*order))
    known = (_search(blocks, anchors, any_score, positives, True).distinct()
             .withColumn("rank", ranked).filter(F.col("rank") <= positives)
             .select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))).checkpoint()
    scores: dict[int, list[int]] = {}
    for row in known.collect():
        scores.setdefault(row["anchor"], []).append(row["positive_score"])
    windows = {i: [(least_percent * s / 100, s) for s in sorted(set(scores.get(a[0], []))) if s >= 0] for i, a in enumerate(anchors)}
    near = _search(blocks, anchors, windows, negatives, False).distinct()
    fits = ((F.col("score") <= F.col("positive_score"))
            & (100 * F.col("score") >= least_percent * F.col("positive_score")))
    of_positive = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(*order))
    return (known.join(near, "anchor").filter(fits).withColumn("rank", of_positive).filter(F.col("rank") <= negatives)
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                    F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))).checkpoint()
