"""Compress vectors into short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by k-means over whole numbers, so results are exact. Each row remembers, for each
part, how far its nearest and second nearest entry were when it last compared itself with all of them, and
in which round that was. The codebooks of all rounds are kept, so a later round knows how far each entry
really lies from where it was then, which is less than the sum of its steps. If the nearest entry cannot
have been overtaken, the part is not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.texts import pa_schema
from courtline.llm.vectors import BLOCK, block_columns, is_whole, vector_blocks

STATE = "entry binary, near binary, far binary, stamp binary, sums array<long>"
CODES = "id long, label long, code binary, error long"


@dataclass
class Bounds:
    """What a block's rows know of each of their parts; `near` and `far` are distances in round `stamp`."""

    entry: np.ndarray
    near: np.ndarray
    far: np.ndarray
    stamp: np.ndarray

    @classmethod
    def none(cls, rows: int, parts: int) -> Bounds:
        """Bounds that hold nothing: every part gets compared with all entries."""
        return cls(np.zeros((rows, parts), np.uint8), np.full((rows, parts), np.inf, np.float32),
                   np.zeros((rows, parts), np.float32), np.zeros((rows, parts), np.uint8))


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis, in whole numbers."""
    return ((parts.astype(np.int64) - entries) ** 2).sum(axis=-1)


def assign(vectors: np.ndarray, history: np.ndarray, bounds: Bounds) -> int:
    """Bring `bounds.entry` up to the newest codebooks; ties go to the lower number.

    `vectors` has the axes row, part and position, `history` round, part, entry and position. Returns how
    many parts had to be compared with all entries.
    """
    now, compared = len(history) - 1, 0
    for part in range(vectors.shape[1]):
        books, own = history[:, part], vectors[:, part]
        moved = np.sqrt(squared(books, books[-1]))  # of each round and entry: how far the entry lies from there now
        entry, stamp = bounds.entry[:, part], bounds.stamp[:, part]
        others = np.array([np.delete(moved, e, axis=1).max(axis=1, initial=0) for e in range(moved.shape[1])]).T
        near, far = bounds.near[:, part].astype(float), bounds.far[:, part].astype(float)
        # Bounds are kept in single precision; the margin makes up for it.
        least = far - others[stamp, entry] - 1e-6 * far - 1e-6
        open_ = np.flatnonzero(~(near * (1 + 1e-6) + moved[stamp, entry] < least))
        open_ = open_[np.sqrt(squared(own[open_], books[-1][entry[open_]])) >= least[open_]]
        distances = squared(own[open_, None], books[-1])
        entry[open_] = distances.argmin(axis=1)
        nearest = np.sort(distances, axis=1)
        bounds.near[open_, part] = np.sqrt(nearest[:, 0])
        bounds.far[open_, part] = np.sqrt(nearest[:, 1]) if nearest.shape[1] > 1 else np.inf
        stamp[open_] = now
        compared += len(open_)
    return compared


def _sums(vectors: np.ndarray, bounds: Bounds, entries: int) -> np.ndarray:
    """Of each part and entry: how many rows it has and their componentwise sums."""
    chosen = (bounds.entry[:, :, None] == np.arange(entries)).transpose(1, 2, 0).astype(np.float64)
    sums = chosen @ vectors.transpose(1, 0, 2).astype(np.float64)
    return np.concatenate((chosen.sum(axis=2, keepdims=True), sums), axis=2).astype(np.int64)


def learn_codes(rows: DataFrame, vector: str = "embedding", ident: str = "vec_id", label: str = "label", parts: int = 8,
                entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all whole vectors, and the codebooks (part, entry, position within the part).

    The table has `id`, `label`, `code` (a byte for each part) and `error` (squared distance to what the code
    stands for). Components count as floor(scale * x), and the codebooks start from the vectors with the
    `entries` smallest ids. Rows whose vector is null, or has a null or non-finite component, are left out.
    Repeated rows count each for itself. With fewer rows than `entries` the codebooks are as short; an empty
    table gives no codes and empty codebooks. Vectors are of one length, a multiple of `parts`; scaled
    components stay under 2**28 in size, so that squared distances fit 64 bits.
    """
    whole = rows.filter(is_whole(rows[vector]))
    first = (whole.select(whole[ident].cast("long").alias("id"), whole[vector].alias("vector"))
             .orderBy("id", "vector").limit(entries).collect())
    start = np.floor(np.array([r["vector"] for r in first], np.float64) * scale).astype(np.int64)
    if not len(first):
        return rows.sparkSession.createDataFrame([], CODES), np.empty((parts, 0, 0), np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of length {start.shape[1]} have no {parts} equal parts")
    history = start.reshape(len(first), parts, -1).transpose(1, 0, 2)[None]
    blocks = vector_blocks(rows, vector, scale, ident, label)
    held = []
    try:
        for _ in range(rounds):
            # Kept for the next round only. What is lost with an executor is computed again from the table.
            blocks = blocks.mapInArrow(_round(history), f"{BLOCK}, {STATE}").persist()
            held.append(blocks)
            sums = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").collect()
            for old in held[:-1]:
                old.unpersist()
            total = np.array([r["n"] for r in sums]).reshape(*history.shape[1:3], -1)
            count = total[..., :1]
            history = np.concatenate((history, np.where(count > 0, total[..., 1:] // np.maximum(count, 1), history[-1])[None]))
        return blocks.mapInArrow(_codes(history), CODES).checkpoint(), history[-1]
    finally:
        for old in held:
            old.unpersist()


def _with_bounds(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple]:
    for batch in batches:
        for (ids, labels, vectors), i in zip(block_columns([batch]), range(batch.num_rows)):
            bounds = Bounds.none(len(ids), parts)
            if "entry" in batch.schema.names:
                for name, empty in vars(bounds).items():
                    stored = np.frombuffer(batch.column(name)[i].as_py(), empty.dtype)
                    setattr(bounds, name, stored.reshape(empty.shape).copy())
            yield ids, labels, vectors.reshape(len(ids), parts, -1), bounds


def _round(history: np.ndarray):
    """Assign each block's parts to the newest codebooks and sum them up by entry."""
    fields = pa_schema(f"{BLOCK}, {STATE}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, vectors, bounds in _with_bounds(batches, history.shape[1]):
            assign(vectors, history, bounds)
            state = [x.tobytes() for x in (vectors, bounds.entry, bounds.near, bounds.far, bounds.stamp)]
            row = [ids, labels, *state, _sums(vectors, bounds, history.shape[2]).ravel()]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, fields)], schema=fields)

    return run


def _codes(history: np.ndarray):
    """The final code and error of every row."""
    fields = pa_schema(CODES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, vectors, bounds in _with_bounds(batches, history.shape[1]):
            assign(vectors, history, bounds)
            error = squared(vectors, history[-1][np.arange(history.shape[1]), bounds.entry]).sum(axis=1)
            code = pa.array([row.tobytes() for row in bounds.entry], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, labels, code, pa.array(error)], schema=fields)

    return run
