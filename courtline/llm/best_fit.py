"""Pack documents into as few fixed windows of tokens as best fit can, cutting only those longer than a window.

Documents are sorted by length and sequences by the gap they have left. Round by round, from the
longest length down, all documents of one length are matched at once: each takes the smallest gap that
holds it. Documents of one length fit the same gaps, so their rank decides which of them gets which;
the gaps shrink, and the next length follows. A length is at most the window, so the matching needs only
the number of documents of each length, however many there are. Spark counts them, ranks the documents
within their length, and puts each in the place of its rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.packing import END, word_ids
from courtline.llm.texts import map_texts, pa_schema
from courtline.operators.splits import ordered_positions

PIECES = "row long, doc_id long, piece int, start long, length int, ids_crc32 long, ids array<int>"


def match_lengths(counts: dict[int, int], window: int) -> np.ndarray:
    """Best fit from the longest to the shortest: places for `counts[length]` documents of each length.

    Each row stands for consecutive ranks of one length: (length, first rank, first sequence, offset,
    documents in each sequence). Sequences from the first on take so many documents each, side by
    side. There are at most some 30 rows for each length: a gap that took all it holds of one length
    is less than half as large, and at most two gaps of a length are left partly filled.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by size: first sequence, how many
    sizes: list[int] = []
    places, opened = [], 0

    def leave(size: int, first: int, many: int) -> None:
        if size and many:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):  # no gap is large enough: open sequences for all that are left
                many = -(-left // (window // length))
                leave(window, opened, many)
                opened += many
            size = sizes[at]
            first, many = gaps[size].pop()
            if not gaps[size]:
                del sizes[at]
            each = size // length
            placed = min(left, many * each)
            full, rest = divmod(placed, each)
            places.append((length, rank, first, window - size, each))
            leave(size - each * length, first, full)
            leave(size - rest * length, first + full, int(rest > 0))
            leave(size, first + full + (rest > 0), many - full - (rest > 0))
            rank, left = rank + placed, left - placed
    return np.array(places, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int, with_ids: bool) -> DataFrame:
    """The ids of each text and a closing 1, cut after every `window` of them; `row` numbers the pieces."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    end = np.array([END], "<u4").tobytes()
    names = [c.split()[0] for c in PIECES.split(", ")][1:]

    def run(block: pa.RecordBatch) -> dict:
        words, rows = word_ids(tokenizer), []
        for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
            ids = words.encode(text.decode()) + end
            for piece, start in enumerate(range(0, len(ids), 4 * window)):
                part = ids[start:start + 4 * window]
                rows.append((doc_id, piece, start // 4, len(part) // 4, crc32(part),
                             np.frombuffer(part, "<i4") if with_ids else None))
        return dict(zip(names, map(list, zip(*rows))))

    found = map_texts(docs, run, PIECES.removeprefix("row long, "), docs["doc_id"].cast("long").alias("doc_id"))
    return found.withColumn("row", F.monotonically_increasing_id())


def pack_best_fit(docs: DataFrame, tokenizer_path: str, window: int = 4096, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`,
    `offset` (in the sequence, without gaps) and, if asked for, `ids`.

    A document's ids are its text's and a closing 1. Only documents longer than `window` are cut. Null and
    empty texts have that one id. Repeated rows are packed each for itself; an empty table gives no rows.
    """
    # Written once: ranks must not change if a lost executor's pieces are read again.
    pieces = token_pieces(docs, tokenizer_path, window, with_ids).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = match_lengths(counts, window)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    key = places[:, 0] << 48 | places[:, 1]
    columns = [c for c in pieces.columns if c not in ("row", "ids" if not with_ids else "")]
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in columns) + ", sequence_id long, offset long"
    fields = pa_schema(schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "rank"))
            _, before, sequence, offset, each = places[np.searchsorted(key, length << 48 | rank, "right") - 1].T
            more, nth = np.divmod(rank - before, each) if len(rank) else (rank, rank)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sequence + more),
                                              pa.array(offset + nth * length)], schema=fields)

    # Ranks count on from one of Spark's partitions to the next, so a very common length is not ranked in one task.
    ranked = ordered_positions(pieces, F.shiftright("row", 33), F.lit(0), ["row"], by=["length"], out="rank")
    placed = ranked.select(*columns, (F.col("rank") - 1).alias("rank")).mapInArrow(place, schema)
    return placed.withColumn("length", F.col("length").cast("long"))
