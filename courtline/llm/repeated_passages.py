"""Passages that several documents share, found by a sparse suffix array.

Of all suffixes of all texts only those at minimisers are kept: positions whose next words hash
lowest among their neighbours. Equal passages have equal minimisers, so any passage of the least
length keeps one. The kept suffixes are sorted by their words, which puts equal beginnings next to
each other; neighbours of different documents are compared and their match is extended to the left
and to the right.

Where many documents share a line, the one that also shares the words before it may sort far away.
So windows of the least length that neighbours leave open are hashed, and equal hashes meet. Each
window belongs to one kept suffix, its own minimiser, which is the same in every document. Only
windows that some document matches to the right and some document to the left are hashed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.texts import map_texts, pa_schema

#: Words of a suffix that neighbours share, and positions that each have a minimiser among them.
PREFIX = 30
WINDOW = 20
LEAST_WORDS = PREFIX + WINDOW
MIX = np.uint64(0x9E3779B97F4A7C15)
SUFFIXES = "prefix long, following binary, preceding binary, doc_id long, position int, windows int"
SPANS = "doc_id long, start long, end long, other_id long"
#: Word hashes that a worker remembers before it starts afresh.
REMEMBERED = 500_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of twice as many words, from those of `size` words at every position."""
    return hashes[:-size] * (MIX + np.uint64(2 * size)) + (hashes[size:] ^ hashes[size:] >> np.uint64(29))


def minimisers(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions that are kept, a hash of the `PREFIX` words from each on, and the windows each belongs to.

    Bit n of the last stands for the window of `LEAST_WORDS` words that starts n words before.
    """
    by_two = _joined(hashes, 1)
    by_four = _joined(by_two, 2)
    by_eight = _joined(by_four, 4)
    by_sixteen = _joined(by_eight, 8)
    windows = np.lib.stride_tricks.sliding_window_view(by_eight[:len(hashes) - PREFIX + 1], WINDOW)
    before = windows.argmin(axis=1)
    kept, first, count = np.unique(before + np.arange(len(windows)), return_index=True, return_counts=True)
    owned = (2 << before[first]) - (1 << before[first] - count + 1)
    prefix = by_sixteen[kept]
    for part in (by_eight[kept + 16], by_four[kept + 24], by_two[kept + 28]):
        prefix = prefix * MIX + (part ^ part >> np.uint64(31))
    return kept, prefix, owned


def suffixes(docs: DataFrame) -> DataFrame:
    """The kept suffixes of all texts, with a two-byte hash of each of the `WINDOW` words before and after."""
    seen = WordHashes()

    def run(block: pa.RecordBatch) -> dict:
        out: dict[str, list] = {name.split()[0]: [] for name in SUFFIXES.split(", ")}
        for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
            words = text.split()
            if len(words) < LEAST_WORDS:
                continue
            hashes = np.array([seen[w] for w in words], np.uint64)
            kept, prefix, owned = minimisers(hashes)
            # Short hashes of single words, from 1 on; 0 stands beyond either end of the text.
            short = np.zeros(len(words) + 2 * WINDOW, np.uint16)
            short[WINDOW:-WINDOW] = hashes % np.uint64(65535) + np.uint64(1)
            near = np.lib.stride_tricks.sliding_window_view(short, WINDOW)
            out["prefix"] += prefix.view(np.int64).tolist()
            out["preceding"] += [row.tobytes() for row in near[kept][:, ::-1]]
            out["following"] += [row.tobytes() for row in near[kept + WINDOW + PREFIX]]
            out["doc_id"] += [doc_id] * len(kept)
            out["position"] += kept.tolist()
            out["windows"] += owned.tolist()
        return out

    return map_texts(docs, run, SUFFIXES, docs["doc_id"].cast("long").alias("doc_id"))


def _equal_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from the first on are equal, row by row."""
    differ = np.concatenate(((a != b) | (a == 0), np.ones((len(a), 1), bool)), axis=1)
    return differ.argmax(axis=1)


def _others(rows: dict[str, np.ndarray], first: int, last: int) -> list[np.ndarray]:
    """The nearest rows of other documents before and after each row; -1 where the prefix differs."""
    prefix, doc = rows["prefix"], rows["doc_id"]
    starts = np.flatnonzero(np.concatenate(([True], (prefix[1:] != prefix[:-1]) | (doc[1:] != doc[:-1]))))
    run = np.searchsorted(starts, np.arange(first, last), side="right") - 1
    sides = []
    for other in (starts[run] - 1, np.append(starts, len(doc))[run + 1]):
        inside = (other >= 0) & (other < len(doc))
        same = prefix[np.where(inside, other, 0)] == prefix[first:last]
        sides.append(np.where(inside & same, other, -1))
    return sides


def _equal_beside(rows: dict[str, np.ndarray], column: str, own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Equal words of each row and its other one in a column; -1 where there is no other one."""
    equal = np.full(len(own), -1)
    there = other >= 0
    equal[there] = _equal_words(rows[column][own[there]], rows[column][other[there]])
    return equal


def _bits(windows: np.ndarray) -> np.ndarray:
    return (windows[:, None] >> np.arange(WINDOW) & 1).astype(bool)


def _matches(rows: dict[str, np.ndarray], first: int, last: int) -> dict[str, np.ndarray]:
    """Matches of the rows from `first` to `last` with their neighbours."""
    own, found = np.arange(first, last), []
    for other in _others(rows, first, last):
        left, right = (_equal_beside(rows, c, own, other) for c in ("preceding", "following"))
        long = np.flatnonzero((other >= 0) & (left + PREFIX + right >= LEAST_WORDS))
        position = rows["position"][own[long]].astype(np.int64)
        found.append((rows["doc_id"][own[long]], position - left[long], position + PREFIX + right[long], rows["doc_id"][other[long]]))
    return dict(zip(("doc_id", "start", "end", "other_id"), (np.concatenate(part) for part in zip(*found))))


def _open_windows(rows: dict[str, np.ndarray], first: int, last: int) -> dict[str, np.ndarray]:
    """The rows with windows that another document matches to the right, where neighbours leave some open."""
    own, before, prefix = np.arange(first, last), np.arange(WINDOW), rows["prefix"]
    sides = _others(rows, first, last)
    rights = [_equal_beside(rows, "following", own, other) for other in sides]
    lefts = [_equal_beside(rows, "preceding", own, other) for other in sides]
    shared = [(before <= left[:, None]) & (WINDOW - before <= right[:, None]) for left, right in zip(lefts, rights)]
    windows = _bits(rows["windows"][first:last]) & (WINDOW - before <= np.maximum(*rights)[:, None])
    # Rows of one prefix need hashes only if one of them has an open window. Those cut off here may.
    starts = np.flatnonzero(np.concatenate(([True], prefix[first + 1:last] != prefix[first:last - 1])))
    needed = np.logical_or.reduceat(windows & ~shared[0] & ~shared[1], starts)
    needed[0] |= first > 0 and prefix[first - 1] == prefix[first]
    needed[-1] |= last < len(prefix) and prefix[last] == prefix[last - 1]
    windows &= np.repeat(needed, np.diff(starts, append=len(own)), axis=0)
    # Of neighbours that all share a window the first two stand for the others: they are of two documents.
    known = sides[0] >= first
    windows &= ~(shared[0] & known[:, None] & shared[0][np.where(known, sides[0] - first, 0)])
    some = np.flatnonzero(windows.any(axis=1))
    return {c: rows[c][own[some]] for c in rows} | {"windows": windows[some] @ (1 << before)}


def _hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, 2 and more words of each row."""
    out = np.zeros((len(words), WINDOW + 1), np.uint64)
    for n in range(WINDOW):
        mixed = (out[:, n] + words[:, n] + np.uint64(1)) * MIX
        out[:, n + 1] = mixed ^ mixed >> np.uint64(29)
    return out


def _keys(rows: dict[str, np.ndarray], first: int, last: int) -> dict[str, np.ndarray]:
    """Hashes of the open windows that another document matches to the left too."""
    own = np.arange(first, last)
    left = np.maximum(*[_equal_beside(rows, "preceding", own, other) for other in _others(rows, first, last)])
    row, before = np.nonzero(_bits(rows["windows"][first:last]) & (np.arange(WINDOW) <= left[:, None]))
    row += first
    key = rows["prefix"][row].view(np.uint64)
    for column, n in (("preceding", before), ("following", WINDOW - before)):
        key = (key ^ key >> np.uint64(31)) * MIX + _hashes(rows[column][row])[np.arange(len(row)), n]
    return {"key": key.view(np.int64), "doc_id": rows["doc_id"][row], "start": rows["position"][row] - before}


def compare_neighbours(ordered: DataFrame, compare: Callable[[dict, int, int], dict], schema: str) -> DataFrame:
    """Apply `compare` to sorted suffixes, each with the nearest rows of other documents at hand."""
    fields = pa_schema(schema)

    def batch_of(columns: dict) -> pa.RecordBatch:
        arrays = []
        for field in fields:
            values = columns[field.name]
            if isinstance(values, np.ndarray) and values.ndim == 2:
                values = [row.tobytes() for row in values]
            arrays.append(pa.array(values, field.type))
        return pa.RecordBatch.from_arrays(arrays, schema=fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {c: batch.column(c) for c in batch.schema.names}
            for c in rows:
                rows[c] = (np.frombuffer(b"".join(rows[c].to_pylist()), np.uint16).reshape(-1, WINDOW)
                           if c in ("following", "preceding") else rows[c].to_numpy())
            if held:
                rows = {c: np.concatenate((held[c], rows[c])) for c in rows}
            # The last document's rows wait for what follows them; one row before them stays for comparison.
            other = np.flatnonzero((rows["prefix"] != rows["prefix"][-1]) | (rows["doc_id"] != rows["doc_id"][-1]))
            last = int(other[-1]) + 1 if len(other) else 0
            if last > first:
                yield batch_of(compare(rows, first, last))
            keep = max(0, last - 1)
            held, first = {c: rows[c][keep:] for c in rows}, max(first, last) - keep
        if held:
            yield batch_of(compare(held, first, len(held["doc_id"])))

    return ordered.mapInArrow(run, schema)


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Maximal word ranges of each document that other documents have too.

    Returns `doc_id`, `start` and `end` (words split at ASCII white space, from 0, `end` excluded),
    `n_words`, and `other_id`, a document that shares some of it. Passages have `least` words or
    more, and `least` is 50 or more. Repeats within one document do not count, nor do rows that
    repeat a document's id. Beyond a shared suffix words are compared by two-byte hashes, so one end in
    65,000 may lie too far out. Null, empty and shorter texts give no rows.
    """
    if least < LEAST_WORDS:
        raise ValueError(f"least must be at least {LEAST_WORDS}")
    ordered = (suffixes(docs.filter(docs["doc_id"].isNotNull())).repartition("prefix")
               .sortWithinPartitions("prefix", "following", "preceding", "doc_id", "position"))
    windows = compare_neighbours(ordered, _open_windows, SUFFIXES).sortWithinPartitions("prefix", "preceding", "doc_id")
    same = Window.partitionBy("key")
    low, high = F.min("doc_id").over(same), F.max("doc_id").over(same)
    met = (compare_neighbours(windows, _keys, "key long, doc_id long, start long")
           .select("doc_id", "start", (F.col("start") + LEAST_WORDS).alias("end"),
                   F.when(low < F.col("doc_id"), low).when(high > F.col("doc_id"), high).alias("other_id"))
           .filter("other_id is not null"))
    spans = compare_neighbours(ordered, _matches, SPANS).unionByName(met).groupBy("doc_id", "start").agg(
        F.max("end").alias("end"), F.min("other_id").alias("other_id"))
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")
    return (spans.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(upto))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id"))
            .withColumn("n_words", F.col("end") - F.col("start")).filter(F.col("n_words") >= least)
            .select("doc_id", "start", "end", "n_words", "other_id"))
