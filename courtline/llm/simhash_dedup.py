"""Near-duplicates by SimHash fingerprints, found by hashing balls that meet in the middle.

Two fingerprints within `distance` bits have a 64-bit value between them that is within half of
that from each. So every distinct fingerprint emits all values ("variants") within half the
distance, and fingerprints that share a variant are linked. That takes no pairwise comparison and
loses no link.

A fingerprint has 2,081 variants at two bits. They are shuffled by their first bits only: one row
goes to each prefix that some variants have, and the receiving task writes out their other bits.
That moves tens of rows for each fingerprint instead of thousands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.texts import map_texts, text_or_empty, words

SEED = 42
#: Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16
#: Fingerprints that a prefix should have at most, and the prefix lengths to choose from.
PREFIX_ROWS = 1500
PREFIX_BITS = range(8, 33, 3)
#: Variants that a task sorts at once. Each takes some 60 bytes meanwhile.
VARIANTS_AT_ONCE = 500_000


def simhash(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash over hashed word shingles, repeats included.

    A bit is set if it is set in more than half of the hashes. A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    tokens = words(text)
    if not tokens:
        return 0
    starts = range(max(1, len(tokens) - shingle + 1))
    count = np.zeros(64, np.int64)
    for first in range(0, len(starts), HASHES_AT_ONCE):
        part = tokens[first:first + HASHES_AT_ONCE + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(tokens) >= shingle else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], "<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(count * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """`doc_id`, `text_hash`, `fingerprint` (the 64 bits as a long) of every row."""

    def run(block: pa.RecordBatch) -> dict:
        prints = np.array([simhash(t, shingle) for t in block.column("text").to_pylist()], np.uint64)
        return {"doc_id": block.column("doc_id"), "text_hash": block.column("text_hash"),
                "fingerprint": prints.view(np.int64)}

    return map_texts(docs, run, "doc_id long, text_hash long, fingerprint long",
                     docs["doc_id"].cast("long").alias("doc_id"), text_hash(docs))


def text_hash(docs: DataFrame) -> Column:
    return F.xxhash64(text_or_empty(docs)).alias("text_hash")


def deal(values: np.ndarray, left: np.ndarray, start: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ways to flip at most `left` of the `bits` bits from `start` on (0 is the highest bit).

    Returns the row each way belongs to, the flipped values of those bits as they stand in the
    word, and the number of flips that remain for the bits below. `left` is at most 2.
    """
    window = np.uint64(((1 << bits) - 1) << (64 - start - bits))
    one = np.uint64(1) << np.arange(64 - start - bits, 64 - start, dtype=np.uint64)
    i, j = np.triu_indices(bits, 1)
    rows, keys, rest = [], [], []
    for flips, masks in enumerate((np.zeros(1, np.uint64), one, one[i] | one[j])):
        who = np.flatnonzero(left >= flips)
        rows.append(np.repeat(who, len(masks)))
        keys.append(((values[who, None] & window) ^ masks).ravel())
        rest.append(np.repeat(left[who] - flips, len(masks)))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(rest)


def colliding(values: np.ndarray, left: np.ndarray, start: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of fingerprints that share a variant in the bits from `start` on.

    Of the fingerprints at one variant, each is paired with the first only: all of them are
    within the distance of one another, so that keeps them together. Where there are too many
    variants to sort at once, they are parted by their next bits.
    """
    below = 64 - start
    amount = np.array([1, 1 + below, 1 + below + below * (below - 1) // 2])[left].sum()
    if len(values) < 2:
        return
    if amount > VARIANTS_AT_ONCE and below > 4:
        rows, keys, rest = deal(values, left, start, 4)
        for key in np.unique(keys):
            here = keys == key
            yield from colliding(values[rows[here]], rest[here], start + 4)
        return
    rows, keys, _ = deal(values, left, start, below)
    ordered = np.sort(keys)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return
    at = np.minimum(np.searchsorted(shared, keys), len(shared) - 1)
    hit = shared[at] == keys
    at, found = at[hit], values[rows[hit]]
    order = np.lexsort((found, at))
    at, found = at[order], found[order]
    heads = found[np.searchsorted(at, at)]
    apart = heads != found
    yield heads[apart], found[apart]


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """`a`, `b`: links between distinct fingerprints (`fingerprint`) at most `distance` bits apart.

    Not every such pair is returned, but every such pair is connected by those that are.
    """
    if not 0 <= distance <= 4:
        raise ValueError("distance must be 0 to 4")
    radius = (distance + 1) // 2
    for bits in PREFIX_BITS:
        hottest = (prints.groupBy(F.shiftrightunsigned("fingerprint", 64 - bits)).count().agg(F.max("count")).first()[0])
        if (hottest or 0) <= PREFIX_ROWS:
            break

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            rows, keys, rest = deal(values, np.full(len(values), radius), 0, bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(values[rows].view(np.int64)), pa.array(rest.astype(np.int8))],
                ["prefix", "fingerprint", "remaining"])

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        values = group["fingerprint"].to_numpy().view(np.uint64)
        found = list(colliding(values, group["remaining"].to_numpy().astype(np.int64), bits))
        a, b = (np.concatenate([x[i] for x in found]) if found else np.empty(0, np.uint64) for i in (0, 1))
        near = np.bitwise_count(a ^ b) <= distance
        return pd.DataFrame({"a": a[near].view(np.int64), "b": b[near].view(np.int64)}).drop_duplicates()

    return (prints.select("fingerprint").mapInArrow(emit, "prefix long, fingerprint long, remaining byte")
            .groupBy("prefix").applyInPandas(meet, "a long, b long").distinct())


def _groups(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The rows of `fingerprints` with `group`, a fingerprint that stands for the row's component."""
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.select("fingerprint").distinct().checkpoint()
    member = connected_components(links(distinct, distance)).select(F.col("node").alias("fingerprint"), "component")
    named = distinct.join(member, "fingerprint", "left")
    return prints.join(named, "fingerprint").withColumn("group", F.coalesce("component", "fingerprint")).drop("component")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per input row: `doc_id`, `fingerprint` (long), `component_id`.

    Documents are linked when their fingerprints differ in at most `distance` bits;
    `component_id` is the smallest id that links reach, the document's own included (null if all
    of them are null). Null and empty texts and texts of white space have fingerprint 0 and are
    linked like any other. An empty table gives no rows.
    """
    rows = _groups(docs, shingle, distance).checkpoint()
    ids = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(ids, "group").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The row with the smallest id of each component, with all its columns unchanged.

    A null id comes last; rows that repeat with their id and text count as one.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))).alias("first")
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    kept = (_groups(docs, shingle, distance).groupBy("group").agg(first).select("first.*").select(id_hash, "text_hash"))
    rows = (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text_hash(docs),
                        docs["doc_id"].cast("long").alias("doc_id")).select("row", id_hash, "text_hash"))
    nth = F.row_number().over(Window.partitionBy("id_hash", "text_hash").orderBy("id_hash"))
    return rows.join(kept, ["id_hash", "text_hash"], "left_semi").withColumn("nth", nth).filter("nth = 1").select("row.*")
