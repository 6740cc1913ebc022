"""Document fingerprints from closed syncmers.

A text is a sequence of words. Of every run of `SPAN` words the least word hash is found; the run
is an anchor if that word stands first or last in it. Whether a run is an anchor depends on its own
words alone, so a passage keeps its anchors wherever it stands and whatever surrounds it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.texts import text_or_empty

SPAN = 5
#: Rows that neighbours are looked up among at once, and the most such parts.
PART_ROWS = 4000
MOST_PARTS = 40_000


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, also where `use` reads it for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def anchors(text: Column, span: int = SPAN) -> Column:
    """Hashes of a text's anchors in their order, as array<int>.

    A text shorter than a run is one anchor; a text without words has none.
    """
    hashes = F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def pick(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(words) - span + 1), lambda i: F.slice(words, i, span))
        closed = F.filter(runs, lambda run: F.array_min(run) == F.least(run[0], run[span - 1]))
        return (F.when(F.size(words) >= span, F.transform(closed, lambda run: F.hash(run)))
                .when(F.size(words) > 0, F.array(F.hash(words))).otherwise(F.array().cast("array<int>")))

    return _bind(hashes, pick)


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct anchors of either text that both have; 1 for two texts without any."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(either, F.lit(1)))


def as_text(found: Column) -> Column:
    """A fingerprint as text: eight hex digits for each anchor."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.lower(F.hex(F.shiftrightunsigned(F.shiftleft(h.cast("long"), 32), 32))), 8, "0")), "")


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """`rows` with each of `columns` of the next row in descending `key` order as `next_<column>`.

    After the last row comes the first. A null key is the smallest; rows of equal keys follow one
    another in the order of `columns`. Rows are dealt out by ranges of the key, and the first rows
    of a range also go to the range before it, so no range needs the whole table.
    """
    parts = min(MOST_PARTS, rows.count() // PART_ROWS + 1)
    cuts = sorted(set(rows.approxQuantile(key, [i / parts for i in range(1, parts)], 0.25 / parts))) if parts > 1 else []
    part = _bucket(F.col(key), cuts)
    tops = sorted((r["part"], r["top"]) for r in rows.groupBy(part.alias("part")).agg(F.max(key).alias("top")).collect())
    if not tops:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    guests = [(at, top, tops[(i + 1) % len(tops)][0]) for i, (at, top) in enumerate(tops)]
    places = rows.sparkSession.createDataFrame(guests, "part int, top long, before int")
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("before").alias("part"), F.lit(True).alias("guest"))
    dealt = (rows.withColumn("part", part).join(F.broadcast(places), "part")
             .withColumn("place", F.explode(F.when(F.col(key).eqNullSafe(F.col("top")), F.array(own, guest))
                                            .otherwise(F.array(own)))))
    order = Window.partitionBy("place.part").orderBy("place.guest", F.desc_nulls_last(key), *columns)
    return (dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .filter(~F.col("place.guest")).drop("part", "top", "before", "place"))


def _bucket(key: Column, cuts: list[float]) -> Column:
    """How many of the sorted `cuts` are at most `key`, found in two steps."""
    if not cuts:
        return F.lit(0)
    step = int(len(cuts) ** 0.5) + 1
    groups = [cuts[i:i + step] for i in range(0, len(cuts), step)]
    coarse = F.array(*[F.lit(float(g[0])) for g in groups])
    fine = F.array(*[F.array(*[F.lit(float(c)) for c in g]) for g in groups])
    below = F.size(F.filter(coarse, lambda c: c <= key))
    return F.when(below > 0, (below - 1) * step + F.size(F.filter(
        F.element_at(fine, F.greatest(below, F.lit(1))), lambda c: c <= key))).otherwise(0)


def compare_with_edits(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """Fingerprints of every text and of the text with its last third replaced by the next one's start.

    Returns one row per input row: `doc_id`, `n_chars`, `edited_sha256`, `fingerprint`,
    `edited_fingerprint`, `near_edited` and `near_next` (likeness to the edited text and to the
    next document in descending id). Null texts count as empty. A single row is its own next one,
    an empty table gives no rows.
    """
    rows = (docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text"))
            .withColumn("anchors", anchors(F.col("text"), span)))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars") - third), F.left("next_text", third))
    return (with_next(rows, "doc_id", ["text", "anchors"])
            .withColumn("n_chars", F.char_length("text")).withColumn("edited", edited)
            .withColumn("edited_anchors", anchors(F.col("edited"), span))
            .select("doc_id", F.col("n_chars").cast("long").alias("n_chars"),
                    F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    as_text(F.col("anchors")).alias("fingerprint"),
                    as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
                    likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
                    likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next")))
