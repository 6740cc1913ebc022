"""Exact deduplication that stays even when one text makes up much of a corpus.

Copies collapse in three steps: inside each task before any shuffle, then among salted parts of a
group, then among the salts' winners. Every step groups by the whole normalised text beside its
digest, so two texts that merely share a digest never merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.texts import text_or_empty

SALTS = 32


def without_spaces(text: Column) -> Column:
    """The text without its ASCII white space; two texts are copies when these are identical."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _contents(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    text = text_or_empty(docs)
    return (docs.select(docs["doc_id"], F.char_length(text).alias("size"), without_spaces(text).alias("content"))
            .withColumn("digest", digest(F.col("content")))
            .withColumn("check", F.xxhash64("content")))


def mark_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """One row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `digest`.

    Of equal texts the row with the most code points stays, then the one with the smallest id; a
    null id loses to any other. Null texts count as empty, and empty texts are copies of each
    other. Of rows that repeat with their id, exactly one is kept. An empty table gives no rows.
    """
    rows = _contents(docs, digest)
    # Larger is better; the complement turns the smallest id into the largest value.
    rank = F.struct(F.col("size"), F.bitwise_not("doc_id").alias("id"))
    parts = (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
             .groupBy("digest", "content", "salt").agg(F.max(rank).alias("best"), F.count("*").alias("n")))
    groups = (parts.groupBy("digest", "content").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
              .select(F.col("digest").alias("d"), F.xxhash64("content").alias("c"),
                      F.bitwise_not("best.id").alias("keep_id"), F.col("best.size").alias("keep_size"), "group_size"))
    copy = F.row_number().over(Window.partitionBy("doc_id", "digest", "check", "size").orderBy("doc_id"))
    return (rows.select("doc_id", "size", "digest", "check").withColumn("copy", copy)
            .join(groups, (F.col("digest") == F.col("d")) & (F.col("check") == F.col("c")))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("size") == F.col("keep_size"))
                     & (F.col("copy") == 1)).alias("kept"), "digest"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `mark_copies` keeps, with all their columns unchanged."""
    text = text_or_empty(docs)
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key")
    rows = (docs.select(docs["doc_id"], F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                        F.char_length(text).alias("size"), sha256(without_spaces(text)).alias("digest"))
            .select(key, "row", "size", "digest"))
    kept = mark_copies(docs).filter("kept").select(key, "digest")
    # An id may repeat with the same content at other lengths: its longest row stays.
    nth = F.row_number().over(Window.partitionBy("key", "digest").orderBy(F.desc("size")))
    return (rows.join(kept, ["key", "digest"], "left_semi").withColumn("nth", nth).filter("nth = 1").select("row.*"))
