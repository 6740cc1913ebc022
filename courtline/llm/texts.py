"""Shared steps of the text operators: whole texts into Arrow batches, and words out of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest text volume, in bytes, that one block of work holds in a Python worker.
BLOCK_BYTES = 8 << 20


def text_or_empty(docs: DataFrame) -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(docs["text"], F.lit(""))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from.

    The fold is crc32 of the id's decimal text, modulo `folds`; a null id counts as empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, lower-cased in A-Z only and split at ASCII white space only."""
    return text.lower().split()


def blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each block's `text` column holds about `limit` bytes.

    A single text above the limit is a block of its own; texts are never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, batch.num_rows * limit // max(limit, batch.column("text").nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(docs: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str,
              *keep: Column, limit: int = BLOCK_BYTES) -> DataFrame:
    """Apply `function` to blocks of (kept columns, `text` as UTF-8 bytes), `limit` bytes of text at a time.

    It returns the output columns by name; the rows of a block are independent of other blocks.
    """
    fields = pa_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit):
            out = function(block)
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in fields], schema=fields)

    return docs.select(*keep, text_or_empty(docs).cast("binary").alias("text")).mapInArrow(run, schema)


def pa_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    return to_arrow_schema(StructType.fromDDL(schema))


def byte_characters(text: str) -> str:
    """A text's bytes as the characters that stand for them in a byte-level vocabulary."""
    if text.isascii():
        if text.isalnum():
            return text
        if text[:1] == " " and text[1:].isalnum():
            return "\u0120" + text[1:]
    return text.encode().decode("latin-1").translate(_byte_table())


@lru_cache(1)
def _byte_table() -> dict[int, int]:
    """Printable bytes stand for themselves, the others for characters from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}
