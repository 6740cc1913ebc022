"""Tables of vectors as blocks of whole numbers, which numpy works on many rows at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.texts import pa_schema

BLOCK = "ids array<long>, labels array<long>, vectors binary"


def is_whole(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))


def vector_blocks(rows: DataFrame, vector: str, scale: int, ident: str, label: str) -> DataFrame:
    """One row for each Arrow batch of `rows` (`BLOCK`), whose vectors hold floor(scale * component).

    Rows whose vector is null, or has a null or non-finite component, are left out. Vectors are of one
    length, and scaled components fit 32 bits: others raise an error.
    """
    fields = pa_schema(BLOCK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.floor(batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
                if len(values) % batch.num_rows or np.abs(values).max(initial=0) >= 2**31:
                    raise ValueError("vectors differ in length, or a scaled component has over 32 bits")
                columns = [pa.array([batch.column(c)], f.type) for c, f in zip(("id", "label"), fields)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([values.astype("<i4").tobytes()])], schema=fields)

    kept = rows.filter(is_whole(rows[vector]))
    return kept.select(kept[ident].cast("long").alias("id"), kept[label].cast("long").alias("label"),
                       kept[vector].alias("vector")).mapInArrow(run, BLOCK)


def block_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Ids, labels and vectors (one row each) of every block."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, labels = (batch.column(c)[i].values for c in ("ids", "labels"))
            yield ids, labels, np.frombuffer(batch.column("vectors")[i].as_py(), "<i4").reshape(len(ids), -1)
