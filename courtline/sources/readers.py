"""Readers of the raw tables, always with an explicit schema (no inference, no surprises)."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.dates import parse_archive_date, parse_game_date
from courtline.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table of `base_dir` with its declared schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def spread(df: DataFrame, key: str) -> DataFrame:
    """`df` hash-partitioned by a unique `key` over the session's cores when its scan has fewer splits.

    A table stored in a few large row groups scans in as many tasks; where the work per row is
    heavy (parsing text) one shuffle that spreads the rows evenly pays for itself. A unique key
    spreads even repeated copies of a row. A scan that already has a split per core is left as
    it is, so on a large table this adds nothing. A stream is left as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or key not in df.columns or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)


class RawInputs:
    """The raw tables of one input folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW_TABLES:
            return read_raw(self.spark, self.base_dir, name)
        raise AttributeError(name)


#: Columns of a game log stored as CSV text that the feature build needs, with their types.
STORED_LOG_COLUMNS = {"ingest_seq": "bigint", "league_id": "bigint", "Season": "int", "Team": "string", "Date": "date",
                      "HomeAway": "string", "Opp": "string", "Tm": "string", "Opp_1": "string", "FGPct": "string"}


def csv_scan(spark: SparkSession, path: str, columns: dict[str, str] = STORED_LOG_COLUMNS) -> DataFrame:
    """Read `columns` (header to Spark SQL type) of a headed CSV table, whatever their order in the file.

    Text stays as stored, line breaks and outer spaces included; empty cells are null. Dates may have any
    format that game logs use. Values that don't fit their type, and columns that the file lacks, are
    null. A path that does not exist gives an empty table.
    """
    try:
        raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in columns.items()))

    def cell(name: str, kind: str) -> Column:
        if name not in raw.columns:
            return F.lit(None).cast(kind)
        text = F.nullif(F.col(f"`{name}`"), F.lit(""))
        if kind == "date":
            return F.coalesce(parse_game_date(text), parse_archive_date(text))
        return text if kind == "string" else text.try_cast(kind)

    return raw.select(*[cell(name, kind).alias(name) for name, kind in columns.items()])
