"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is written as Parquet and read again as
the next stage's documents: texts in a known language, without exact copies, without near copies,
with sources in balance, packed into sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from courtline.llm import exact_dedup, language_id, packing, simhash_dedup, source_mix
from courtline.llm.queries import tokenizer_file


def in_known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return language_id.keep_identified(docs, language_id.learn_profiles(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return simhash_dedup.drop_near_duplicates(docs, shingle=4, distance=4)


def balanced_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return source_mix.mix_sources(docs, power=0.5)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), window=2048)


STAGES = [
    ("language ID", in_known_language),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mix", balanced_sources),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages on the `documents` table; each stage's rows are kept under `spark.checkpoint.dir`."""
    root = spark.conf.get("spark.checkpoint.dir").rstrip("/") + f"/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
