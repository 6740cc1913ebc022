"""Jobs over a stored `documents` table (and `labels`, where they learn from it).

Each takes a session and the folder that holds the tables as Parquet, and reads whole tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import (best_fit, exact_dedup, language_id, language_model, packing, quality, repeated_passages, simhash_dedup,
                           source_mix, syncmers, token_counts, vector_codes)
from courtline.llm.texts import held_out


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _hex64(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of those that are equal but for white space."""
    marks = exact_dedup.mark_copies(read_table(spark, base_dir, "documents"))
    return marks.withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose SimHash fingerprints differ in at most 4 bits."""
    found = simhash_dedup.near_duplicates(read_table(spark, base_dir, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", _hex64(F.col("fingerprint")))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents repeated so that sources weigh in by the square root of their size."""
    return source_mix.mix_sources(read_table(spark, base_dir, "documents"), power=0.5)


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of their ids."""
    docs = read_table(spark, base_dir, "documents")
    unseen = held_out(docs["doc_id"], 4, 2)
    found = language_id.identify(docs, language_id.learn_profiles(docs.filter(~unseen)))
    return found.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")


def token_counts_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document and how much of it fits a context of 512."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 512)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are."""
    return syncmers.compare_with_edits(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labels of three of four folds."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    model = quality.fit(docs, labels.filter(~held_out(labels["doc_id"], 4, 2)))
    found = quality.score_documents(docs, model, threshold=0.7)
    return found.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048."""
    docs = read_table(spark, base_dir, "documents")
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), window=2048, with_ids=False)


def shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents have in common."""
    return repeated_passages.repeated_passages(read_table(spark, base_dir, "documents"), least=50)


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely a language model of four of five folds of the documents finds each of them."""
    return language_model.score_texts(read_table(spark, base_dir, "documents"), lambda doc_id: held_out(doc_id, 5, 1))


def best_fit_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document lies in as few training sequences of 4096 tokens as best fit finds."""
    docs = read_table(spark, base_dir, "documents")
    return best_fit.pack_best_fit(docs, tokenizer_file("word_bpe_49k.json"), window=4096, with_ids=False)


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding as eight codes of 16 values, with its error and that of its label."""
    codes, books = vector_codes.learn_codes(read_table(spark, base_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(codes["label"].alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of"])).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
