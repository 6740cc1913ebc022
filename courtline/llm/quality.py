"""A quality score by the votes of the most similar labelled documents.

Texts become latent-semantic vectors: counts of hashed byte trigrams, projected on the directions
in which a bounded sample of labelled texts varies most. Every document is compared with all
labelled vectors, a block at a time, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.texts import map_texts

FEATURES = 2048
#: Labelled documents that the classifier is fitted on at most, those with the smallest id hashes.
MOST_LABELLED = 6000
DIRECTIONS = 64
NEIGHBOURS = 25
#: Bytes whose trigrams are hashed at once.
BYTES_AT_ONCE = 1 << 22


def features(text: bytes) -> np.ndarray:
    """Square roots of the counts of hashed byte trigrams, scaled to length 1 (all 0 under three bytes)."""
    counts = np.zeros(FEATURES, np.int64)
    data = np.frombuffer(text, np.uint8)
    for start in range(0, max(0, len(data) - 2), BYTES_AT_ONCE):
        part = data[start:start + BYTES_AT_ONCE + 2].astype(np.uint32)
        grams = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        counts += np.bincount(grams * np.uint32(2654435761) >> 21, minlength=FEATURES)
    values = np.sqrt(counts, dtype=np.float32)
    return values / max(1.0, float(np.linalg.norm(values)))


@dataclass
class Neighbours:
    """Labelled vectors and the projection that makes them; at most a few megabytes."""

    mean: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, values: np.ndarray) -> np.ndarray:
        latent = (values - self.mean) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Share of label 1 among the neighbours' votes; 0.5 if there is no labelled text."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosine = self.embed(np.array([features(t) for t in texts])) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6).astype(np.float64)
        return np.clip((votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1), 0.0, 1.0)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_LABELLED) -> Neighbours:
    """Learn from the texts of `docs` that `labels` (`doc_id` and a 0/1 column) marks.

    At most `most` labels are used, those with the smallest hashes of their ids; null labels, ids
    and texts are passed over.
    """
    chosen = (labels.filter(labels[label].isNotNull() & labels["doc_id"].isNotNull())
              .select(labels["doc_id"].cast("long").alias("id"), labels[label].cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "label").limit(most))
    texts = (docs.filter(docs["text"].isNotNull()).select(docs["doc_id"].cast("long").alias("id"), docs["text"].alias("text"))
             .join(F.broadcast(chosen), "id"))

    def run(block: pa.RecordBatch) -> dict:
        return {"id": block.column("id"), "label": block.column("label"),
                "features": [features(t).tobytes() for t in block.column("text").to_pylist()]}

    rows = (map_texts(texts, run, "id long, label double, features binary", texts["id"], texts["label"])
            .orderBy("id", "label", "features").limit(most).collect())
    values = np.array([np.frombuffer(r["features"], np.float32) for r in rows]).reshape(len(rows), FEATURES)
    mean = values.mean(axis=0) if len(rows) else np.zeros(FEATURES, np.float32)
    _, vectors = np.linalg.eigh((values - mean).T @ (values - mean))
    model = Neighbours(mean, np.ascontiguousarray(vectors[:, -DIRECTIONS:]), np.empty(0), np.array([r["label"] for r in rows]))
    model.vectors = model.embed(values)
    return model


def score_documents(docs: DataFrame, model: Neighbours, *keep: Column, threshold: float = 0.7) -> DataFrame:
    """One row per input row: `doc_id`, `score` (0 to 1, higher: label 1 likelier), `predicted`.

    Null texts count as empty and are scored like any other; an empty table gives no rows.
    """

    def run(block: pa.RecordBatch) -> dict:
        texts = block.column("text").to_pylist()
        score = np.concatenate([model.score(texts[i:i + 512]) for i in range(0, len(texts), 512)])
        return {"doc_id": block.column("doc_id"), "score": score, "predicted": score >= threshold}

    return (map_texts(docs, run, "doc_id long, score double, predicted boolean", docs["doc_id"].cast("long").alias("doc_id"))
            .withColumn("predicted", F.col("predicted").cast("int")))
