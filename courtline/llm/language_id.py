"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three letters, most frequent first. A text's
own profile is compared with each language's: every n-gram costs the places it is out of order, or
the profile length where the language lacks it. The language with the least cost is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.texts import map_texts

PROFILE = 300
#: Languages that are learned at most, those with the most documents; profiles go to every task.
MOST_LANGUAGES = 1000
#: Characters whose n-grams are counted at once.
CHARS_AT_ONCE = 1 << 20
#: Bytes of labelled texts whose n-grams are counted together; lower-casing takes many times their size.
LEARN_BYTES = 1 << 20
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a text with their counts; a gram is three code points (0: none, 1: word boundary)."""
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    chars = text.decode().lower()
    for start in range(0, len(chars), CHARS_AT_ONCE):
        codes = np.frombuffer(chars[start:start + CHARS_AT_ONCE].encode("utf-32-le"), "<u4").astype(np.int64)
        codes = np.concatenate(([1], np.where(_letters()[codes], codes, 1), [1]))
        codes = codes[np.concatenate(([True], (codes[1:] > 1) | (codes[:-1] > 1)))]
        if len(codes) < 3:
            continue
        pairs = codes[:-1] << 21 | codes[1:]
        triples = pairs[:-1] << 21 | codes[2:]
        found = np.concatenate((codes[codes > 1], pairs, triples[codes[1:-1] > 1]))
        block, n = np.unique(found, return_counts=True)
        if len(grams):
            block, where = np.unique(np.concatenate((grams, block)), return_inverse=True)
            n = np.bincount(where, np.concatenate((counts, n))).astype(np.int64)
        grams, counts = block, n
    return grams, counts


def profile(text: bytes, length: int = PROFILE) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first; equal counts go by code points."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:length]]


def learn_profiles(docs: DataFrame, length: int = PROFILE) -> dict[str, list[int]]:
    """Profiles of the languages named in `lang`, from all texts that have one."""
    known = docs.filter(docs["lang"].isNotNull() & docs["text"].isNotNull())
    sizes = known.groupBy(known["lang"].alias("lang")).count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    known = known.filter(known["lang"].isin([r["lang"] for r in sizes.collect()]))

    def count(block: pa.RecordBatch) -> dict:
        langs, texts = block.column("lang").to_pylist(), block.column("text").to_pylist()
        out: dict[str, list] = {"lang": [], "gram": [], "n": []}
        for lang in sorted(set(langs)):
            grams, counts = gram_counts(b"\n".join(t for t, own in zip(texts, langs) if own == lang))
            out["lang"] += [lang] * len(grams)
            out["gram"].append(grams)
            out["n"].append(counts)
        return {"lang": out["lang"], "gram": np.concatenate(out["gram"]), "n": np.concatenate(out["n"])}

    counts = (map_texts(known, count, "lang string, gram long, n long", known["lang"].alias("lang"), limit=LEARN_BYTES)
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= length).collect()
    profiles: dict[str, list[int]] = {}
    for row in sorted(top, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Classifier:
    """Out-of-place distances of a text to all languages at once."""

    def __init__(self, profiles: dict[str, list[int]], length: int = PROFILE):
        self.length = length
        self.langs = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.grams), len(self.langs)), -1)
        for column, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), column] = range(len(profiles[lang]))

    def predict(self, text: bytes) -> tuple[str, float]:
        """The nearest language and how near it is: 1 for equal profiles, 0 for nothing in common."""
        own = profile(text, self.length)
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], -1)
        places = np.minimum(np.abs(ranks - np.arange(len(own))[:, None]), self.length)
        cost = np.where(ranks < 0, self.length, places).sum(axis=0)
        best = int(cost.argmin())
        return self.langs[best], 1.0 - float(cost[best]) / (self.length * len(own))


def identify(docs: DataFrame, profiles: dict[str, list[int]], length: int = PROFILE) -> DataFrame:
    """One row per input row: `doc_id`, `text_hash`, `lang_pred`, `score` (0 to 1).

    A text that is null or has no letter gets `und` and 0. Equal distances go to the first language
    by name. An empty table gives no rows.
    """

    def run(block: pa.RecordBatch) -> dict:
        found = [classifier.predict(t) for t in block.column("text").to_pylist()]
        return {"doc_id": block.column("doc_id"), "text_hash": block.column("text_hash"),
                "lang_pred": [lang for lang, _ in found], "score": [score for _, score in found]}

    classifier = Classifier(profiles, length)
    return map_texts(docs, run, "doc_id long, text_hash long, lang_pred string, score double",
                     docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash"))


def _nearness(profiles: dict[str, list[int]], text: Column) -> Column:
    """The score of a text, -1 if it has no letter or no language is known."""
    classifier = Classifier(profiles)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [classifier.predict((t or "").encode()) for t in texts]
            yield pd.Series([-1.0 if lang == UNKNOWN else score for lang, score in found], dtype=float)

    return F.pandas_udf(score, "double")(text)


def least_known_scores(docs: DataFrame, profiles: dict[str, list[int]]) -> dict[int, float]:
    """Scores that texts in a known language reach, by the binary digits of their length in characters.

    Short texts are less like a profile than long ones. Each is nine tenths of the least score among all
    labelled texts of such a length.
    """
    known = docs.filter(docs["lang"].isNotNull() & docs["text"].isNotNull())
    scores = known.select(_digits(known["text"]).alias("digits"), _nearness(profiles, known["text"]).alias("score"))
    return {r["digits"]: 0.9 * r["least"] for r in scores.filter("score >= 0").groupBy("digits").agg(F.min("score").alias("least")).collect()}


#: Scores below this mean that next to no n-gram is shared.
NOTHING_SHARED = 0.02


def _digits(text: Column) -> Column:
    return F.length(F.bin(F.char_length(text)))


def keep_identified(docs: DataFrame, profiles: dict[str, list[int]], least: dict[int, float] | None = None) -> DataFrame:
    """The rows of `docs` whose text is in a known language, with all columns unchanged.

    Rejected are texts without letters, and those less like any language than labelled texts of their
    length are (`least_known_scores`). Texts of a length that no labelled text has need
    only share something with a language.
    """
    least = least_known_scores(docs, profiles) if least is None else least
    enough = F.lit(NOTHING_SHARED)
    for digits, score in least.items():
        enough = F.when(_digits(docs["text"]) == digits, score).otherwise(enough)
    return docs.filter(_nearness(profiles, docs["text"]) >= enough)
