"""Score texts with a hierarchical Pitman-Yor language model of word pairs.

Every token is a customer in the restaurant of the word before it and sits at a table that serves
its word. Each table is one customer of the parent restaurant, which all contexts share, so words
that follow many contexts are likely anywhere. Previous words are hashed to a fixed number of
context restaurants. Seatings are drawn by Gibbs sweeps, and a text's probability averages the
predictions of several of them.

Pairs of context and word are counted in each block of texts and dealt out by their word, so each task
seats whole words. Words frequent enough to fill a task are dealt out by word and context, and their
totals are summed apart. Draws are seeded by the task's number: the scoring pass repeats exactly the
seatings that the first pass summed up. It answers every block once for each of its pairs, and the block
sums up its texts from the answers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.texts import map_texts, pa_schema, text_or_empty, words

CONTEXTS = 4096
#: Discount and strength of the context restaurants and of their parent.
CONTEXT_DISCOUNT, CONTEXT_STRENGTH = 0.8, 20.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.6, 1.0
#: Sweeps before the first seating that counts, and seatings that are averaged.
BURN_IN, SAMPLES = 2, 3
#: Bytes of text whose tokens one task seats.
SHARD_BYTES = 6 << 20
#: Least share of all tokens, at any size, that makes a word frequent: at most its inverse are.
LEAST_SHARE = 1e-4
#: Word hashes that a worker remembers before it starts afresh.
REMEMBERED = 150_000
END = b"\n"
PAIRS = "shard int, block long, word array<long>, contexts array<int>, context array<short>, learned array<int>"
ANSWERS = "shard int, block long, contexts array<int>, count array<long>, score array<float>"
TEXTS = "block long, ids array<long>, tokens array<int>, pair array<int>"
TOTALS = "kind string, value long, sample int, n double"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word) >> 1
        return value


def _tokens(texts: list[bytes], seen: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word and context of every token; each text closes with an end token."""
    tokens = [[seen[w] for w in words(t)] + [seen[END]] for t in texts]
    lengths = np.array([len(t) for t in tokens])
    word = np.concatenate([np.array(t, np.int64) for t in tokens])
    before = np.roll(word, 1)  # a text begins after the end of another
    return np.repeat(np.arange(len(texts)), lengths), word, (before >> 20) % CONTEXTS


@dataclass
class Corpus:
    """What all tasks know before seating: fixed-size context counts and the few frequent words."""

    shards: int
    contexts: np.ndarray
    frequent: np.ndarray
    share: np.ndarray

    def shard(self, word: np.ndarray, context: np.ndarray) -> np.ndarray:
        spread = np.where(_find(self.frequent, word) >= 0, context * 0x9E3779B1, 0)
        return ((word >> 7) + spread) % self.shards


def _find(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def survey(docs: DataFrame) -> Corpus:
    """Count contexts over all texts that are learned from, and find the frequent words."""
    size = docs.agg(F.sum(F.octet_length(text_or_empty(docs)))).first()[0] or 0
    shards = int(size // SHARD_BYTES + 1)
    least = max(1 / (8 * shards), LEAST_SHARE)
    seen = WordHashes()

    def count(block: pa.RecordBatch) -> dict:
        _, word, context = _tokens(block.column("text").to_pylist(), seen)
        by_context = np.bincount(context, minlength=CONTEXTS)
        found, n = np.unique(word, return_counts=True)
        often = n >= least * len(word) / 2
        return {"is_word": np.repeat([False, True], [CONTEXTS, often.sum()]),
                "value": np.concatenate((np.arange(CONTEXTS), found[often])), "n": np.concatenate((by_context, n[often]))}

    counts = (map_texts(docs, count, "is_word boolean, value long, n long")
              .groupBy("is_word", "value").agg(F.sum("n").alias("n")).checkpoint())
    contexts = np.zeros(CONTEXTS)
    for row in counts.filter("not is_word").collect():
        contexts[row["value"]] = row["n"]
    total = max(1.0, contexts.sum())
    often = counts.filter(F.col("is_word") & (F.col("n") >= least * total)).orderBy("value").collect()
    return Corpus(shards, contexts, np.array([r["value"] for r in often], np.int64), np.array([r["n"] / total for r in often]))


def _pairs(texts: list[bytes], seen: WordHashes, corpus: Corpus) -> tuple[np.ndarray, ...]:
    """Shard, word and context of a block's distinct pairs in the order of shards, and each token's text and pair."""
    doc, word, context = _tokens(texts, seen)
    distinct, at = np.unique(word, return_inverse=True)
    keys, pair = np.unique(at * CONTEXTS + context, return_inverse=True)
    of, context = np.divmod(keys, CONTEXTS)
    shard = corpus.shard(distinct[of], context)
    order = np.argsort(shard, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    return shard[order], distinct[of][order], context[order], doc, place[pair]


def _map_blocks(docs: DataFrame, unseen: Column, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply `function` to blocks of texts; the `row` of its first text names a block in every pass over `docs`."""
    return map_texts(docs, function, schema, docs["doc_id"].cast("long").alias("doc_id"),
                     F.monotonically_increasing_id().alias("row"), unseen.alias("unseen"))


def _deal(docs: DataFrame, corpus: Corpus, unseen: Column) -> DataFrame:
    """The distinct pairs of all texts with their learned tokens, as one row for each block of texts and shard.

    `contexts` says how many of the pairs belong to each word.
    """
    seen = WordHashes()

    def run(block: pa.RecordBatch) -> dict:
        shard, word, context, doc, pair = _pairs(block.column("text").to_pylist(), seen, corpus)
        learned = ~block.column("unseen").to_numpy(zero_copy_only=False)
        learned = np.bincount(pair[learned[doc]], minlength=len(shard)).astype(np.int32)
        numbers, starts = np.unique(shard, return_index=True)
        out: dict[str, list] = {f.split()[0]: [] for f in PAIRS.split(", ")}
        for number, start, end in zip(numbers, starts, np.append(starts[1:], len(shard))):
            words_here, contexts = np.unique(word[start:end], return_counts=True)
            for name, value in (("shard", number), ("block", block.column("row")[0].as_py()), ("word", words_here),
                                ("contexts", contexts.astype(np.int32)), ("context", context[start:end].astype(np.int16)),
                                ("learned", learned[start:end])):
                out[name].append(value)
        return out

    return _map_blocks(docs, unseen, run, PAIRS)


def _texts(docs: DataFrame, corpus: Corpus, unseen: Column) -> DataFrame:
    """Every block of texts as the places of its tokens' pairs among those that `_deal` sends out."""
    seen = WordHashes()

    def run(block: pa.RecordBatch) -> dict:
        *_, doc, pair = _pairs(block.column("text").to_pylist(), seen, corpus)
        return {"block": [block.column("row")[0].as_py()], "ids": [block.column("doc_id").to_numpy(zero_copy_only=False)]
                if not block.column("doc_id").null_count else [block.column("doc_id").to_pylist()],
                "tokens": [np.bincount(doc, minlength=block.num_rows).astype(np.int32)], "pair": [pair]}

    return _map_blocks(docs, unseen, run, TEXTS)


def draw_tables(count: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of each word in its restaurant after `count` customers sat down one by one.

    A customer opens a table with odds `pull` against those seated less the tables' discounts. From
    the 64th on, customers are seated in groups of a sixteenth of those present, at equal odds.
    """
    tables = (count > 0).astype(np.float64)
    active = np.flatnonzero(count > 1)
    seated = 1
    while len(active):
        group = np.minimum(max(1, seated // 16 if seated >= 64 else 1), count[active] - seated).astype(np.int64)
        odds = pull[active] / (pull[active] + seated - CONTEXT_DISCOUNT * tables[active])
        opened = rng.random(len(active)) < odds if group.max() == 1 else rng.binomial(group, odds)
        tables[active] += opened
        seated += int(group.max())
        active = active[count[active] > seated]
    return tables


@dataclass
class Shard:
    """The distinct words and pairs of a shard, and the tables of every sampled seating."""

    word: np.ndarray
    of: np.ndarray        # each pair's place in `word`
    context: np.ndarray   # each pair's context
    count: np.ndarray     # learned tokens of each pair
    tables: np.ndarray    # of each sample and pair
    frequent: np.ndarray  # each word's place among the frequent ones, or -1

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.of, values, len(self.word))


def _seat(number: int, word: np.ndarray, context: np.ndarray, learned: np.ndarray, corpus: Corpus) -> tuple[Shard, np.ndarray]:
    """Seat a shard's tokens, given as the learned number of each block's pairs; also returns the place of each of these pairs.

    Words and pairs that were not learned change no draw.
    """
    distinct, at = np.unique(word, return_inverse=True)
    pairs, pair = np.unique(at * CONTEXTS + context, return_inverse=True)
    of, context = np.divmod(pairs, CONTEXTS)
    count = np.bincount(pair, learned, len(pairs)).astype(np.int64)
    shard = Shard(distinct, of, context, count, np.minimum(count, 1)[None].astype(float), _find(corpus.frequent, distinct))
    rng = np.random.default_rng(number)
    kept = []
    for sweep in range(BURN_IN + SAMPLES):
        tables = shard.tables[-1]
        rate = tables.sum() / max(1, count.sum())  # tables for each customer, taken to be alike in all shards
        parent = np.maximum(shard.per_word(tables) - PARENT_DISCOUNT, 0.1) / (PARENT_STRENGTH + rate * corpus.contexts.sum())
        if len(corpus.share):
            parent = np.where(shard.frequent >= 0, corpus.share[shard.frequent], parent)
        pull = (CONTEXT_STRENGTH + CONTEXT_DISCOUNT * rate * corpus.contexts[context]) * parent[of]
        shard.tables = draw_tables(count, pull, rng)[None]
        kept += [shard.tables] if sweep >= BURN_IN else []
    shard.tables = np.concatenate(kept)
    return shard, pair


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _gather(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, context and learned number of all pairs in a shard's rows."""
    return np.repeat(_flat(group, "word"), _flat(group, "contexts")), _flat(group, "context").astype(np.int64), _flat(group, "learned")


@dataclass
class Totals:
    """Sums over all shards: of fixed size but for the few frequent words."""

    tokens: float
    vocabulary: float
    context_tables: np.ndarray   # samples x contexts
    frequent_tables: np.ndarray  # samples x frequent words
    frequent_count: np.ndarray


def learn(docs: DataFrame, corpus: Corpus) -> Totals:
    """Seat all tokens of `docs` and sum up the restaurants."""
    fields = pa_schema(TOTALS)

    def run(key: tuple, group: pa.Table) -> pa.Table:
        word, context, learned = _gather(group)
        shard, _ = _seat(key[0].as_py(), word, context, learned, corpus)
        often = shard.frequent >= 0
        rows = [("tokens", [0], -1, [learned.sum()]), ("vocabulary", [0], -1, [(~often).sum()]),
                ("count", shard.frequent[often], -1, shard.per_word(shard.count)[often])]
        for sample, tables in enumerate(shard.tables):
            rows.append(("contexts", range(CONTEXTS), sample, np.bincount(shard.context, tables, CONTEXTS)))
            rows.append(("tables", shard.frequent[often], sample, shard.per_word(tables)[often]))
        frame = pd.concat([pd.DataFrame({"kind": k, "value": v, "sample": s, "n": n}) for k, v, s, n in rows if len(v)])
        return pa.Table.from_pandas(frame, fields, preserve_index=False)

    sums = (_deal(docs, corpus, F.lit(False)).groupBy("shard").applyInArrow(run, TOTALS)
            .groupBy("kind", "value", "sample").agg(F.sum("n").alias("n")).collect())
    words_often = len(corpus.frequent)
    totals = Totals(0, words_often, np.zeros((SAMPLES, CONTEXTS)), np.zeros((SAMPLES, words_often)), np.zeros(words_often))
    for kind, value, sample, n in sums:
        if kind == "tokens":
            totals.tokens = n
        elif kind == "vocabulary":
            totals.vocabulary += n
        elif kind == "count":
            totals.frequent_count[value] = n
        elif kind == "contexts":
            totals.context_tables[sample, value] = n
        else:
            totals.frequent_tables[sample, value] = n
    return totals


def _log_probabilities(shard: Shard, corpus: Corpus, totals: Totals) -> np.ndarray:
    """log10 of each pair's probability, averaged over the samples."""
    often = shard.frequent >= 0
    mean = np.zeros(len(shard.of))
    for sample, tables in enumerate(shard.tables):
        parents = shard.per_word(tables)
        parents[often] = totals.frequent_tables[sample][shard.frequent[often]]
        all_tables = totals.context_tables[sample].sum()
        # What no known word takes is the chance of an unknown one.
        new = PARENT_STRENGTH + PARENT_DISCOUNT * totals.vocabulary
        parent = np.where(parents > 0, parents - PARENT_DISCOUNT, new) / (PARENT_STRENGTH + all_tables)
        open_table = CONTEXT_STRENGTH + CONTEXT_DISCOUNT * totals.context_tables[sample][shard.context]
        mean += ((shard.count - CONTEXT_DISCOUNT * tables + open_table * parent[shard.of])
                 / (CONTEXT_STRENGTH + corpus.contexts[shard.context]))
    return np.log10(mean / len(shard.tables))


def _answer(docs: DataFrame, corpus: Corpus, totals: Totals, unseen: Column) -> DataFrame:
    """For every block and shard the learned number of each word and the log10 probability of each pair."""
    fields = pa_schema(ANSWERS)

    def run(key: tuple, group: pa.Table) -> pa.Table:
        shard, pair = _seat(key[0].as_py(), *_gather(group), corpus)
        count = shard.per_word(shard.count)
        often = shard.frequent >= 0
        count[often] = totals.frequent_count[shard.frequent[often]]
        contexts = _flat(group, "contexts")
        first = np.cumsum(contexts) - contexts
        lists = [("count", "word", count[shard.of[pair[first]]]), ("score", "context", _log_probabilities(shard, corpus, totals)[pair])]
        columns = [group.column(c) for c in ("shard", "block", "contexts")]
        for name, like, values in lists:
            ends = np.cumsum(pc.list_value_length(group.column(like)).to_numpy())
            kind = fields.field(name).type
            columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values.astype(kind.value_type.to_pandas_dtype())), kind))
        return pa.table(columns, fields.names).cast(fields)

    return _deal(docs, corpus, unseen).groupBy("shard").applyInArrow(run, ANSWERS)


def score_texts(docs: DataFrame, unseen: Callable[[Column], Column]) -> DataFrame:
    """Score every text by a model of those whose id `unseen` does not hold back.

    Returns `doc_id`, `held_out`, `n_tokens` (words and one end), `n_known` (those the learned texts
    have), `train_tokens`, `base_score` (log10 probability with single words counted half a time
    more than they occur) and `score` (the model's). All words that were never learned count as
    one unknown word. Null and empty texts consist of the end. If there is nothing to learn from,
    the end is as likely as an unknown word. An empty table gives no rows. `docs` is read several times and must
    give its rows in the same order each time, as stored tables do.
    """
    known = docs.filter(~unseen(docs["doc_id"]))
    corpus = survey(known)
    totals = learn(known, corpus)
    fields = pa_schema(SCORES)
    smoothed = totals.tokens + 0.5 * (totals.vocabulary + 1)

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        pair, tokens = _flat(texts, "pair"), _flat(texts, "tokens")
        count, score = np.repeat(_flat(answers, "count"), _flat(answers, "contexts")), _flat(answers, "score")
        if len(texts) != 1 or pair.max() + 1 != len(score):
            raise ValueError("the documents came in another order than before: store them first")
        doc = np.repeat(np.arange(len(tokens)), tokens)
        known, base, model = (np.bincount(doc, values[pair], len(tokens)) for values in
                              (count > 0, np.log10((count + 0.5) / smoothed), score.astype(np.float64)))
        ids = texts.column("ids").combine_chunks().flatten()
        return pa.table([ids, pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(model)], fields)

    held_back = unseen(docs["doc_id"])
    answers = _answer(docs, corpus, totals, held_back)
    scored = (_texts(docs, corpus, held_back).groupBy("block").cogroup(answers.withColumnRenamed("block", "of_block").groupBy("of_block"))
              .applyInArrow(run, SCORES))
    return scored.select("doc_id", unseen(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(int(totals.tokens)).cast("long").alias("train_tokens"), "base_score", "score")
