"""Pack documents into fixed windows of tokens, each filled with lexically related texts.

Documents are dealt out and sorted by their least word hash, so that texts with many words in common
tend to meet in a block, however many blocks there are. Every block of documents has its own shard of a BM25 inverted index over token ids. A seed
document opens a window; the index returns its unused neighbours, best first, which fill the window.
The one that does not fit is cut, and its rest is the next window's seed. So no window is padded.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm.texts import blocks, byte_characters, pa_schema, text_or_empty

#: The id that ends every document.
END = 1
K1, B = 1.2, 0.75
#: Words whose ids a worker remembers before it forgets the later half. Most words of a corpus occur once or twice,
#: and remembering them takes more memory than the texts themselves.
REMEMBERED = 250_000
#: Neighbours of a seed that are put in order at first.
AT_ONCE = 16
#: Postings that a seed's scores are summed from at once.
POSTINGS_AT_ONCE = 1 << 20
#: Marks that may end a word and are tokens apart from its letters.
MARKS = ".,;:!?#$%&*|"
#: Characters that Python splits words at but the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORDS = re.compile("[^\t-\r \x85\xa0  -     　]+")


class WordIds(dict):
    """Maps a word to its token ids as little-endian 32-bit integers.

    The tokenizer drops white space and treats each word by itself, so a text's ids are its words' ids.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            early = dict(islice(self.items(), REMEMBERED // 2))  # frequent words come early
            self.clear()
            self.update(early)
        stem = word.rstrip(MARKS)
        if word.isascii() and word.isalpha():
            ids = array("I", [t.id for t in self.model.tokenize(word.lower())]).tobytes()
        elif stem != word and stem.isalpha():
            ids = self[stem] + self[word[len(stem):]]
        elif (plain := word.lower()).isalpha() and is_normalized("NFC", word) and "Σ" not in word:
            # A run of letters passes the tokenizer's other steps unchanged but for its case.
            ids = array("I", [t.id for t in self.model.tokenize(byte_characters(plain))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        words = WORDS.findall(text) if any(c in text for c in SEPARATORS) else text.split()
        return b"".join([self[w] for w in words])


@lru_cache(2)
def word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


class Index:
    """One shard of a BM25 inverted index: the postings of a block of documents."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.size = size = len(lengths)
        # Half as wide numbers, if they hold every pair of a term and a document.
        kind = np.uint32 if (int(ids.max()) + 1) * size < 1 << 32 else np.int64
        terms, tf = np.unique(ids.astype(kind) * kind(size) + np.repeat(np.arange(size, dtype=kind), lengths), return_counts=True)
        term, self.doc = np.divmod(terms, kind(size))
        first = np.flatnonzero(np.append(True, term[1:] != term[:-1])).astype(np.int32)
        df = np.diff(first, append=np.int32(len(term)))
        idf = np.log1p((size - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1))
        self.weight = np.repeat(idf, df) * tf * (K1 + 1) / (tf + norm[self.doc])
        self.start, self.end = np.repeat(first, df), np.repeat(first + df, df)
        # Terms that an eighth of the documents have get a row of all documents, which is quicker to add up.
        often = df * 8 >= size
        self.row = np.repeat(np.where(often, np.cumsum(often) - 1, -1).astype(np.int32), df)
        self.rows = np.zeros((often.sum(), size), np.float32)
        held = self.row >= 0
        self.rows[self.row[held], self.doc[held]] = self.weight[held]
        self.in_rows = np.arange(size)
        # Postings by document; terms of one document find no neighbour.
        shared = np.flatnonzero(np.repeat(df > 1, df)).astype(np.int32)
        self.by_doc = shared[np.argsort(self.doc[shared], kind="stable")]
        self.doc_start = np.searchsorted(self.doc[self.by_doc], np.arange(size + 1))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document for all terms of the seed."""
        query = self.by_doc[self.doc_start[seed]:self.doc_start[seed + 1]]
        row = self.row[query]
        often, query = row[row >= 0], query[row < 0]
        start, count = self.start[query], self.end[query] - self.start[query]
        asked = np.zeros(len(self.rows), np.float32)
        asked[often] = 1
        score = np.zeros(self.size)
        score[self.in_rows] = asked @ self.rows
        # A long seed asks for very many postings: some at a time.
        part = np.cumsum(count) // POSTINGS_AT_ONCE
        for one in range(int(part[-1]) + 1 if len(part) else 0):
            first, many = start[part == one], count[part == one]
            postings = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
            score += np.bincount(self.doc[postings], self.weight[postings], self.size)
        return score

    def drop(self, used: np.ndarray) -> None:
        """Leave used documents out of the rows of common terms."""
        kept = ~used[self.in_rows]
        self.rows, self.in_rows = self.rows[:, kept], self.in_rows[kept]

    def neighbours(self, seed: int, used: np.ndarray) -> Iterator[int]:
        """Unused documents that share a term with the seed, the most similar first.

        A window takes few of them, so only as many are put in order as are asked for.
        """
        score = self.scores(seed)
        score[used] = 0
        found, most = np.flatnonzero(score), AT_ONCE
        while len(found):
            near, found = found, found[:0]
            if len(near) > 2 * most:
                of = score[near]
                least = np.partition(of, len(of) - most)[len(of) - most]
                near, found, most = near[of >= least], near[of < least], 4 * most
            yield from near[np.argsort(-score[near], kind="stable")].tolist()


def packing_order(ids: np.ndarray, lengths: np.ndarray, window: int) -> list[int]:
    """The order in which documents fill windows, each window with neighbours of its seed."""
    index, used = Index(ids, lengths), np.zeros(len(lengths), bool)
    order: list[int] = []
    sizes = lengths.tolist()
    position = following = 0
    seed = None
    while len(order) < len(sizes):
        if 2 * (len(sizes) - len(order)) < len(index.in_rows):
            index.drop(used)
        near = index.neighbours(seed, used) if seed is not None else iter(())
        first = next(near, None)
        if first is None:
            while used[following]:
                following += 1
            first = following
        for doc in chain([first], near):
            used[doc] = True
            order.append(doc)
            opened = position % window == 0
            before, position = position, position + sizes[doc]
            if opened or before // window != position // window:
                seed = doc if position % window else None
                break
    return order


def boundaries(total: int, window: int) -> np.ndarray:
    """Where sequences start and end: whole windows, then powers of two, which need no padding either."""
    ends = list(range(0, total + 1, window))
    rest = total - ends[-1]
    while rest:
        ends.append(ends[-1] + (1 << rest.bit_length() - 1))
        rest = total - ends[-1]
    return np.array(ends)


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: which of its ids lie where in which sequence.

    Returns `doc_id`, `start` (ids of the document before the piece), `length`, `ids_crc32`,
    `doc_tokens`, `sequence_id`, `offset` (in the sequence) and, if asked for, `ids`. A document's
    ids are its text's and a closing 1; each lies in exactly one piece. Null texts count as empty
    and have that one id. Repeated rows are packed each for itself. `window` is a power of two.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids array<int>" * with_ids)
    fields = pa_schema(schema)
    end = np.array([END], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        sequence = TaskContext.get().partitionId() << 36
        for block in blocks(batches):
            ids = [words.encode(t.decode()) + end for t in block.column("text").to_pylist()]
            lengths = np.array([len(i) // 4 for i in ids])
            order = packing_order(np.frombuffer(b"".join(ids), "<u4"), lengths, window)
            cuts = boundaries(int(lengths.sum()), window)
            doc_ids, rows, position, at = block.column("doc_id").to_pylist(), [], 0, 0
            for doc in order:
                start, total = 0, int(lengths[doc])
                while start < total:
                    length = min(total - start, int(cuts[at + 1]) - position)
                    piece = ids[doc][4 * start:4 * (start + length)]
                    row = (doc_ids[doc], start, length, crc32(piece), total, sequence + at, position - int(cuts[at]))
                    rows.append((*row, np.frombuffer(piece, "<u4").astype(np.int32)) if with_ids else row)
                    start, position = start + length, position + length
                    at += position == cuts[at + 1]
            sequence += len(cuts) - 1
            columns = [pa.array(list(c), f.type) for c, f in zip(zip(*rows), fields)]
            yield pa.RecordBatch.from_arrays(columns, schema=fields)
            del ids, rows, columns  # the next block needs their memory

    text = text_or_empty(docs)
    hashes = F.transform(F.split(text, " "), lambda w: F.xxhash64(w))
    least = F.array_min(F.array_remove(hashes, F.xxhash64(F.lit(""))))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text.cast("binary").alias("text"), least.alias("least"))
    return rows.hint("rebalance", "least").sortWithinPartitions("least").select("doc_id", "text").mapInArrow(run, schema)
