"""Exact token counts at every prefix of a text, for a byte-level BPE tokenizer.

A text's tokens up to some character answer how much of it fits a budget, and where to cut it,
without encoding anything again. Counts come from dynamic programming over prefixes: a prefix ends
in exactly one token that can follow the last token of the shorter prefix before it, so its count is
that prefix's count and one. White space parts a text into pieces whose counts add up, and the
counts of frequent pieces are remembered.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from courtline.llm.texts import byte_characters, map_texts

#: The characters of Unicode's White_Space property, which the tokenizer's own pattern splits at.
SPACE = "\t-\r \x85\xa0  -     　"
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LEADING = re.compile(f"[{SPACE}]*")
#: Entries that a worker remembers before it starts afresh.
REMEMBERED = 400_000


class PrefixCounter(dict):
    """Maps a piece (white space, then other characters) to its counts, as bytes of 32-bit integers."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.vocabulary = ahocorasick.Automaton()
        for token in self.tokenizer.get_vocab(with_added_tokens=False):
            self.vocabulary.add_word(token, (len(token), token))
        self.vocabulary.make_automaton()
        self.follows: dict[tuple[str, str], bool] = {}
        self.runs: dict[str, list[int]] = {}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        counts = self[piece] = array("I", self._word(piece) or self._with_special(piece)).tobytes()
        return counts

    def _word(self, piece: str) -> list[int] | None:
        """Counts of a plain word, with at most one space before and one mark after; else None."""
        word = piece[:-1] if piece[-1] in ".,;:!?" else piece
        if not (word[1:] if word[:1] == " " else word).isalpha():
            return None
        counts = self._run(word)
        return counts if word is piece else [*counts, counts[-1] + 1]

    def counts(self, text: str) -> np.ndarray:
        """Token count of every non-empty prefix of `text`, by its number of characters."""
        pieces = PIECES.findall(text)
        counts = np.frombuffer(b"".join([self[p] for p in pieces]), "<u4").astype(np.int64)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        before = np.concatenate(([0], np.cumsum(counts[ends - 1])[:-1])) if len(pieces) else ends
        return counts + np.repeat(before, np.diff(ends, prepend=0))

    def _with_special(self, piece: str) -> list[int]:
        """Counts where a special token's text is one token, but any shorter part of it is plain text."""
        counts: list[int] = []
        done = start = 0
        for match in self.special.finditer(piece):
            plain = self._plain(piece[start:match.end() - 1])
            counts += [done + n for n in plain]
            done += (plain[match.start() - start - 1] if match.start() > start else 0) + 1
            counts.append(done)
            start = match.end()
        return counts + [done + n for n in self._plain(piece[start:])] if start else self._plain(piece)

    def _plain(self, piece: str) -> list[int]:
        if not piece:
            return []
        # A prefix that ends within the leading white space has that white space as one run.
        lead = LEADING.match(piece).end()
        counts = list(self._run(piece[:lead])) if lead else []
        done = 0
        for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece):
            run = self._run(piece[start:end])
            if end - start == 3 and piece[start:end] in ("'re", "'ve", "'ll"):
                run = [1, 2, run[-1]]  # the apostrophe and the letter are apart until the contraction is whole
            counts += [done + n for n in run[max(0, lead - start):]]
            done += run[-1]
        return counts

    def _run(self, text: str) -> list[int]:
        """Counts at every character of a run that the tokenizer never splits before its merges."""
        run = byte_characters(text)
        count = self.runs.get(run) or self._count(run)
        if len(run) == len(text):
            return count[1:]
        return [count[i] for i in accumulate(len(c.encode()) for c in text)]

    def _count(self, run: str) -> list[int]:
        """The token count at every prefix, from the empty one on."""
        if len(self.runs) >= REMEMBERED:
            self.runs.clear()
        last, count, follows = [""], [0], self.follows
        for end, (length, token) in self.vocabulary.iter(run):
            if len(last) == end + 1:  # no token is known yet to end this prefix
                start = end + 1 - length
                fits = follows.get((last[start], token))
                if fits or fits is None and self._can_follow(last[start], token):
                    last.append(token)
                    count.append(count[start] + 1)
        self.runs[run] = count
        return count

    def _can_follow(self, before: str, token: str) -> bool:
        """Whether the merges leave two tokens side by side as they are."""
        if len(self.follows) >= REMEMBERED:
            self.follows.clear()
        found = [t.value for t in self.tokenizer.model.tokenize(before + token)]
        fits = self.follows[before, token] = found == [t for t in (before, token) if t]
        return fits


@lru_cache(2)
def _counter(tokenizer: str) -> PrefixCounter:
    return PrefixCounter(tokenizer)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """`doc_id` and `tokens`: the token count of every prefix, by its number of characters from 1 on."""
    tokenizer = _read(tokenizer_path)

    def run(block: pa.RecordBatch) -> dict:
        counter = _counter(tokenizer)
        return {"doc_id": block.column("doc_id"),
                "tokens": [counter.counts(t.decode()) for t in block.column("text").to_pylist()]}

    return map_texts(docs, run, "doc_id long, tokens array<int>", docs["doc_id"].cast("long").alias("doc_id"))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """One row per input row: `doc_id`, `n_bytes`, `n_tokens`, `over_limit`, `chars_in_limit`.

    Counts are those of the whole text as the tokenizer's library encodes it, without added
    special tokens. `chars_in_limit` is the length of the longest prefix of at most `limit` tokens.
    Null texts count as empty and have no tokens. An empty table gives no rows.
    """
    tokenizer = _read(tokenizer_path)

    def run(block: pa.RecordBatch) -> dict:
        counter, texts = _counter(tokenizer), block.column("text").to_pylist()
        total, fits = [], []
        for text in texts:
            counts = counter.counts(text.decode())
            total.append(int(counts[-1]) if len(counts) else 0)
            inside = counts <= limit
            fits.append(len(counts) - int(inside[::-1].argmax()) if inside.any() else 0)
        return {"doc_id": block.column("doc_id"), "n_bytes": [len(t) for t in texts], "n_tokens": total,
                "over_limit": [n > limit for n in total], "chars_in_limit": fits}

    return map_texts(docs, run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_in_limit long",
                     docs["doc_id"].cast("long").alias("doc_id"))
