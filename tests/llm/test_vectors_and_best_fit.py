"""Vector codes, hard negatives and best-fit packing against plain versions; all rows are made up for the tests."""

from bisect import bisect_left, insort
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtline.llm import best_fit, vector_codes
from courtline.llm.hard_negatives import mine_hard_negatives

TEXTS = ["", None, "a b", "word " * 700, "don't  we're\n", "日本 é́x", "<|endoftext|> x", *["same text here"] * 40,
         *[" ".join(["red", "green", "blue"][i % 3] for i in range(n)) for n in range(1, 140)]]
SCHEMA = "vec_id long, embedding array<float>, label int"


def vector_rows(n, seed=0, width=16):
    """Clustered vectors with repeated rows, ties and every kind of row that takes no part."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, width))
    values = [(centres[i % 6] + draw.normal(size=width) * 0.4).round(2).tolist() for i in range(n)]
    rows = [(i, values[i - 1 if i % 9 == 1 else i], None if i % 31 == 30 else i % 4) for i in range(n)]
    odd = [None, [None] * width, [float("nan")] + [0.0] * (width - 1), [float("inf")] + [0.0] * (width - 1)]
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)]


def whole(rows, scale):
    return [(i, np.floor(np.array(v, np.float32).astype(np.float64) * scale).astype(int).tolist(), label)
            for i, v, label in rows if v and None not in v and np.isfinite(v).all()]


@pytest.mark.parametrize("n", [3, 500])
def test_codes_equal_plain_k_means(spark, n):
    rows = vector_rows(n)
    codes, books = vector_codes.learn_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4)
    vectors = {i: [tuple(v[p:p + 4]) for p in range(0, 16, 4)] for i, v, _ in whole(rows, 4096)}
    want = [[vectors[i][p] for i in sorted(vectors)[:16]] for p in range(4)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest(p, part):
        return min(range(len(want[p])), key=lambda e: (distance(part, want[p][e]), e))

    for _ in range(6):
        for p in range(4):
            groups = {}
            for v in vectors.values():
                groups.setdefault(nearest(p, v[p]), []).append(v[p])
            want[p] = [tuple(sum(x) // len(x) for x in zip(*groups[e])) if e in groups else old for e, old in enumerate(want[p])]
    assert books.tolist() == [[list(e) for e in book] for book in want]
    got = {r.id: (list(r.code), r.error) for r in codes.collect()}
    for i, v in vectors.items():
        code = [nearest(p, v[p]) for p in range(4)]
        assert got[i] == (code, sum(distance(v[p], want[p][c]) for p, c in enumerate(code)))
    assert len(got) == len(vectors)


def test_bounds_spare_comparisons():
    draw = np.random.default_rng(1)
    centres = draw.integers(-4000, 4000, (1, 8, 4))
    vectors = centres[:, draw.integers(0, 8, 900)].reshape(900, 1, 4) + draw.integers(-20, 20, (900, 1, 4))
    history = np.stack([centres, centres + 3, centres + 1])
    bounds = vector_codes.Bounds.none(900, 1)
    assert vector_codes.assign(vectors, history[:1], bounds) == 900
    assert vector_codes.assign(vectors, history[:2], bounds) == 0 == vector_codes.assign(vectors, history, bounds)


def test_hard_negatives_equal_all_scores(spark):
    rows = vector_rows(400, 2)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), lambda i: i % 10 == 0).collect()
    kept = [r for r in whole(rows, 256) if r[2] is not None]
    want = set()
    for anchor, a, label in kept:
        if anchor % 10 == 0:
            score = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in kept if i != anchor)
            for s, positive, _ in [x for x in score if x[2] == label][:5]:
                near = [(i, -n) for n, i, other in score if other != label and 80 * -s <= 100 * -n <= 100 * -s]
                want |= {(anchor, positive, rank, i, -s, n) for rank, (i, n) in enumerate(near[:5], 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 300


def test_empty_vector_tables(spark):
    for rows in ([], [(1, None, 2)]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert vector_codes.learn_codes(table)[0].count() == 0
        assert mine_hard_negatives(table, lambda i: i > 0).count() == 0


def test_best_fit_uses_as_many_sequences_as_one_document_at_a_time(table, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = best_fit.pack_best_fit(table(TEXTS).repartition(3), path, window=128).collect()
    tokenizer, lengths = Tokenizer.from_file(path), []
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.ids for r in pieces] == [ids[s:s + 128] for s in range(0, len(ids), 128)]
        assert all((r.start, r.length) == (128 * r.piece, len(r.ids)) for r in pieces)
        assert all(r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
        lengths += [len(r.ids) for r in pieces]
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    gaps = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(at) if at < len(gaps) else 128) - length)
    assert max(filled.values()) <= 128 and len(filled) == len(gaps)
    assert best_fit.pack_best_fit(table([]), path).count() == 0


def test_a_packing_index_takes_narrow_numbers_where_they_suffice():
    from courtline.llm.packing import Index
    rng = np.random.default_rng(8)
    ids, lengths = rng.integers(0, 300, 4000).astype("<u4"), np.full(100, 40)
    narrow, wide = Index(ids, lengths), Index(ids + np.uint32(1 << 31), lengths)  # ids that need wide numbers
    assert (narrow.doc.itemsize, wide.doc.itemsize) == (4, 8)
    assert all((narrow.scores(seed) == wide.scores(seed)).all() for seed in range(100))
