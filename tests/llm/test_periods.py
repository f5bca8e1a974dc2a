"""Repeating stretches of words against brute force, on texts made up for these tests."""

import re
from fractions import Fraction

import numpy as np
import pytest

from dishflow.llm import periods
from dishflow.llm.periods import find_runs, periodic_runs, restore, transform


def brute_runs(words, copies=4, least=6):
    n, best = len(words), {}
    for q in range(1, n // copies + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(least, copies * q):
                best.setdefault((start, i + q), q)  # the smallest period comes first
            i += 1
    return sorted((s, e - s, q) for (s, e), q in best.items())


def numbers(words):
    known = {w: k for k, w in enumerate(dict.fromkeys(words))}
    return np.array([*map(known.get, words), -1], np.int64)


def random_words(draw):
    """Mostly nested repeats: copies of copies with a changed word here and there."""
    words = list(draw.integers(0, draw.integers(1, 6), draw.integers(1, 9)))
    for _ in range(draw.integers(1, 4)):
        words = list(draw.integers(0, 5, draw.integers(0, 6))) + words * int(draw.integers(1, 8)) + list(draw.integers(0, 5, draw.integers(0, 6)))
        if draw.random() < 0.4:
            words[draw.integers(0, len(words))] = 9
    return words[:400]


def test_runs_equal_brute_force():
    draw, total = np.random.default_rng(1), 0
    for case in range(1500):
        words = random_words(draw)
        want = brute_runs(words)
        assert [(s, e - s, q) for s, e, q in find_runs(numbers(words), len(words))] == want, words
        total += len(want)
    assert total > 1000


def test_transform_gives_exact_convolutions():
    draw = np.random.default_rng(2)
    a, b = draw.integers(0, periods.PRIME, (2, 3, 16)).astype(np.uint64)
    assert (restore(transform(a)) == a).all()
    product = restore(transform(a) * transform(b) % np.uint64(periods.PRIME))
    for row in range(3):
        for k in range(16):
            assert int(product[row, k]) == sum(int(a[row, i]) * int(b[row, (k - i) % 16]) for i in range(16)) % periods.PRIME


def test_one_word_a_million_times_and_long_periods():
    assert find_runs(np.append(np.zeros(1_000_000, np.int64), -1), 1_000_000) == [(0, 1_000_000, 1)]
    long = np.tile(np.arange(30_000), 5)
    assert find_runs(np.r_[long, 7, -1], len(long) + 1) == [(0, 150_000, 30_000)]


def test_texts_searched_together_or_in_slices_keep_their_own_runs(monkeypatch):
    draw = np.random.default_rng(4)
    texts = [" ".join(map(str, random_words(draw))).encode() for _ in range(80)]
    alone = [next(periods._searched(iter([text]), 4, 6)) for text in texts]
    for chunk, cut in ((1 << 17, 1 << 20), (50, 10), (700, 1)):
        monkeypatch.setattr(periods, "CHUNK_WORDS", chunk)
        monkeypatch.setattr(periods, "SLICE", cut)
        assert list(periods._searched(iter(texts), 4, 6)) == alone


def test_texts_lose_their_repeats(spark):
    draw = np.random.default_rng(3)
    texts = [None, "", " \t\n", "one", "no no no no no no", "No no no no no no", "a b a b\na  b a\tb a end", "é é é é é é é", "a b " * 5000 + "c",
             *(" ".join(map(str, random_words(draw))) for _ in range(60))]
    rows = [(k, t, "kept", 5) for k, t in enumerate([*texts, texts[6], texts[6]])]
    got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, lang string, runs int")).collect()}
    assert len(got) == len(rows)
    for k, text, lang, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = brute_runs(words) if len(words) < 5000 else [(0, 10_000, 2)]
        repeats = {i for s, n, q in want for i in range(s + q, s + n)}
        best = max(want, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        assert [tuple(r) for r in got[k].runs] == want and got[k].lang == lang
        assert (got[k].strongest and tuple(got[k].strongest)) == best
        assert got[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_an_empty_table_gives_an_empty_one(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    with pytest.raises(ValueError):
        periodic_runs(spark.createDataFrame([], "doc_id long, text string"), copies=2)
