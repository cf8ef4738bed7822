"""Runs against a comparison of all words, on texts made up for the tests."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from eventide.llm import periodic_runs


def _brute(words):
    """All runs (start, length, period) by every lag."""
    n, spans = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                spans.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in spans.items())


def _texts():
    rng = random.Random(3)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a", "b"] * 3, ["a", "b"] * 4, list("aab") * 9, (list("ab") * 4 + ["c"]) * 5]
    for _ in range(150):
        words = [rng.choice("abc") for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            turn = [rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100]))]
            words += (turn * 6)[: rng.randrange(3 * len(turn), 6 * len(turn))] + [rng.choice("xyz")] * rng.randrange(3)
        texts.append(words)
    return texts


def test_runs_equal_a_comparison_of_all_lags():
    texts = _texts()
    runs, kept = periodic_runs.collapse_texts([[w.encode() for w in t] for t in texts])
    for words, found, collapsed in zip(texts, runs, kept):
        expected = _brute(words)
        assert found == expected, words
        gone = {i for s, length, q in expected for i in range(s + q, s + length)}
        assert collapsed.decode() == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_long_periods_and_equal_texts():
    rng = np.random.default_rng(1)
    turn = rng.integers(0, 50, 3000).astype(str).tolist()
    text = [w.encode() for w in (["x"] + turn * 5)[:14000]]
    runs, _ = periodic_runs.collapse_texts([text, text, [b"x"] * 100_000])
    assert runs == [[(1, 13999, 3000)], [(1, 13999, 3000)], [(0, 100_000, 1)]]


def test_summary_of_odd_rows(spark):
    texts = [None, "", " \t\n", "no run here", "é é é é é é é", "a b a b a b a b a b - c c c c c c c", "a b a b a b a b a b - c c c c c c c", "x " * 7 + "y " * 7]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(texts)], "doc_id long, text string, start int, runs string")
    rows = {r.doc_id: r for r in periodic_runs.summarize_runs(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words, r = (text or "").split(), rows[i]
        runs = _brute(words)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (None if not runs else 1000 * best[1] // best[2])
        assert r.runs_sha256 == sha("".join(f"{s},{length},{q}\n" for s, length, q in runs))
    assert rows[4].collapsed_sha256 == sha("é") and rows[0].collapsed_sha256 == sha("") and rows[3].collapsed_sha256 == sha("no run here")
    assert periodic_runs.summarize_runs(docs.limit(0)).count() == 0
