"""Phrases against a count of every phrase, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from eventide.llm import collocations


def _brute(rows, least, reported, covered=80):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for d in range(1, 5):
                for i in range(len(words) - d + 1):
                    f[lang, tuple(words[i : i + d])] += 1
    candidates = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    hidden = set()
    for (lang, p), a in candidates.items():
        for d in range(2, len(p)):
            for i in range(len(p) - d + 1):
                if 100 * a >= covered * f[lang, p[i : i + d]]:
                    hidden.add((lang, p[i : i + d]))
    found = {}
    for (lang, p), a in candidates.items():
        if (lang, p) not in hidden:
            score, k = min((2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p)))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return {(lang, i, p.decode(), -a, l, r, n[lang], -s) for lang, xs in found.items()
            for i, (s, a, p, l, r) in enumerate(sorted(xs)[:reported], 1)}


def _texts():
    rng = random.Random(7)
    words = ["a", "B", "c", "é", "Das", "x'y", "#1"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(rng.randrange(60))))
            for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("de", " .,;\t"), (None, "tail of one very common phrase " * 50), ("en", "same line here.\n" * 40)]


@pytest.mark.parametrize("least,reported", [(30, 2000), (2, 40)])
def test_phrases_equal_a_full_count(spark, least, reported, monkeypatch):
    rows = _texts()
    docs = spark.createDataFrame([(t, x, 1, "k") for x, t in rows], "text string, lang string, n int, phrase string").repartition(5)
    found = collocations.mine_collocations(spark, docs, least=least, reported=reported).collect()
    expected = _brute(rows, least, reported)
    assert expected and {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "_BLOCK_BYTES", 50)
    for data in (b"one two, three. " * 30, b"no end " * 40, b"no end " * 40 + b"." + b"x " * 100, b"", b"." * 200):
        parts = list(collocations._cut(data))
        assert b"".join(parts) == data and all(p[-1:] in b".,;:!?\n" for p in parts[:-1])


def test_empty_tables_have_no_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.mine_collocations(spark, docs).count() == 0
