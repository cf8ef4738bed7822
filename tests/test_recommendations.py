import random
from collections import Counter

from eventide.operators.recommendations import recommend_categories
from eventide.plans import sql

SCHEMA = "key string, category string, liked int"


def _expected(rows):
    likes = {}
    for key, category, liked in rows:
        if key is not None and category and category.strip() and liked == 1:
            likes.setdefault(key, set()).add(category.strip().lower())
    out = set()
    for key, own in likes.items():
        scores = Counter()
        for other in likes.values():
            for category in other - own:
                scores[category] += len(own & other)
        best = sorted((-n, c) for c, n in scores.items() if n)[:3]
        out |= {(key, rank, c, -n) for rank, (n, c) in enumerate(best, 1)}
    return out


def test_viewers_get_what_viewers_with_shared_likes_like(spark):
    rng = random.Random(4)
    rows = [("A", "x", 1), ("B", "x", 1), ("B", " Y ", 1), ("C", "X", 1), ("C", "y", 1), ("C", "z", 1), ("C", "z", 1), ("D", "x", 0),
            (None, "x", 1), ("A", None, 1), ("A", "  ", 1), ("A", "z", None)]
    assert _expected(rows) == {("A", 1, "y", 2), ("A", 2, "z", 1), ("B", 1, "z", 2)}
    # Made-up crowds: equal likes, a viewer of everything, labels of one viewer, ties.
    rows += [(f"crowd{i}", c, 1) for i in range(30) for c in ("x", "news")]
    rows += [("all", c, 1) for c in ("x", "y", "z", "news", *"abcdefgh")] + [("own", f"label{i}", 1) for i in range(20)] + [("own", "a", 1)]
    rows += [(f"v{i}", rng.choice("abcdefgh"), rng.randrange(2)) for i in range(40) for _ in range(5)]
    found = recommend_categories(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _expected(rows)
    assert recommend_categories(spark.createDataFrame([], SCHEMA)).count() == 0
