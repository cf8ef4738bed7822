"""Searches whose queries fill several blocks, or one block that rows meet in small slices."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import vector_search


def _expected(vectors, queries, k=5):
    scores = vectors @ vectors.T
    return {(q, n, int(i), int(scores[q, i])) for q in queries
            for n, i in enumerate(sorted(set(range(len(vectors))) - {q}, key=lambda i: (-scores[q, i], i))[:k], 1)}


@pytest.mark.parametrize("queries,block", [(40, 7), (2500, vector_search.QUERY_BLOCK)])
def test_blocks_equal_all_scores(spark, monkeypatch, queries, block):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
    # Few different values, so many scores tie.
    vectors = np.random.default_rng(3).integers(-2, 3, (2600, 6))
    rows = spark.createDataFrame([(i, [float(x) / 256 for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_search.search_exact(spark, rows.coalesce(2), F.col("vec_id") < queries).collect()
    assert len(found) == 5 * queries and {tuple(r) for r in found} == _expected(vectors, range(queries))
