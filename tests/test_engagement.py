from eventide.operators import engagement
from eventide.schemas import VIEW_SCHEMA


def _views(spark, rows):
    return spark.createDataFrame(rows, VIEW_SCHEMA)


def test_metrics_hand_case(spark):
    rows = [("u", 1.0, "Dance", 10, 1), ("u", 2.0, "Dance", 20, 0), ("u", 3.0, "Dance", None, 1), ("u", 4.0, "Dance", 30, None)]
    got = engagement.engagement_metrics(_views(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("u", "Dance", 20.0, 4, 2)]
    ranked = engagement.liked_category_ranking(_views(spark, rows)).collect()
    assert [tuple(r) for r in ranked] == [("Dance", 1, 10.0, 2)]


def test_null_groups_and_exact_categories(spark):
    rows = [(None, 1.0, "Dance", 1, 1), ("u", 1.0, None, 2, 0), ("u", 1.0, "dance", 3, 1), ("u", 1.0, "Dance ", None, None)]
    got = {(r["key"], r["category"]): tuple(r)[2:] for r in engagement.engagement_metrics(_views(spark, rows)).collect()}
    assert got == {(None, "Dance"): (1.0, 1, 1), ("u", None): (2.0, 1, 0), ("u", "dance"): (3.0, 1, 1), ("u", "Dance "): (None, 1, 0)}
