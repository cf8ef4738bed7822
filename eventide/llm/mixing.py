"""Mix sources to target weights under one token budget.

Sources hang in a tree (domain, language, source). Each node has a weight
among its siblings. The budget flows from the root: siblings share their
parent's budget by weight, and what a short child cannot fill goes to its
siblings; only when a whole branch is short does the rest reach the branch's
own siblings. A leaf then takes whole passes (epochs) over its documents and,
for the remainder, the start of one more seeded shuffle of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import workspace
from eventide.llm.tables import read_table, small_side

LEVELS = ("domain", "lang", "source")
# Weights among siblings by path; a node that is not named weighs 1.
TARGET_WEIGHTS = (
    (("long",), 1.0),
    (("short",), 3.0),
    (("short", "en"), 2.0),
    (("long", "en"), 2.0),
)
LONG_WORDS = 1000
BUDGET_SHARE = 0.8
MAX_EPOCHS = 2
SEED = 17
_HASH_RANGE = 1 << 40
# Documents of a leaf are ordered within buckets of about this many.
_BUCKET_ROWS = 1000


def word_count(text: Column) -> Column:
    """White-space separated words; 0 for null."""
    trimmed = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit(""))) + 1).cast("long")


def leaf_budgets(
    spark: SparkSession, leaves: DataFrame, levels: Sequence[str], weights: Sequence[tuple[tuple[str, ...], float]],
    budget: float, max_epochs: int,
) -> DataFrame:
    """Token budget of every leaf. ``leaves`` has the levels and ``tokens``.

    At each level the shares solve sum(min(capacity, level * weight)) = budget:
    with children ordered by capacity per weight, one is full exactly when the
    budget left by those before it would overfill it.
    """
    tree = leaves.withColumn("capacity", F.col("tokens") * F.lit(max_epochs)).withColumn("budget", F.lit(float(budget)))
    # An Arrow table reaches Spark without Python workers, which would keep their memory.
    schema = pa.schema([*[(c, pa.string()) for c in levels], ("weight", pa.float64())])
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        named = [{**dict(zip(path, p)), "weight": float(w)} for p, w in weights if len(p) == depth]
        given = spark.createDataFrame(pa.Table.from_pylist(named, schema)).select(*path, "weight")
        nodes = tree.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.first("budget").alias("budget"))
        same = [nodes[c].eqNullSafe(given[c]) for c in path]
        nodes = nodes.join(F.broadcast(given), same, "left").select(
            *[nodes[c] for c in path], "capacity", "budget", F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(0.0)).alias("weight"))
        ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
        order = [F.col("ratio"), *[F.col(c) for c in path]]
        among = Window.partitionBy(*parent)
        upto = among.orderBy(*order)
        nodes = (
            nodes.withColumn("ratio", ratio)
            .withColumn("filled", F.sum("capacity").over(upto.rowsBetween(Window.unboundedPreceding, 0)) - F.col("capacity"))
            .withColumn("open_weight", F.sum("weight").over(upto.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.when(F.col("open_weight") > 0, (F.col("budget") - F.col("filled")) / F.col("open_weight")))
            .withColumn("full", F.coalesce(F.col("ratio") <= F.col("level"), F.lit(False)))
            # The first child that is not full sets the level for the rest.
            .withColumn("shared", F.min(F.when(~F.col("full"), F.struct("filled", "level"))).over(among)["level"])
            .withColumn("node_budget", F.when(F.col("full"), F.col("capacity").cast("double"))
                        .otherwise(F.greatest(F.coalesce(F.col("shared"), F.lit(0.0)), F.lit(0.0)) * F.col("weight")))
            .select(*[F.col(c).alias(f"_{c}") for c in path], "node_budget")
        )
        tree = tree.join(nodes, [tree[c].eqNullSafe(nodes[f"_{c}"]) for c in path]).select(
            *levels, "documents", "tokens", "capacity", F.col("node_budget").alias("budget"))
    return tree.withColumn("budget", F.floor("budget").cast("long"))


def mix_sources(
    spark: SparkSession, docs: DataFrame, weights: Sequence[tuple[tuple[str, ...], float]] = TARGET_WEIGHTS,
    levels: Sequence[str] = LEVELS, id_col: str = "doc_id", tokens_col: str = "n_tokens",
    budget_share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
) -> DataFrame:
    """How often each document enters the mix: id, levels, n_tokens, copies.

    The budget is ``budget_share`` of all tokens; no document is taken more
    than ``max_epochs`` times. A leaf never exceeds its budget. Null level
    values form nodes of their own; a null or negative token count is 0, and
    documents without tokens join every whole pass and the start of a partial
    one. Rows that share an id are treated alike up to ties, which the token
    count settles. An empty table gives no rows.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), *[F.col(c).cast("string").alias(c) for c in levels],
        F.greatest(F.coalesce(F.col(tokens_col).cast("long"), F.lit(0)), F.lit(0)).alias("tokens"),
    )
    rows = workspace.materialize(rows, spark, "mix-rows")
    leaves = workspace.materialize(
        rows.groupBy(*levels).agg(F.count(F.lit(1)).alias("documents"), F.sum("tokens").alias("tokens")), spark, "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(spark, leaves, levels, weights, total * budget_share, max_epochs)
    tokens = F.greatest(F.col("tokens"), F.lit(1))
    plan = plan.select(
        *[F.col(c).alias(f"_{c}") for c in levels],
        F.floor(F.col("budget") / tokens).alias("passes"), (F.col("budget") % tokens).alias("rest"),
        F.ceil(F.col("documents") / _BUCKET_ROWS).alias("buckets"),
    )
    plan = small_side(spark, plan, "mix-plan")
    joined = rows.join(plan, [rows[c].eqNullSafe(F.col(f"_{c}")) for c in levels]).drop(*[f"_{c}" for c in levels])
    # The next epoch's seeded order, cut into buckets of bounded size.
    spot = F.pmod(F.xxhash64(F.lit(seed), F.col("passes"), F.col("id")), F.lit(_HASH_RANGE))
    joined = joined.withColumn("spot", spot).withColumn("bucket", F.floor(F.col("spot") * F.col("buckets") / _HASH_RANGE))

    sums = joined.groupBy(*levels, "bucket").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    running = F.sum("sum").over(Window.partitionBy(*levels).orderBy("bucket"))
    cut = sums.withColumn("end", running).filter(F.col("end") > F.col("rest")).groupBy(*levels).agg(
        F.min("bucket").alias("cut"), F.min_by(F.col("rest") - F.col("end") + F.col("sum"), "bucket").alias("cut_rest"))
    cut = small_side(spark, cut.select(*[F.col(c).alias(f"_{c}") for c in levels], "cut", "cut_rest"), "mix-cuts")
    marked = joined.join(cut, [joined[c].eqNullSafe(F.col(f"_{c}")) for c in levels], "left").drop(*[f"_{c}" for c in levels])

    def capped(taken: Column) -> Column:
        return F.least(F.col("passes") + taken.cast("long"), F.lit(max_epochs)).alias("copies")

    at_cut = F.coalesce(F.col("bucket") == F.col("cut"), F.lit(False))
    columns = [F.col("id").alias(id_col), *levels, F.col("tokens").alias("n_tokens")]
    whole = marked.filter(~at_cut).select(
        *columns, capped(F.coalesce(F.col("bucket") < F.col("cut"), F.lit(False))))
    order = Window.partitionBy(*levels).orderBy("spot", "id", "tokens").rowsBetween(Window.unboundedPreceding, 0)
    split = marked.filter(at_cut).withColumn("end", F.sum("tokens").over(order)).select(
        *columns, capped(F.col("end") <= F.col("cut_rest")))
    return whole.unionByName(split)


def with_tree_levels(docs: DataFrame) -> DataFrame:
    """Add the word count and the domain: long or short documents."""
    counted = docs.select("doc_id", "lang", "source", word_count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("domain", F.when(F.col("n_tokens") >= LONG_WORDS, "long").otherwise("short"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to the target weights; tokens are words here."""
    return mix_sources(spark, with_tree_levels(read_table(spark, tables_dir, "documents")))
