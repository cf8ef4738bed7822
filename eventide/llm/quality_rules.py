"""Text quality from a sparse ensemble of readable rules.

Small decision trees over text statistics propose rules: every path from a
root is a conjunction such as ``symbol_share > 0.1 and distinct_share <= 0.6``.
A logistic model with an L1 penalty weighs them and drops most. What is left
is compiled into one Spark column expression, so scoring needs no model
server and no Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import workspace
from eventide.llm.tables import read_table

STATISTICS = ("word_count_log", "letters_per_word", "letter_share", "symbol_share", "upper_share", "distinct_share")
# Training takes about this many labelled rows at most, chosen by hash.
TRAIN_ROWS = 20_000
TREES = 12
DEPTH = 3
PENALTY = 0.002
SEED = 23
HELD_OUT_FOLDS = 3

Rule = tuple[tuple[int, str, float], ...]


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and STATISTICS of every whole text; null counts as empty, and an
    empty text has all statistics 0."""
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = text.select(
        "id", F.length("text").alias("chars"),
        F.regexp_replace("text", r"\p{L}+", "").alias("rest"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).alias("upper"),
        F.filter(F.split("text", r"\s+"), lambda w: w != "").alias("words"),
    )
    letters, words = F.col("chars") - F.length("rest"), F.size("words")
    symbols = F.length(F.regexp_replace("rest", r"[\s.,]+", ""))
    return counted.select(
        "id", F.log1p(words).alias("word_count_log"), share(letters, words).alias("letters_per_word"),
        share(letters, F.col("chars")).alias("letter_share"), share(symbols, F.col("chars")).alias("symbol_share"),
        share(F.col("upper"), letters).alias("upper_share"), share(F.size(F.array_distinct("words")), words).alias("distinct_share"),
    )


def tree_paths(description: str) -> set[Rule]:
    """Every path of the trees in a forest's ``toDebugString``: conditions of
    (statistic, ``<=`` or ``>``, threshold)."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
            rules.add(tuple(sorted({condition for _, condition in path})))
        elif line.lstrip().startswith("Tree"):
            path = []
    return rules


def rule_column(rule: Rule) -> Column:
    """A rule as a condition on the statistics."""
    holds = F.lit(True)
    for statistic, sign, threshold in rule:
        column = F.col(STATISTICS[statistic])
        holds = holds & (column <= threshold if sign == "<=" else column > threshold)
    return holds


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept, on the scale of log odds."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self) -> Column:
        """Probability of label 1 as a Spark expression over the statistics."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(rule_column(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(spark: SparkSession, rows: DataFrame, label_col: str = "label", max_rows: int = TRAIN_ROWS) -> RuleEnsemble:
    """Fit the ensemble to STATISTICS and a 0/1 label.

    About ``max_rows`` rows, chosen by a hash of their values, take part. Rows
    with another or no label are ignored. With one label only, or no rows, the
    ensemble has no rules and always gives the share of label 1 (0.5 if none).
    """
    usable = rows.filter(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("double").alias("label"), *STATISTICS)
    total = usable.count()
    if total > max_rows:
        spot = F.pmod(F.xxhash64(F.lit(SEED), *STATISTICS), F.lit(1_000_000))
        usable = usable.filter(spot < 1_000_000 * max_rows // total)
    sample = workspace.materialize(usable.repartition(4), spark, "quality-sample").withColumn(
        "features", array_to_vector(F.array(*STATISTICS)))
    count, good = sample.agg(F.count("label"), F.sum("label")).first()
    if not count or good in (0, count):
        share = min(max(good / count, 1e-6), 1 - 1e-6) if count else 0.5
        return RuleEnsemble(math.log(share / (1 - share)), ())
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird").fit(sample)
    rules = sorted(tree_paths(forest.toDebugString))
    held = F.array(*[rule_column(r).cast("double") for r in rules])
    fired = sample.select("label", array_to_vector(held).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(fired)
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept), tuple((float(w), r) for w, r in zip(weights, rules) if w))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document. A third of the documents, chosen by id,
    teaches nothing and shows how well the rules generalise."""
    statistics = workspace.materialize(text_statistics(read_table(spark, tables_dir, "documents")), spark, "quality-statistics")
    held_out = lambda c: F.crc32(F.col(c).cast("string")) % HELD_OUT_FOLDS == 1
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    ensemble = fit_rules(spark, statistics.join(labels.filter(~held_out("id")), "id"))
    scored = statistics.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), ensemble.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
