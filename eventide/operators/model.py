"""Least-squares model of meter usage on temperature.

Fitting uses MLlib's normal-equation solver: executors aggregate the moments in
one pass and the driver solves a 2x2 system, so the work grows with the data
but the driver only ever holds the coefficients. Splits are hash based, so they
depend only on a row's own values and the seed, never on partitioning or file
order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def complete_rows(df: DataFrame, cols: Sequence[str] = ("usage", "temp_f")) -> DataFrame:
    """Rows where every model column is set; the assembler rejects nulls."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def hash_split(df: DataFrame, train_share: float, seed: int, cols: Sequence[str] | None = None) -> DataFrame:
    """Label each row ``train`` or ``test`` from a seeded hash of its values.

    The same row always lands on the same side, whatever the partitioning, file
    order or rerun. ``cols`` defaults to every column of the row.
    """
    cols = list(cols) if cols is not None else df.columns
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(_BUCKETS))
    return df.withColumn(
        "split", F.when(bucket < F.lit(int(round(train_share * _BUCKETS))), "train").otherwise("test")
    )


def random_split(df: DataFrame, train_share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Spark's seeded ``randomSplit`` into (train, test).

    The same seed gives the same split only for the same partitioning and row
    order; use :func:`hash_split` where a split must repeat across runs.
    """
    train, test = df.randomSplit([train_share, 1.0 - train_share], seed)
    return train, test


def train_test_split(
    df: DataFrame, train_share: float, seed: int, id_cols: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(train, test) frames. With ``id_cols`` the split is a seeded hash of
    those columns, repeatable whatever the partitioning; without, Spark's
    seeded ``randomSplit``."""
    if id_cols is None:
        return random_split(df, train_share, seed)
    labelled = hash_split(df, train_share, seed, cols=id_cols)
    train = labelled.filter(F.col("split") == "train").drop("split")
    test = labelled.filter(F.col("split") == "test").drop("split")
    return train, test


def split_sizes(split: DataFrame) -> DataFrame:
    """One row: rows on each side of a split and their total."""
    return split.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into an MLlib vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Turn a vector column into ARRAY<DOUBLE> for storage and comparison."""
    return df.withColumn(col, vector_to_array(F.col(col)))


@dataclass(frozen=True)
class UsageLine:
    """A fitted line ``label = intercept + slope * feature``."""

    slope: float
    intercept: float
    rows: int
    model: LinearRegressionModel


def fit_line(df: DataFrame, feature: str = "temp_f", label: str = "usage") -> UsageLine:
    """Ordinary least squares with an intercept and no regularisation.

    Raises ``ValueError`` when the rows hold fewer than two distinct feature
    values, where the line is not determined.
    """
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(feature).alias("lo"), F.max(feature).alias("hi")).first()
    if stats["n"] == 0 or stats["lo"] == stats["hi"]:
        raise ValueError(
            f"cannot fit a line of {label} on {feature}: fewer than two distinct {feature} values "
            f"among {stats['n']} rows"
        )
    assembled = assemble_features(df.select(F.col(feature).cast("double"), F.col(label).cast("double")), [feature])
    model = LinearRegression(
        featuresCol="features",
        labelCol=label,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        solver="normal",
    ).fit(assembled)
    return UsageLine(float(model.coefficients[0]), float(model.intercept), int(stats["n"]), model)


def predict(line: UsageLine, df: DataFrame, feature: str = "temp_f") -> DataFrame:
    """Add ``prediction = intercept + slope * feature`` to each row.

    The line's two coefficients are applied as a column expression, which
    gives the same values as the model's own transform without building
    vectors for every row.
    """
    return df.withColumn("prediction", F.lit(line.intercept) + F.lit(line.slope) * F.col(feature))


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, mse and r2 = 1 - mse / population variance of label
    (null when the variance is 0), computed in a single pass."""
    err = F.col(label) - F.col(prediction)
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.var_pop(label).alias("_v"),
    )
    return agg.select(
        "rows",
        F.when(F.col("_v") != 0, F.lit(1.0) - F.col("mse") / F.col("_v")).alias("r2"),
        "mse",
    )


def lines_per_group(df: DataFrame, group: str, feature: str = "temp_f", label: str = "usage") -> DataFrame:
    """Least-squares slope and intercept per group, from aggregated moments.

    Slope and intercept are null for a group with fewer than two distinct
    feature values. All moments combine map-side, so a large group costs no
    more shuffle than a small one.
    """
    determined = F.min(feature) < F.max(feature)
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(determined, F.regr_slope(label, feature)).alias("slope"),
        F.when(determined, F.regr_intercept(label, feature)).alias("intercept"),
    )
