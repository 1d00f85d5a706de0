"""Train on matches before a cutoff date and score the rest, to avoid temporal data leakage."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.runtime.scratch import materialize

TRAIN_CUTOFF_DATE = "2020-01-01"


class TrainTestSplit(NamedTuple):
    """Training (``earlier``) and test (``later``) sets with ``label`` and ``features`` columns."""

    earlier: DataFrame
    later: DataFrame


def split_by_date(
    examples: DataFrame,
    label: str,
    features: Sequence[str],
    learn_before: str,
    score_unlabelled: bool = False,
) -> TrainTestSplit:
    """Materialize the examples and split them into training and test sets by match date.

    ``label`` and ``features`` are SQL expressions. With ``score_unlabelled``, unlabelled examples
    from before the cutoff are added to the test set.
    """
    df = materialize(examples, "examples").selectExpr(
        "*",
        f"double({label}) AS label",
        f"CAST(array({', '.join(features)}) AS array<double>) AS features",
    )
    is_before_cutoff = F.col("match_date") < learn_before
    is_train = is_before_cutoff & F.isnotnull("label")
    return TrainTestSplit(
        df.where(is_train),
        df.where(~is_train if score_unlabelled else ~is_before_cutoff),
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression, examples: DataFrame
) -> Column:
    """Fit a linear model and return it as a column expression, so scoring needs no UDF.

    Duplicate examples are collapsed into one weighted row. Match states repeat often, so each
    training iteration stays cheap regardless of the number of matches.
    """
    weighted_examples = examples.groupBy("label", "features").count()
    model = estimator.setWeightCol("count").fit(
        weighted_examples.withColumn("features", array_to_vector("features"))
    )
    terms = [
        f"{float(weight)!r}D * features[{i}]"
        for i, weight in enumerate(model.coefficients)
    ]
    return F.expr(" + ".join(terms)) + model.intercept


def predict_probability(
    split: TrainTestSplit, output_col: str, untrained: Column
) -> DataFrame:
    """Fit a logistic regression and return the test set with the positive-class probability.

    Falls back to ``untrained`` if the training set does not contain both classes.
    """
    if not split.earlier.selectExpr("min(label) < max(label)").first()[0]:
        return split.later.withColumn(output_col, untrained)
    log_odds = _fit_linear_predictor(
        LogisticRegression(regParam=1e-3, maxIter=40, tol=1e-4), split.earlier
    )
    return split.later.withColumn(output_col, 1 / (1 + F.exp(-log_odds)))


def predict_value(
    split: TrainTestSplit, output_col: str, untrained: Column
) -> DataFrame:
    """Fit a ridge regression and return the test set with the predicted label.

    Falls back to ``untrained`` if the training set is empty.
    """
    if split.earlier.isEmpty():
        return split.later.withColumn(output_col, untrained)
    prediction = _fit_linear_predictor(
        LinearRegression(regParam=0.5, solver="normal"), split.earlier
    )
    return split.later.withColumn(output_col, prediction)
