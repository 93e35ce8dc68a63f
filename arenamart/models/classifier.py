"""Logistic regression classifier used for binary predictions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, exp, lit

from arenamart.functions.values import total
from arenamart.scratch import materialize

# L2 regularization strength as an equivalent number of examples, so it only matters for small training sets.
_PRIOR_EXAMPLES = 5


def fit_probability(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression for the 0/1 `label_col` and return the probability as an expression over `feature_cols`.

    If either class is missing from the training data, return the Laplace-smoothed positive rate as a constant.
    """
    train_df = materialize(
        train_df.select(*feature_cols, label_col), f"{label_col}-examples"
    )
    num_examples, num_positives = train_df.agg(count("*"), total(label_col)).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(
        labelCol=label_col, regParam=_PRIOR_EXAMPLES / num_examples, tol=1e-4
    ).fit(assembled_df)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray(), strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
