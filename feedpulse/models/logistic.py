"""Logistic regression trained with MLlib and scored as a plain column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.storage import write_scratch_table

# An L2 penalty equivalent to a few examples keeps the weights finite on small or separable data.
_L2_PENALTY = 4.0

# Below this, a feature is constant up to rounding error, which standardisation would amplify.
_MIN_STD = 1e-9

# Round the weights so that predictions do not depend on the order in which task results are summed.
_WEIGHT_DECIMALS = 3


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model: an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "LogisticModel":
        """Fit to the boolean ``label_col``. Use a smoothed base rate if either class is missing."""
        train_df = write_scratch_table(
            df.select(*feature_cols, F.col(label_col).cast("int").alias("label"))
        )
        variance_checks = (
            f"stddev_pop(`{name}`) > {_MIN_STD}" for name in feature_cols
        )
        summary = train_df.selectExpr(
            "count(*)", "count_if(label = 1)", *variance_checks
        )
        count, positives, *has_variance = summary.first()
        feature_cols = list(compress(feature_cols, has_variance))
        if positives in (0, count) or not feature_cols:
            return cls(math.log((positives + 1) / (count - positives + 1)), {})
        assembled_df = train_df.select(
            array_to_vector(F.array(*feature_cols)).alias("features"), "label"
        )
        # L-BFGS uses a line search. Plain Newton steps overshoot on imbalanced classes.
        model = LogisticRegression(regParam=_L2_PENALTY / count, tol=1e-7).fit(
            assembled_df
        )
        weights = (
            round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients
        )
        intercept = round(model.intercept, _WEIGHT_DECIMALS)
        return cls(intercept, dict(zip(feature_cols, weights, strict=True)))

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = "".join(
            f" + {weight}D * `{name}`" for name, weight in self.weights.items()
        )
        return F.expr(f"1 / (1 + exp(-({self.intercept}D{terms})))")
