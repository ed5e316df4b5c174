"""Linear models that are fitted with MLlib, stored as a small table, and applied as a column expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.sources.warehouse import Warehouse, Write, replace

_INTERCEPT = "intercept"
_RIDGE_PENALTY = 1e-4
# Distributed floating-point sums vary in their last bits between runs, so weights are rounded for reproducibility.
_ROUNDING_DIGITS = 5


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per named feature. Null feature values are treated as zero."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Mapping[str, Column], family: str
    ) -> LinearModel:
        """Fit a model to ``train_df``, which must have ``label`` and ``weight`` columns.

        Constant features are excluded and get zero weight, as they would make the system singular and its solution arbitrary.
        """
        numeric_features = {
            name: _to_double_or_zero(feature) for name, feature in features.items()
        }
        variance_checks = (
            F.min(feature) < F.max(feature) for feature in numeric_features.values()
        )
        n_examples, *has_variance = train_df.agg(F.count("*"), *variance_checks).first()
        weights = dict.fromkeys([_INTERCEPT, *features], 0.0)
        if n_examples:
            selected_names = list(compress(numeric_features, has_variance))
            vector = array_to_vector(
                F.array(*(numeric_features[name] for name in selected_names)).cast(
                    "array<double>"
                )
            )
            regression = GeneralizedLinearRegression(
                family=family, regParam=_RIDGE_PENALTY, weightCol="weight"
            )
            model = regression.fit(
                train_df.select(vector.alias("features"), "label", "weight")
            )
            weights.update(
                zip(
                    [_INTERCEPT, *selected_names],
                    [model.intercept, *model.coefficients],
                )
            )
        return cls(
            {
                name: round(float(weight), _ROUNDING_DIGITS)
                for name, weight in weights.items()
            }
        )

    @classmethod
    def load(cls, warehouse: Warehouse, table: str) -> LinearModel:
        return cls(dict(warehouse.read(table).collect()))

    def save(self, warehouse: Warehouse, table: str, *extra_writes: Write) -> None:
        weights = pa.table(
            {"feature": list(self.weights), "weight": list(self.weights.values())}
        )
        warehouse.commit(
            [
                replace(table, warehouse.spark.createDataFrame(weights).coalesce(1)),
                *extra_writes,
            ]
        )

    def margin(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of ``features``, before any link function."""
        terms = (
            self.weights[name] * _to_double_or_zero(features[name])
            for name in sorted(features)
        )
        return sum(terms, start=F.lit(self.weights[_INTERCEPT]))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]`` to limit the influence of outliers. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _to_double_or_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))
