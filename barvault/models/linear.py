"""A fitted linear model as plain numbers, which score rows inside generated code and are easy to store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class LinearScore:
    """An intercept and a weight for each feature column."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        rows: DataFrame,
        features: Sequence[str],
        label: Column,
    ) -> LinearScore:
        """Fit one of MLlib's linear estimators."""
        labelled = rows.select(*features, label.cast("double").alias("label"))
        model = estimator.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                labelled
            )
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def column(self) -> Column:
        """The score of each row."""
        return sum(
            (weight * col(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )
