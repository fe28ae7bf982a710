"""Interpretable logistic regression on weight-of-evidence (WoE) features."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import sigmoid
from riskloom.models.encoding import Encoding
from riskloom.operators.reshape import create_small_df
from riskloom.sources.versions import VersionStore
from riskloom.sources.workspace import checkpoint

# Ridge penalty, measured in minority-class rows. It stabilizes correlated inputs and weakens as the data grows.
_PENALTY_EVENTS = 10
# Round coefficients to this many decimals so that floating-point summation order cannot change a score.
_DECIMALS = 6

_TERM_SCHEMA = (
    "feature string, kind string, bads long, goods long, lower_bound double, upper_bound double, "
    "category string, woe double, coefficient double, log_odds double"
)


@dataclass(frozen=True)
class LogisticModel:
    encoding: Encoding
    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, encoding: Encoding
    ) -> LogisticModel:
        """Fit the model, weighting identical rows by their count so the solver iterates over distinct rows only."""
        features = encoding.inputs.features
        if not (encoding.bads and encoding.goods):
            return cls(encoding, encoding.base_log_odds, dict.fromkeys(features, 0.0))
        encoded = (
            encoding.joined(train_df)
            .select(label_col, *encoding.weights())
            .toDF("label", *features)
        )
        pattern_counts = checkpoint(encoded.groupBy("label", *features).count())
        fitted = LogisticRegression(
            weightCol="count",
            regParam=_PENALTY_EVENTS / (encoding.bads + encoding.goods),
            tol=1e-5,
        ).fit(
            pattern_counts.select(
                "label", "count", array_to_vector(F.array(*features)).alias("features")
            )
        )
        coefficients = {
            name: round(float(value), _DECIMALS)
            for name, value in zip(features, fitted.coefficients)
        }
        return cls(encoding, round(fitted.intercept, _DECIMALS), coefficients)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Append the probability of label 1 as ``output_col``; it is never null."""
        weights = zip(self.encoding.inputs.features, self.encoding.weights())
        log_odds = sum(
            (weight * self.coefficients[name] for name, weight in weights),
            F.lit(self.intercept),
        )
        passthrough_cols = [f"`{name}`" for name in df.columns if name != output_col]
        return self.encoding.joined(df).select(
            *passthrough_cols, sigmoid(log_odds).alias(output_col)
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return all model terms as a table. A score's log-odds are the sum over the matching rows.

        A ``linear`` row contributes its coefficient times the feature's value.
        """
        encoding, null_fields = self.encoding, (None,) * 4
        rows = [
            (
                "base",
                "intercept",
                encoding.bads,
                encoding.goods,
                *null_fields,
                None,
                self.intercept,
            )
        ]
        for feature_bin in encoding.bins:
            woe = encoding.woe(feature_bin)
            coefficient = self.coefficients[feature_bin.feature]
            rows.append(
                (*astuple(feature_bin), None, woe, coefficient, woe * coefficient)
            )
        for name in encoding.inputs.linear:
            rows.append(
                (
                    name,
                    "linear",
                    encoding.bads,
                    encoding.goods,
                    *null_fields,
                    self.coefficients[name],
                    None,
                )
            )
        terms = create_small_df(spark, rows, _TERM_SCHEMA)
        if not encoding.categories:
            return terms
        coefficient_map = F.create_map(
            *(F.lit(item) for entry in self.coefficients.items() for item in entry)
        )
        coefficient = coefficient_map[F.col("feature")]
        category_cols = {
            "kind": F.lit("category"),
            "coefficient": coefficient,
            "log_odds": F.col("woe") * coefficient,
        }
        return terms.unionByName(
            encoding.category_weights().withColumns(category_cols),
            allowMissingColumns=True,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        details = {
            "encoding": self.encoding.to_json(),
            "intercept": self.intercept,
            "coefficients": self.coefficients,
        }
        VersionStore(spark, path).publish(
            "model", details, self.encoding.save_categories
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        version = VersionStore(spark, path).latest()
        encoding = Encoding.load(spark, version.details["encoding"], version.path)
        return cls(
            encoding, version.details["intercept"], version.details["coefficients"]
        )
