"""Feature binning and weight of evidence (WoE) encoding, fitted on a model's training data.

Unlike the descriptive tables in ``operators.evidence``, this encoding is designed to generalize: rare
categories are pooled, and small bins are shrunk towards zero WoE. Numeric features have few bins, so
they become SQL expressions. Categorical features can have any cardinality, so they use a lookup join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.evidence import (
    MISSING_BIN,
    MISSING_CATEGORY,
    bin_counts,
    category_counts,
    step_function_sql,
)
from riskloom.operators.joins import Lookup
from riskloom.sources.workspace import checkpoint

# Each bin is smoothed with pseudo-counts at the overall bad rate; this is the minority class's pseudo-count.
PRIOR_EVENTS = 5

_CATEGORY_SCHEMA = "feature string, category string, bads long, goods long"


@dataclass(frozen=True)
class FeatureSpec:
    """The input columns available to a model. ``linear`` columns must be non-null and pass through unchanged.

    A category with fewer than ``min_category_rows`` training rows gets the same WoE as unseen categories.
    """

    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    linear: Sequence[str] = ()
    bins: int = 10
    min_category_rows: int = 50

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *self.categorical, *self.linear]


@dataclass(frozen=True)
class Bin:
    """One bin of a feature. Its ``kind`` is range, missing or other (a rare or unseen category)."""

    feature: str
    kind: str
    bads: int
    goods: int
    lower_bound: float | None = None
    upper_bound: float | None = None


def _numeric_bins(feature: str, count_rows: Sequence[Row]) -> Iterator[Bin]:
    feature_rows = sorted(
        (row for row in count_rows if row["feature"] == feature),
        key=lambda row: row["bin"],
    )
    range_rows = [row for row in feature_rows if row["bin"] != MISSING_BIN]
    edges = [None, *(row["min_value"] for row in range_rows[1:]), None]
    for row, lower, upper in zip(range_rows, edges, edges[1:]):
        yield Bin(feature, "range", row["bads"], row["goods"], lower, upper)
    yield from (
        Bin(feature, "missing", row["bads"], row["goods"])
        for row in feature_rows
        if row["bin"] == MISSING_BIN
    )


def _category_lookup(counts_df: DataFrame) -> Lookup:
    return Lookup(
        counts_df.toDF("_feature", "_category", "_bads", "_goods"),
        ["_feature", "_category"],
    )


@dataclass(frozen=True)
class Encoding:
    """The fitted bins and ``categories`` of every input, and the training set's counts of ``bads`` and ``goods``."""

    inputs: FeatureSpec
    bins: list[Bin]
    categories: Lookup | None
    bads: int
    goods: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        inputs: FeatureSpec,
        category_counts_df: DataFrame | None = None,
        bin_count_rows: Sequence[Row] | None = None,
    ) -> Encoding:
        """Fit the encoding on a possibly empty DataFrame labelled 0 or 1. Requires at least one numeric input.

        Pass ``category_counts_df`` and ``bin_count_rows`` to reuse precomputed ``category_counts`` and ``bin_counts``.
        """

        def count_categories() -> tuple[Lookup | None, dict[str, tuple[int, int]]]:
            if not inputs.categorical:
                return None, {}
            counts_df = (
                category_counts(train_df, inputs.categorical, label_col)
                if category_counts_df is None
                else category_counts_df
            )
            lookup = _category_lookup(
                counts_df.filter(f"bads + goods >= {inputs.min_category_rows}")
            )
            totals = lookup.table.groupBy("_feature").sum("_bads", "_goods").collect()
            return lookup, {feature: (bads, goods) for feature, bads, goods in totals}

        numeric_counts, (categories, frequent_totals) = run_concurrently(
            train_df.sparkSession,
            lambda: (
                bin_counts(train_df, inputs.numeric, label_col, inputs.bins).collect()
                if bin_count_rows is None
                else bin_count_rows
            ),
            count_categories,
        )
        bads, goods = (
            sum(row[count_col] for row in numeric_counts) // len(inputs.numeric)
            for count_col in ("bads", "goods")
        )
        bins = [
            bin_
            for name in inputs.numeric
            for bin_ in _numeric_bins(name, numeric_counts)
        ]
        for name in inputs.categorical:
            frequent_bads, frequent_goods = frequent_totals.get(name, (0, 0))
            bins.append(
                Bin(name, "other", bads - frequent_bads, goods - frequent_goods)
            )
        return cls(inputs, bins, categories, bads, goods)

    @property
    def base_log_odds(self) -> float:
        return math.log((self.bads + 0.5) / (self.goods + 0.5))

    def woe(self, bin_: Bin) -> float:
        """Return the bin's log-odds relative to the training set's, or 0 for an empty bin."""
        return math.log(self._odds_ratio(bin_.bads, bin_.goods))

    def category_weights(self) -> DataFrame:
        """Return ``feature``, ``category``, ``bads``, ``goods`` and ``woe`` for each category that is not pooled."""
        woe_df = self.categories.table.withColumn("woe", self._joined_woe())
        return woe_df.toDF("feature", "category", "bads", "goods", "woe")

    def joined(self, df: DataFrame) -> DataFrame:
        """Join the categorical WoE columns required by ``weights`` and ``ordinals`` onto ``df``."""
        for feature in self.inputs.categorical:
            (other_bin,) = self._levels(feature, "other")
            # A lookup that is too large to broadcast scans the input several times, so checkpoint the input first.
            df = df if self.categories.is_broadcast else checkpoint(df)
            category_expr = (
                f"coalesce(string(`{feature}`), '{MISSING_CATEGORY}') AS _category"
            )
            # Computing WoE after the join would make the stage's generated method too long for the JIT.
            woe_lookup = self.categories.with_values(
                self._joined_woe().alias("_weight")
            )
            joined_df = woe_lookup.join(
                df.selectExpr("*", f"'{feature}' AS _feature", category_expr), "left"
            )
            weight = F.coalesce("_weight", F.lit(self.woe(other_bin)))
            df = joined_df.withColumn(f"_woe_{feature}", weight).drop(
                *woe_lookup.table.columns
            )
        return df

    def weights(self) -> list[Column]:
        """Return the WoE-encoded feature columns, for use in linear models."""
        return [*map(self._range_weight, self.inputs.numeric), *self._unordered()]

    def ordinals(self) -> list[Column]:
        """Like ``weights``, but encode numeric features as ordered bin indices, for use in tree models."""
        return [*map(self._range_number, self.inputs.numeric), *self._unordered()]

    def to_json(self) -> dict:
        """Serialize everything except the categories, which ``save_categories`` writes."""
        bins = [asdict(bin_) for bin_ in self.bins]
        return {
            "inputs": asdict(self.inputs),
            "bins": bins,
            "bads": self.bads,
            "goods": self.goods,
        }

    def save_categories(self, model_dir: str) -> None:
        if self.categories:
            self.category_weights().write.parquet(f"{model_dir}/categories")

    @classmethod
    def load(cls, spark: SparkSession, metadata: dict, model_dir: str) -> Encoding:
        inputs = FeatureSpec(**metadata["inputs"])
        bins = [Bin(**fields) for fields in metadata["bins"]]
        reader = spark.read.schema(_CATEGORY_SCHEMA)
        categories = (
            _category_lookup(reader.parquet(f"{model_dir}/categories"))
            if inputs.categorical
            else None
        )
        return cls(inputs, bins, categories, metadata["bads"], metadata["goods"])

    def _odds_ratio(self, bads: int | Column, goods: int | Column) -> float | Column:
        base_odds = math.exp(self.base_log_odds)
        prior_goods = PRIOR_EVENTS * max(1.0, 1 / base_odds)
        return (bads + prior_goods * base_odds) / (goods + prior_goods) / base_odds

    def _joined_woe(self) -> Column:
        return F.ln(self._odds_ratio(F.col("_bads"), F.col("_goods")))

    def _levels(self, feature: str, kind: str) -> list[Bin]:
        return [
            bin_ for bin_ in self.bins if (bin_.feature, bin_.kind) == (feature, kind)
        ]

    def _range_weight(self, feature: str) -> Column:
        range_bins = self._levels(feature, "range")
        missing_woe = next(map(self.woe, self._levels(feature, "missing")), 0.0)
        return F.expr(
            step_function_sql(
                feature,
                [bin_.lower_bound for bin_ in range_bins],
                list(map(self.woe, range_bins)),
                missing_woe,
            )
        )

    def _range_number(self, feature: str) -> Column:
        lower_bounds = [bin_.lower_bound for bin_ in self._levels(feature, "range")]
        return F.expr(
            step_function_sql(
                feature, lower_bounds, range(len(lower_bounds)), MISSING_BIN
            )
        )

    def _unordered(self) -> list[Column]:
        return [
            *(F.col(f"_woe_{name}") for name in self.inputs.categorical),
            *map(F.col, self.inputs.linear),
        ]
