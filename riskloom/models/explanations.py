"""Exact Shapley values for the boosted model: each feature's contribution to a customer's log-odds.

Implements path-dependent TreeSHAP (Lundberg et al., 2020): an excluded feature follows both branches
of its splits, weighted by training row counts. A leaf's contribution depends only on which of the
few conditions on its path a customer satisfies, so a small table is precomputed for each leaf.
Explaining a customer then takes one lookup per leaf and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.models.boosted import BoostedModel


@dataclass(frozen=True)
class Condition:
    """The predicate ``above < value <= up_to`` and the ``share`` of training rows on the path that satisfy it."""

    above: float = -math.inf
    up_to: float = math.inf
    share: float = 1.0


@dataclass(frozen=True)
class Leaf:
    """A leaf's log-odds contribution and its path conditions, keyed by feature index."""

    log_odds: float
    conditions: Mapping[int, Condition]

    def expectation(
        self, known: Sequence[int] = (), satisfied: Sequence[int] = ()
    ) -> float:
        """Return the expected contribution given the ``known`` features and which conditions are ``satisfied``."""
        probabilities = (
            feature in satisfied if feature in known else condition.share
            for feature, condition in self.conditions.items()
        )
        return self.log_odds * math.prod(probabilities)

    def shapley_table(self) -> np.ndarray:
        """Build a lookup table with one column per path feature; bit i of the row index is set if condition i holds."""
        features = list(self.conditions)
        table = np.zeros((2 ** len(features), len(features)))
        for bitmask, column in np.ndindex(table.shape):
            satisfied = [
                feature for bit, feature in enumerate(features) if bitmask >> bit & 1
            ]
            other_features = features[:column] + features[column + 1 :]
            for size in range(len(features)):
                for subset in combinations(other_features, size):
                    marginal = self.expectation(
                        (*subset, features[column]), satisfied
                    ) - self.expectation(subset, satisfied)
                    table[bitmask, column] += marginal / (
                        len(features) * math.comb(len(other_features), size)
                    )
        return table


def extract_leaves(nodes: Sequence[Row], tree_weights: Sequence[float]) -> list[Leaf]:
    """Return all leaves of an ensemble. Values are doubled because MLlib's margin is half the log-odds."""
    nodes_by_id = {(node["tree"], node["id"]): node for node in nodes}

    def traverse(node: Row, conditions: dict[int, Condition]) -> Iterator[Leaf]:
        if node["left"] < 0:
            yield Leaf(2 * tree_weights[node["tree"]] * node["prediction"], conditions)
            return
        condition = conditions.get(node["feature"], Condition())
        left = replace(condition, up_to=min(condition.up_to, node["threshold"]))
        right = replace(condition, above=max(condition.above, node["threshold"]))
        for side, child_condition in (("left", left), ("right", right)):
            child = nodes_by_id[node["tree"], node[side]]
            child_condition = replace(
                child_condition, share=condition.share * child["rows"] / node["rows"]
            )
            yield from traverse(child, {**conditions, node["feature"]: child_condition})

    return [
        leaf
        for tree in range(len(tree_weights))
        for leaf in traverse(nodes_by_id[tree, 0], {})
    ]


def shapley_values(leaves: Sequence[Leaf], inputs: Sequence[Column]) -> Column:
    """Return an array column with the Shapley value of each encoded input."""
    lookups = [
        (
            list(leaf.conditions),
            np.array([condition.above for condition in leaf.conditions.values()]),
            np.array([condition.up_to for condition in leaf.conditions.values()]),
            leaf.shapley_table(),
        )
        for leaf in leaves
        if leaf.conditions
    ]

    @F.pandas_udf("array<double>")
    def sum_leaf_contributions(encoded: pd.DataFrame) -> pd.Series:
        values = encoded.to_numpy(dtype=float)
        totals = np.zeros_like(values)
        for features, lower_bounds, upper_bounds, table in lookups:
            satisfied = (values[:, features] > lower_bounds) & (
                values[:, features] <= upper_bounds
            )
            totals[:, features] += table[satisfied @ (1 << np.arange(len(features)))]
        return pd.Series(list(totals))

    return sum_leaf_contributions(F.struct(*inputs))


def explain(
    model: BoostedModel, nodes: Sequence[Row], customers: DataFrame, key_col: str
) -> DataFrame:
    """Return one row per customer and feature, with its ``contribution`` to the score in log-odds.

    ``base_log_odds`` (the training mean) plus a customer's contributions equals the log-odds of
    their ``risk_probability``. ``place`` ranks the features by descending contribution.
    """
    leaves = extract_leaves(nodes, model.trees.treeWeights) if nodes else []
    features = model.encoding.inputs.features
    structs_sql = ", ".join(
        f"struct(-shapley[{i}] AS relief, '{name}' AS feature, string(`{name}`) AS feature_value)"
        for i, name in enumerate(features)
    )
    return (
        model.encoding.joined(model.score(customers, "risk_probability"))
        .withColumn("shapley", shapley_values(leaves, model.encoding.ordinals()))
        .selectExpr(
            key_col,
            "risk_probability",
            f"posexplode(sort_array(array({structs_sql}))) AS (position, part)",
        )
        .selectExpr(
            key_col,
            "part.feature",
            "part.feature_value",
            "-part.relief AS contribution",
            "position + 1 AS place",
            f"{sum(leaf.expectation() for leaf in leaves)!r}D AS base_log_odds",
            "risk_probability",
        )
    )
