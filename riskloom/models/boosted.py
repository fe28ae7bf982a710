"""The challenger model: gradient-boosted trees trained on the same bins as the logistic model."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.models.encoding import Encoding
from riskloom.schema import CUSTOMER_ID_COL
from riskloom.sources.versions import VersionStore
from riskloom.sources.workspace import checkpoint

_ROWS_PER_TASK = 100_000
# Queue this many tasks per core to keep it busy while some fits are between passes.
_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class BoostingSettings:
    """GBT hyperparameters. Each tree level costs a pass over the training data, so trees are few and shallow."""

    trees: int = 20
    depth: int = 3
    step: float = 0.25
    min_leaf_rows: int = 40
    seed: int = 42


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many concurrent fits on ``n_rows`` rows saturate the cores. Each caches its data, so more only waste memory."""
    return math.ceil(
        _TASKS_PER_CORE
        * spark.sparkContext.defaultParallelism
        * _ROWS_PER_TASK
        / max(n_rows, 1)
    )


def _assemble_features(encoding: Encoding) -> Column:
    # Set the vector size in the metadata so that MLlib does not run a job to infer it.
    metadata = {"ml_attr": {"num_attrs": len(encoding.inputs.features)}}
    return array_to_vector(F.array(*encoding.ordinals())).alias(
        "features", metadata=metadata
    )


@dataclass(frozen=True)
class BoostedModel:
    """A GBT classifier and its encoding. If the training set was empty, ``trees`` is None and every score is 0.5."""

    encoding: Encoding
    trees: GBTClassificationModel | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        encoding: Encoding,
        settings: BoostingSettings = BoostingSettings(),
    ) -> BoostedModel:
        """Fit the model on a DataFrame with one row per customer."""
        if not encoding.bads + encoding.goods:
            return cls(encoding, None)
        # MLlib samples per partition, so partitioning and row order must depend only on the data for reproducibility.
        n_partitions = math.ceil((encoding.bads + encoding.goods) / _ROWS_PER_TASK)
        encoded_df = encoding.joined(train_df).select(
            CUSTOMER_ID_COL,
            F.col(label_col).alias("label"),
            _assemble_features(encoding),
        )
        partitioned_df = checkpoint(
            encoded_df.repartition(n_partitions, CUSTOMER_ID_COL).sortWithinPartitions(
                CUSTOMER_ID_COL
            )
        )
        classifier = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.step,
            minInstancesPerNode=settings.min_leaf_rows,
            seed=settings.seed,
        )
        return cls(encoding, classifier.fit(partitioned_df))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Append the probability of label 1 as ``output_col``; it is never null."""
        if self.trees is None:
            return df.withColumn(output_col, F.lit(0.5))
        predictions_df = self.trees.transform(
            self.encoding.joined(df).select("*", _assemble_features(self.encoding))
        )
        return predictions_df.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )

    def importances(self) -> dict[str, float]:
        """Return feature importances as shares of the total gain, in descending order."""
        if self.trees is None:
            return {}
        feature_importances = zip(
            self.encoding.inputs.features,
            self.trees.featureImportances.toArray().tolist(),
        )
        return dict(sorted(feature_importances, key=lambda pair: -pair[1]))

    def save(self, spark: SparkSession, path: str) -> None:
        def write_artifacts(model_dir: str) -> None:
            self.encoding.save_categories(model_dir)
            if self.trees is not None:
                self.trees.save(f"{model_dir}/trees")

        metadata = {
            "encoding": self.encoding.to_json(),
            "has_trees": self.trees is not None,
        }
        VersionStore(spark, path).publish("model", metadata, write_artifacts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        version = VersionStore(spark, path).latest()
        trees = (
            GBTClassificationModel.load(f"{version.path}/trees")
            if version.details["has_trees"]
            else None
        )
        return cls(
            Encoding.load(spark, version.details["encoding"], version.path), trees
        )


def load_tree_nodes(spark: SparkSession, path: str) -> list[Row]:
    """Read a saved model's tree nodes, which MLlib exposes to Python only through its files."""
    version = VersionStore(spark, path).latest()
    if not version.details["has_trees"]:
        return []
    nodes_df = spark.read.parquet(f"{version.path}/trees/data")
    return nodes_df.selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.rawCount AS rows",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
    ).collect()
