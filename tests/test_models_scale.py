"""Tests for the optimizations that keep training and cross-validation fast at scale."""

import re

from pyspark.sql import functions as F

from riskloom.models.boosted import BoostedModel, BoostingSettings, max_concurrent_fits
from riskloom.models.encoding import Encoding
from riskloom.models.logistic import LogisticModel
from riskloom.operators.evidence import bin_counts, bin_counts_outside_folds
from riskloom.plans.training import RISK_INPUTS
from riskloom.sources.workspace import columnar_checkpoint
from tests.support import assert_same_rows, session_settings

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


def test_out_of_fold_bin_counts_match_per_fold_computation(spark):
    feature_exprs = (
        "nullif(id * id % 41, 1) AS tied",
        "id AS unique",
        "if(id % 3 = 0, id, NULL) AS in_one_fold",
    )
    df = spark.range(600).selectExpr(
        "int(id % 3) AS fold", "int(id % 7 = 0) AS label", *feature_exprs
    )
    features = ["tied", "unique", "in_one_fold"]
    all_folds_df = columnar_checkpoint(
        bin_counts_outside_folds(df, features, "label", folds=3)
    )
    for fold in range(3):
        expected_df = bin_counts(df.filter(F.col("fold") != fold), features, "label")
        assert_same_rows(
            all_folds_df.filter(F.col("fold") == fold).drop("fold"), expected_df
        )


def test_scoring_codegen_for_all_risk_inputs_fits_jit_limit(spark, capsys):
    numeric_exprs = (f"double(id % 97) AS {name}" for name in RISK_INPUTS.numeric)
    categorical_exprs = (
        f"string(id % 5) AS {name}" for name in RISK_INPUTS.categorical
    )
    df = spark.range(1000).selectExpr(
        "id AS CustomerId",
        "int(id % 97 > 60) AS label",
        *numeric_exprs,
        *categorical_exprs,
    )
    df = columnar_checkpoint(df)
    encoding = Encoding.fit(df, "label", RISK_INPUTS)
    logistic = LogisticModel(encoding, 0.0, dict.fromkeys(RISK_INPUTS.features, 0.5))
    for model in (
        logistic,
        BoostedModel.fit(df, "label", encoding, BoostingSettings(trees=1)),
    ):
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            model.score(df, "probability").explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_large_fits_run_sequentially_and_small_fits_concurrently(spark):
    assert (
        max_concurrent_fits(spark, 10**10) == 1
        and max_concurrent_fits(spark, 20_000) >= 5
        and max_concurrent_fits(spark, 0) >= 5
    )
