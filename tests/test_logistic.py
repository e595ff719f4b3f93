"""Test batched logistic regression against MLlib and a reference solver."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, lit

from gatewatch.operators.logistic import MAX_MODELS, fit_logistic_models
from tests import brute_force
from tests.tables import make_df, from_pandas


def make_examples(size: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({"a": rng.normal(size=size), "b": rng.normal(40, 30, size)})
    return pdf.assign(y=rng.random(size) < brute_force.sigmoid(pdf.a - 0.03 * pdf.b))


def test_coefficients_match_mllib(spark):
    df = from_pandas(spark, make_examples(300, seed=1)).withColumn(
        "y", col("y").cast("double")
    )
    estimator = LogisticRegression(
        labelCol="y", regParam=1 / 300, standardization=False, tol=1e-12
    )
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    model = estimator.fit(assembled_df)
    (actual,) = fit_logistic_models(df, ["a", "b"], col("y")).coefficients
    assert actual == pytest.approx([model.intercept, *model.coefficients], abs=1e-5)


def test_batched_models_are_independent(spark, many_tasks):
    baseline = make_examples(500, 2)
    separable = make_examples(12, 3)
    constant = make_examples(40, 4)
    separable["y"] = separable.b > separable.b.median()
    constant["b"] = 0.1
    single_class = make_examples(9, 5).assign(y=True)
    groups = [baseline, separable, constant, single_class]
    df = from_pandas(spark, pd.concat(g.assign(model=i) for i, g in enumerate(groups)))

    fits = fit_logistic_models(df, ["a", "b"], col("y"), model=col("model"), models=5)

    for actual, group in zip(fits.coefficients, groups[:3]):
        assert actual == pytest.approx(
            brute_force.fit_logistic(group[["a", "b"]], group.y), abs=1e-6
        )
    assert fits.coefficients[2, 2] == 0
    assert np.isnan(fits.coefficients[3:]).all()
    assert fits.rows.tolist() == [500, 12, 40, 9, 0]


def test_backtracks_when_step_overshoots(spark):
    # With imbalanced classes, the initial curvature is tiny, so the first step is far too large.
    x = [0.0] * 2000 + [1.0] * 10
    y = [0.0] * 1999 + [1.0] * 6 + [0.0] * 5
    df = make_df(spark, "x double, y double", zip(x, y))
    fit = fit_logistic_models(df, ["x"], col("y"), penalty=0)
    assert fit.coefficients[0] == pytest.approx([-np.log(1999), np.log(1999)])


@pytest.mark.parametrize("bad", [None, float("nan"), float("inf")])
def test_rejects_null_and_non_finite_features(spark, bad):
    df = make_df(spark, "x double, y int", [(1.0, 1), (2.0, 0), (bad, 1)])
    with pytest.raises(ValueError, match="finite"):
        fit_logistic_models(df, ["x"], col("y"))


def test_rejects_more_than_max_models(spark):
    with pytest.raises(ValueError, match="At most"):
        fit_logistic_models(spark.range(1), ["id"], lit(1), models=MAX_MODELS + 1)
