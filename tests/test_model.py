"""Test fold assignment, training, calibration, persistence and evaluation against references."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, explode, lit

from gatewatch import RiskModel, train_model
from gatewatch.model import evaluation, retraining, training
from gatewatch.model.matrix import assign_folds, impute_features
from gatewatch.plans import common, modelling
from gatewatch.schemas import CONTINUOUS_INPUTS, MODEL_INPUTS, ORIGIN
from tests import brute_force
from tests.tables import (
    MONDAY,
    make_fold_parameters,
    from_pandas,
    append_table_file,
    random_features,
    read_csv_parts,
)

# One feature is constant, and a fifth of the flights have identical feature values.
ROWS = random_features(500).assign(stroller_rate=0.1)
ROWS.loc[:99, list(MODEL_INPUTS)] = ROWS.loc[[0] * 100, list(MODEL_INPUTS)].set_axis(
    range(100)
)


@pytest.fixture(scope="module")
def features(spark):
    return from_pandas(spark, ROWS)


@pytest.fixture(scope="module")
def fold_ids(features) -> np.ndarray:
    return get_fold_ids(features)


@pytest.fixture(scope="module")
def model(features) -> RiskModel:
    return train_model(features)


def get_fold_ids(features, **kwargs) -> np.ndarray:
    folds_df = assign_folds(features, "is_high_delay", **kwargs).orderBy("flight_row")
    return folds_df.toPandas().fold_id.to_numpy()


def get_weights(parameters) -> np.ndarray:
    return np.array(
        [parameters["intercept"], *(parameters[f"weight_{x}"] for x in MODEL_INPUTS)]
    )


def compute_margins(weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return weights[0] + matrix @ weights[1:]


def probabilities_of(parameters) -> np.ndarray:
    margins = compute_margins(get_weights(parameters), brute_force.standardize(ROWS))
    return brute_force.sigmoid(
        parameters["calib_slope"] * margins + parameters["calib_offset"]
    )


def reference_probabilities(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> np.ndarray:
    weights = brute_force.fit_logistic(
        brute_force.standardize(train_pdf), train_pdf.is_high_delay
    )
    return brute_force.sigmoid(
        compute_margins(weights, brute_force.standardize(pdf, train_pdf))
    )


def test_folds_are_stratified_by_class(fold_ids):
    for label in (True, False):
        assert (
            np.ptp(np.bincount(fold_ids[ROWS.is_high_delay == label], minlength=5)) <= 1
        )


def test_folds_depend_on_seed_but_not_on_row_order_or_partitioning(
    features, fold_ids, many_tasks
):
    repartitioned_df = features.orderBy(desc("flight_row")).repartition(5)
    assert (get_fold_ids(repartitioned_df) == fold_ids).all()
    assert (get_fold_ids(features, seed=18) == fold_ids).mean() < 0.35


def test_fit_logistic_matches_brute_force(features):
    actual = dict(training.fit_logistic(features).collect())
    expected = brute_force.fit_logistic(
        brute_force.standardize(ROWS), ROWS.is_high_delay
    )
    assert [actual[term] for term in training.TERMS] == pytest.approx(
        expected, abs=1e-8
    )
    assert actual["stroller_rate"] == 0


def test_fit_logistic_returns_null_coefficients_for_single_class(features):
    coefficients_df = training.fit_logistic(features.where("is_high_delay"))
    assert dict(coefficients_df.collect()) == dict.fromkeys(training.TERMS)


def test_fold_models_fit_on_training_folds_and_calibrate_on_holdout(model, fold_ids):
    matrix = brute_force.standardize(ROWS)
    labels = ROWS.is_high_delay.to_numpy()
    for fold_id, parameters in model.folds.items():
        holdout = fold_ids == fold_id
        weights = brute_force.fit_logistic(matrix[~holdout], labels[~holdout])
        platt_params = brute_force.fit_platt_scaling(
            compute_margins(weights, matrix[holdout]), labels[holdout]
        )
        assert get_weights(parameters) == pytest.approx(weights, abs=1e-8)
        assert [parameters["calib_offset"], parameters["calib_slope"]] == pytest.approx(
            platt_params
        )
        assert parameters["scale_dep_hour"] == pytest.approx(ROWS.dep_hour.std(ddof=0))
        assert (
            parameters["weight_stroller_rate"],
            parameters["scale_stroller_rate"],
        ) == (0, 1)


def test_score_is_mean_of_calibrated_fold_probabilities(model, features):
    scores = model.score(features).orderBy("flight_row").toPandas().risk_score
    expected = np.mean(list(map(probabilities_of, model.folds.values())), axis=0)
    assert scores.to_numpy() == pytest.approx(expected, rel=1e-12)
    assert scores[:100].nunique() == 1


def test_cross_validation_evaluates_each_fold_on_its_holdout(model, features, fold_ids):
    for fold_id, *actual in evaluation.cross_validated_quality(features).collect():
        holdout = fold_ids == fold_id
        scores = probabilities_of(model.folds[fold_id])[holdout]
        labels = ROWS.is_high_delay[holdout]
        brier = np.mean((scores - labels) ** 2)
        auc = brute_force.roc_auc(scores, labels)
        assert actual == pytest.approx([holdout.sum(), labels.sum(), brier, auc])


@pytest.mark.parametrize("late_flights", [0, 4])
def test_training_requires_five_flights_per_class(spark, late_flights):
    pdf = ROWS[: late_flights * 10].assign(
        is_high_delay=lambda r: r.index < late_flights
    )
    with pytest.raises(ValueError, match="Training needs 5"):
        train_model(from_pandas(spark, pdf.drop(columns="dep_date")))


@pytest.mark.parametrize("job", [train_model, impute_features, training.fit_logistic])
@pytest.mark.parametrize("column", ["load_factor", "is_high_delay"])
def test_missing_feature_or_label_column_raises(features, job, column):
    with pytest.raises(ValueError, match=column):
        job(features.drop(column))


def test_reloaded_model_imputes_missing_values_with_training_median(spark, tmp_path):
    pdf = ROWS.assign(
        load_factor=ROWS.load_factor.mask(ROWS.index % 4 == 0), ssr_rate=np.nan
    )
    imputed_pdf = pdf.fillna({"load_factor": pdf.load_factor.median(), "ssr_rate": 0})
    trained = train_model(from_pandas(spark, pdf))
    RiskModel({9: make_fold_parameters()}).save(spark, tmp_path)
    trained.save(spark, tmp_path)

    reloaded = RiskModel.load(spark, tmp_path)

    assert reloaded == trained
    actual_pdf, expected_pdf = (
        reloaded.score(from_pandas(spark, r)).toPandas() for r in (pdf, imputed_pdf)
    )
    assert actual_pdf.risk_score.tolist() == expected_pdf.risk_score.tolist()


def test_imputes_median_when_training_data_had_no_missing_values(
    spark, model, features, tmp_path
):
    model.save(spark, tmp_path)
    load_factors = [None, np.nan, np.inf, -np.inf, ROWS.load_factor.median()]
    incomplete_df = features.limit(1).withColumn(
        "load_factor", explode(lit(load_factors))
    )
    for risk_model in (model, RiskModel.load(spark, tmp_path)):
        assert risk_model.fillers == pytest.approx(
            ROWS[list(CONTINUOUS_INPUTS)].median().to_dict()
        )
        rows = risk_model.completed(risk_model.score(incomplete_df)).collect()
        assert [row.imputed_values for row in rows] == [1, 1, 1, 1, 0]
        assert [row.risk_score for row in rows] == pytest.approx(
            [rows[-1].risk_score] * 5
        )


def test_model_supports_any_number_of_folds(spark, features, tmp_path):
    append_table_file(
        tmp_path,
        "saved_model",
        [{"fold_id": n, **make_fold_parameters(intercept=n / 50)} for n in range(101)],
    )
    score = RiskModel.load(spark, tmp_path).score(features).first().risk_score
    assert score == pytest.approx(brute_force.sigmoid(np.arange(101) / 50).mean())


def test_load_rejects_missing_or_incomplete_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        RiskModel.load(spark, tmp_path)
    append_table_file(tmp_path, "saved_model", [])
    with pytest.raises(ValueError, match="folds"):
        RiskModel.load(spark, tmp_path)
    append_table_file(
        tmp_path,
        "saved_model",
        [{"fold_id": 0, **make_fold_parameters(intercept=None)}],
    )
    with pytest.raises(ValueError, match="intercept"):
        RiskModel.load(spark, tmp_path)


def test_importance_is_absolute_value_of_mean_weight(spark):
    folds = {
        0: make_fold_parameters(weight_dep_hour=3, weight_ssr_rate=-1),
        1: make_fold_parameters(weight_dep_hour=-3),
    }
    first, second, third, *_ = RiskModel(folds).importance(spark).collect()
    assert first == ("num__ssr_rate", 0.5, 1)
    assert (second, third) == (("bin__is_international", 0, 2), ("num__dep_hour", 0, 3))


def test_recalibration_ignores_saved_calibration_parameters(features):
    saved_model = RiskModel(
        {
            8: make_fold_parameters(weight_dep_hour=0.3, calib_slope=-4),
            3: make_fold_parameters(intercept=0.1),
        }
    )
    labels = ROWS.is_high_delay
    constant_fold, hour_fold = training.recalibrate(saved_model, features).collect()

    assert hour_fold[:3] == (8, labels.sum(), (~labels).sum())
    expected = brute_force.fit_platt_scaling(0.3 * ROWS.dep_hour, labels)
    assert [hour_fold.calib_offset, hour_fold.calib_slope] == pytest.approx(expected)
    assert constant_fold.calib_slope == 0
    assert constant_fold.calib_offset == pytest.approx(
        brute_force.fit_platt_scaling(np.empty((500, 0)), labels)[0]
    )
    assert training.recalibrate(saved_model, features.limit(0)).first() == (
        3,
        0,
        0,
        None,
        None,
    )


def test_binned_auc_error_is_limited_to_near_ties(spark):
    scores = np.random.default_rng(2).random(500) / 5
    pdf = ROWS.assign(risk_score=scores)
    pdf.loc[pdf.dep_date == MONDAY, "is_high_delay"] = False
    metrics_df = evaluation.approximate_model_quality(
        from_pandas(spark, pdf), ["dep_date"]
    )
    for day, count, late_count, brier, auc in metrics_df.collect():
        day_pdf = pdf[pdf.dep_date == day]
        positive_scores = day_pdf.risk_score[day_pdf.is_high_delay].to_numpy()
        negative_scores = day_pdf.risk_score[~day_pdf.is_high_delay].to_numpy()
        assert (count, late_count) == (len(day_pdf), len(positive_scores))
        assert brier == pytest.approx(
            ((day_pdf.risk_score - day_pdf.is_high_delay) ** 2).mean()
        )
        pairwise_diffs = positive_scores[:, None] - negative_scores[None, :]
        if day == MONDAY:
            assert auc is None
        else:
            assert (
                (pairwise_diffs > 0.001).mean()
                <= auc
                <= (pairwise_diffs >= -0.001).mean()
            )


def test_station_models_are_trained_per_origin(spark, many_tasks):
    stations = ["HUB"] * 330 + ["hub"] * 60 + ["OUT"] * 60 + [None] * 42 + ["FEW"] * 8
    pdf = ROWS.assign(**{ORIGIN: stations})
    pdf.loc[pdf[ORIGIN] == "OUT", "is_international"] = True

    actual_pdf = retraining.station_models(
        from_pandas(spark, pdf), stations_per_turn=2
    ).toPandas()

    assert set(actual_pdf[ORIGIN]) == {"HUB", "hub", "OUT"}
    for station, terms in actual_pdf.groupby(ORIGIN):
        station_pdf = pdf[pdf[ORIGIN] == station]
        expected = brute_force.fit_logistic(
            brute_force.standardize(station_pdf), station_pdf.is_high_delay
        )
        coefficients = terms.set_index("term").coefficient[list(training.TERMS)]
        assert coefficients.to_numpy() == pytest.approx(expected, abs=1e-7)
        assert set(terms.flight_count) == {len(station_pdf)}


def test_rolling_models_train_only_on_trailing_window(spark):
    pdf = random_features(2400, days=8)
    day = pdf.dep_date.map(lambda value: (value - MONDAY).days)
    # The last date follows a gap that is longer than the training window.
    pdf.loc[day == 7, "dep_date"] = MONDAY + timedelta(days=30)

    def get_rolling_scores(flights_pdf: pd.DataFrame, **kwargs) -> pd.DataFrame:
        scores_df = retraining.rolling_scores(
            from_pandas(spark, flights_pdf), window_days=4, **kwargs
        )
        return scores_df.toPandas().set_index("flight_row").sort_index()

    actual_pdf = get_rolling_scores(pdf, days_per_turn=2)
    assert list(actual_pdf.index) == list(pdf.flight_row[day >= 4])
    for test_day in (4, 5, 6):
        test_pdf = pdf[day == test_day]
        train_pdf = pdf[day.between(test_day - 4, test_day - 1)]
        scores = actual_pdf.loc[test_pdf.flight_row]
        assert set(scores.training_flights) == {len(train_pdf)}
        assert (
            np.abs(
                scores.risk_score - reference_probabilities(test_pdf, train_pdf)
            ).mean()
            < 0.03
        )
    after_gap_pdf = actual_pdf.loc[pdf.flight_row[day == 7]]
    assert after_gap_pdf.risk_score.isna().all() and set(
        after_gap_pdf.training_flights
    ) == {0}

    relabeled_pdf = get_rolling_scores(
        pdf.assign(is_high_delay=pdf.is_high_delay ^ ((day == 0) | (day >= 5)))
    )
    day_5_ids = pdf.flight_row[day == 5]
    assert relabeled_pdf.risk_score[day_5_ids].to_numpy() == pytest.approx(
        actual_pdf.risk_score[day_5_ids].to_numpy()
    )
    assert relabeled_pdf.risk_score[after_gap_pdf.index].isna().all()


def test_trained_models_are_close_to_uncalibrated_fit_on_small_dataset(
    spark, small_dir, tmp_path
):
    pdf = (
        common.load_features(spark, small_dir)
        .toPandas()
        .set_index("flight_row")
        .sort_index()
    )
    reference_weights = brute_force.fit_logistic(
        brute_force.standardize(pdf), pdf.is_high_delay
    )

    scores = (
        modelling.model_roundtrip(spark, small_dir, tmp_path)
        .orderBy("flight_row")
        .toPandas()
    )
    assert scores.risk_score.tolist() == scores.reloaded_score.tolist()
    assert np.abs(scores.risk_score - reference_probabilities(pdf, pdf)).mean() < 0.04

    importance_pdf = modelling.feature_importance(spark, small_dir, tmp_path).toPandas()
    abs_coefs = importance_pdf.set_index(
        importance_pdf.feature.str[len("num__") :]
    ).abs_coef[list(MODEL_INPUTS)]
    assert abs_coefs.to_numpy() == pytest.approx(
        np.abs(reference_weights[1:]), abs=0.08
    )
    exported_pdf = read_csv_parts(tmp_path / "feature_importance")
    assert list(exported_pdf.columns) == ["feature", "abs_coef"]
    assert list(exported_pdf.feature) == list(
        importance_pdf.sort_values("abs_coef", ascending=False).feature
    )
