"""End-to-end tests for named queries with no SQL equivalent, run on the edge-case tables."""

from datetime import date

import numpy as np
import pytest

from gatewatch.model.training import TERMS
from gatewatch.plans import named_queries
from gatewatch.plans.definitions import load_sql_definition
from gatewatch.schemas import CONTINUOUS_INPUTS, FLIGHT_IDENTITY, MODEL_INPUTS, ORIGIN
from tests import brute_force
from tests.comparing import connect
from tests.tables import read


@pytest.fixture(scope="module")
def run(spark, awkward_dir):
    return lambda name: named_queries()[name](spark, awkward_dir).toPandas()


@pytest.fixture(scope="module")
def flights(awkward_dir):
    """Return the reference features and saved-model scores, computed without Spark."""
    with connect(awkward_dir) as connection:
        pdf = connection.sql(load_sql_definition("scored_features")).df()
    return pdf.assign(dep_date=pdf.dep_date.dt.date).set_index("flight_row")


def fit_reference_model(pdf) -> np.ndarray:
    return brute_force.fit_logistic(brute_force.standardize(pdf), pdf.is_high_delay)


def margins(pdf, fold):
    margin = fold["intercept"] + fold["weight_is_international"] * pdf.is_international
    for name in CONTINUOUS_INPUTS:
        scaled = (pdf[name] - fold[f"center_{name}"]) / (fold[f"scale_{name}"] or 1)
        margin = margin + fold[f"weight_{name}"] * scaled
    return margin


def predict_probabilities(pdf, fold):
    return brute_force.sigmoid(
        fold["calib_slope"] * margins(pdf, fold) + fold["calib_offset"]
    )


def test_global_and_station_models_match_reference(run, flights):
    actual = run("fit_logistic").set_index("term").coefficient[list(TERMS)]
    assert actual.to_numpy() == pytest.approx(fit_reference_model(flights), abs=1e-8)

    station_coefs = run("station_models").set_index([ORIGIN, "term"]).coefficient
    class_counts = (
        flights.groupby(ORIGIN).is_high_delay.value_counts().unstack(fill_value=0)
    )
    eligible_stations = class_counts.index[class_counts.min(axis=1) >= 5]
    assert len(station_coefs) == len(TERMS) * len(eligible_stations) > 0
    for station in eligible_stations:
        expected = fit_reference_model(flights[flights[ORIGIN] == station])
        assert station_coefs[station][list(TERMS)].to_numpy() == pytest.approx(
            expected, abs=1e-8
        )


def test_training_and_downstream_queries_match_reference(run, flights):
    fold_ids = run("stratified_folds").set_index("flight_row").fold_id[flights.index]
    model = run("train_calibrated_model").set_index("fold_id")
    quality = run("cross_validated_quality").set_index("fold_id")
    weight_columns = [f"weight_{name}" for name in MODEL_INPUTS]
    feature_matrix = brute_force.standardize(flights)
    labels = flights.is_high_delay

    for fold_id, fold in model.iterrows():
        is_holdout = fold_ids == fold_id
        weights = brute_force.fit_logistic(
            feature_matrix[~is_holdout], labels[~is_holdout]
        )
        platt_params = brute_force.fit_platt_scaling(
            margins(flights[is_holdout], fold), labels[is_holdout]
        )
        auc = brute_force.roc_auc(
            predict_probabilities(flights[is_holdout], fold), labels[is_holdout]
        )
        assert fold[["intercept", *weight_columns]].to_numpy() == pytest.approx(
            weights, abs=1e-8
        )
        assert [fold.calib_offset, fold.calib_slope] == pytest.approx(platt_params)
        assert quality.roc_auc[fold_id] == pytest.approx(auc)

    importances = model[weight_columns].mean().abs().sort_values(ascending=False)
    assert run("feature_importance").abs_coef.to_numpy() == pytest.approx(
        importances.to_numpy()
    )
    scores = (
        run("model_roundtrip").set_index("flight_row").reloaded_score[flights.index]
    )
    expected = sum(
        predict_probabilities(flights, fold) for _, fold in model.iterrows()
    ) / len(model)
    assert scores.to_numpy() == pytest.approx(expected.to_numpy())


def test_recalibration_matches_reference(run, flights, awkward_dir):
    actual = run("recalibrate_saved_model").set_index("fold_id")[
        ["calib_offset", "calib_slope"]
    ]
    for fold in read(awkward_dir, "saved_model").to_pylist():
        expected = brute_force.fit_platt_scaling(
            margins(flights, fold), flights.is_high_delay
        )
        assert actual.loc[fold["fold_id"]].to_numpy() == pytest.approx(expected)


def test_rolling_retrain_scores_only_dates_with_full_training_window(run, flights):
    scores = run("rolling_retrain_scores")
    last_day = date(2025, 3, 21)
    assert set(scores.flight_row) == set(flights.index[flights.dep_date == last_day])
    assert set(scores.training_flights) == {(flights.dep_date < last_day).sum()}
    assert scores.risk_score.between(0, 1).all() and scores.risk_score.nunique() == 1


def test_full_run_ranks_all_flights_with_non_null_keys(run, flights):
    ranked = run("train_score_export_run").sort_values(["dep_date", "daily_rank"])
    assert sorted(ranked.flight_row) == sorted(
        flights.dropna(subset=list(FLIGHT_IDENTITY)).index
    )
    for _, daily_flights in ranked.groupby("dep_date"):
        assert daily_flights.daily_rank.tolist() == list(
            range(1, len(daily_flights) + 1)
        )
        assert daily_flights.risk_score.is_monotonic_decreasing


def test_lowess_trend_matches_reference(run, flights):
    trend = run("load_delay_lowess").set_index("load_factor").smoothed_delay.to_dict()
    assert trend == pytest.approx(
        brute_force.lowess(flights.load_factor, flights.dep_delay_min)
    )


def test_approximate_quantiles_and_metrics_match_exact_values(run, flights):
    for feature, percent, _, value in run("approx_feature_quantiles").itertuples(
        index=False
    ):
        assert value == np.quantile(
            flights[feature], percent / 100, method="inverted_cdf"
        )

    for metrics in run("approx_daily_model_quality").itertuples():
        daily_flights = flights[flights.dep_date == metrics.dep_date]
        assert metrics.brier_score == pytest.approx(
            ((daily_flights.risk_score - daily_flights.is_high_delay) ** 2).mean()
        )
        if daily_flights.is_high_delay.nunique() == 1:
            assert np.isnan(metrics.roc_auc)
        else:
            exact_auc = brute_force.roc_auc(
                daily_flights.risk_score, daily_flights.is_high_delay
            )
            assert metrics.roc_auc == pytest.approx(exact_auc, abs=0.01)
