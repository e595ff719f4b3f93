"""Test the exact and approximate LOWESS smoothers against a brute-force implementation."""

import numpy as np
import pytest

from gatewatch.exploration.charts import approximate_load_delay_trend, load_delay_lowess
from gatewatch.plans import common, exploration
from tests import brute_force
from tests.tables import make_df

_rng = np.random.default_rng(5)


def random_delays(size: int) -> np.ndarray:
    return (_rng.normal(0, 6, size) + (_rng.random(size) < 0.25) * 200).round()


CASES = {
    "evenly spaced loads with ties": (
        _rng.integers(0, 51, 400) / 50,
        random_delays(400),
    ),
    "a third on one load": (
        np.append(_rng.random(200), [0.7] * 100),
        random_delays(300),
    ),
    "a tight cluster": (
        np.append(0.9 + _rng.random(150) * 1e-7, [0, 0.2, 1]),
        random_delays(153),
    ),
    "the fewest rows": (_rng.random(11), random_delays(11)),
    "one load": (np.full(30, 0.5), random_delays(30)),
    "outliers only on one load": (
        np.repeat([0.1, 0.9], [40, 20]),
        [0, 1] * 20 + [900, 100] * 10,
    ),
    "a perfect fit for most": (
        np.arange(100) / 100,
        [5.0] * 95 + [80.0, 5.0, 5.0, 90.0, 5.0],
    ),
}


def features(spark, load_factors, delays):
    rows = zip(map(float, load_factors), map(float, delays))
    return make_df(spark, "load_factor double, dep_delay_min double", rows)


@pytest.mark.parametrize("case", CASES)
def test_exact_trend_matches_brute_force(spark, case):
    load_factors, delays = CASES[case]
    rows = load_delay_lowess(features(spark, load_factors, delays)).collect()
    actual = {row.load_factor: row.smoothed_delay for row in rows}
    assert actual == pytest.approx(brute_force.lowess(load_factors, delays), abs=1e-6)
    assert sum(row.flight_count for row in rows) == len(load_factors)


@pytest.mark.parametrize("size", [0, 10])
@pytest.mark.parametrize("smoother", [load_delay_lowess, approximate_load_delay_trend])
def test_trend_is_empty_for_ten_or_fewer_flights(spark, smoother, size):
    assert (
        smoother(
            features(spark, np.linspace(0, 1, size), random_delays(size))
        ).collect()
        == []
    )


def test_both_trends_match_brute_force_on_small_dataset(spark, small_dir, many_tasks):
    flights_pdf = common.load_features(spark, small_dir).toPandas()
    expected = brute_force.lowess(flights_pdf.load_factor, flights_pdf.dep_delay_min)
    exact_df = exploration.load_delay_lowess(spark, small_dir).drop("flight_count")
    assert dict(exact_df.collect()) == pytest.approx(expected, abs=1e-9)

    grid = dict(exploration.approx_load_delay_trend(spark, small_dir).collect())
    expected_curve = np.interp(
        np.arange(101) / 100, list(expected), list(expected.values())
    )
    assert [grid[percent] for percent in range(101)] == pytest.approx(
        expected_curve, abs=0.25
    )


def test_approximate_trend_is_close_to_exact_and_null_outside_data_range(spark):
    load_factors = np.append(_rng.uniform(0.205, 0.9, 2000), [0.9] * 1000)
    delays = random_delays(3000) + 20 * np.sin(6 * load_factors)
    expected = brute_force.lowess(load_factors, delays)
    grid = dict(
        approximate_load_delay_trend(features(spark, load_factors, delays)).collect()
    )
    assert [percent for percent, value in grid.items() if value is not None] == list(
        range(21, 91)
    )
    expected_curve = np.interp(
        np.arange(21, 91) / 100, list(expected), list(expected.values())
    )
    assert [grid[percent] for percent in range(21, 91)] == pytest.approx(
        expected_curve, abs=0.25
    )
